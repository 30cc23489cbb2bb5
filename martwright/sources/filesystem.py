"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so it is read literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has a `_SUCCESS` marker, indicating a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add a `_SUCCESS` marker to a directory if the writer did not create one."""
    if not is_complete(spark, folder):
        write_marker(spark, join(folder, SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same file system. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory and delete it when the block exits successfully.

    The directory is retained on failure so that a later run can recover from the staged files.
    """
    path = join(parent, f"staging-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
