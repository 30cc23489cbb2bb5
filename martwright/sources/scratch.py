"""Intermediate results in the shared folder named by `spark.checkpoint.dir`.

What is kept there outlives any executor, so a lost machine costs a few tasks, never the job.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import MartwrightError
from martwright.sources.filesystem import join

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure the session has a checkpoint directory and return its path.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            checkpoint_dir = configured_dir or _create_local_checkpoint_dir(sc.master)
            sc.setCheckpointDir(checkpoint_dir)
        return configured_dir or sc.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise MartwrightError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.mkdtemp(prefix="martwright-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return join(ensure_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that its contents and partitioning stay fixed."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
