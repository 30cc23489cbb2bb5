"""Run NumPy and Arrow code inside Spark tasks, on chunks of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.arrays import bounded_slices, run_slices
from martwright.sources.filesystem import join, write_bytes
from martwright.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = Sequence

CHUNK_BYTES = 4 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "16m"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which yields output columns in `schema` order.

    If the session has no byte limit for Arrow batches, this sets one suited to text data.
    """
    spark = df.sparkSession
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in filter(len, func(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of whole rows, each with up to about `max_bytes` of text."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, column, max_bytes)), schema
    )


def iter_chunks(
    batches: Batches, column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so memory is bounded by `max_bytes` and the longest text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in bounded_slices(sizes, max_bytes):
            yield batch[rows]


def iter_groups(batches: Batches, key: str) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield a stream of batches per group. The partition must be sorted by the integer `key`."""
    chunks = (
        batch[rows] for batch in batches for rows in run_slices(batch[key].to_numpy())
    )
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()))


def iter_records(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting about a megabyte at a time."""
    for batch in batches:
        step = max(1, batch.num_rows * 2**20 // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()


def rows_to_columns(rows: Iterable[Sequence]) -> Columns:
    """Transpose rows into columns. Empty input gives no columns, so no batch is emitted."""
    return [list(column) for column in zip(*rows)]


def release_memory() -> None:
    """Release unused memory to the OS, since a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Send this library to the executors once, so that it need not be installed on them."""
    package = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive the executors already have.
        if sc.applicationId in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        path = join(new_scratch_path(spark, "code"), f"{package.name}-tasks.zip")
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
