"""Spark session setup, partition sizing and concurrent job execution."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Minimum and maximum input size per partition. Anything smaller is not worth the task overhead.
_INPUT_BYTES_PER_PARTITION = (2**20, 64 * 2**20)

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Joins to customers, products and sellers rely on AQE to handle skewed keys. AQE also avoids sorts
# by switching to a shuffled hash join when every partition on one side fits in memory.
_QUERY_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, applying query defaults without overriding cluster settings."""
    builder = SparkSession.builder.appName("martwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _QUERY_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = compute_task_count(
            spark, input_bytes, *_INPUT_BYTES_PER_PARTITION
        )
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions)


def compute_task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the task count for `total_size`: one per core, adjusted for the per-task size limits."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / min_per_task)
    )
    return max(1, parallelism, math.ceil(total_size / max_per_task))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs share the cluster instead of queueing. Each action inherits the caller's
    job group, so cancelling that group also cancels the actions.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
