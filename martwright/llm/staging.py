"""Materialise intermediate tables in the shared scratch directory.

A materialised table survives executor loss, truncates the lineage of an iterative job, and gives
the planner accurate size statistics.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, expr

from martwright.sources.scratch import new_scratch_path

MAX_BROADCAST_VALUES = 2**21

_MAX_PARTITIONS = 2**24
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise a DataFrame as a new Parquet table and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialise like `stored`, and count the rows matching `condition` during the write."""
    observation = Observation()
    table = stored(df.observe(observation, count_if(expr(condition)).alias("rows")))
    return table, observation.get["rows"]


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialise a lookup table of numbers or hashes.

    It gets a broadcast hint if it has at most MAX_BROADCAST_VALUES values; otherwise joins shuffle.
    """
    table, count = materialise_and_count(df)
    return (
        broadcast(table)
        if count * len(table.columns) <= MAX_BROADCAST_VALUES
        else table
    )


def join_aggregate(df: DataFrame, aggregate: DataFrame, key: str) -> DataFrame:
    """Join `df` to an aggregate grouped by the same key, allowing AQE to split skewed partitions.

    AQE optimises a skewed join only if both sides come straight from a shuffle. The no-op coalesce
    hides the aggregate's partitioning from the planner, which forces another shuffle.
    """
    return df.join(aggregate.coalesce(_MAX_PARTITIONS), key)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, since results cannot be joined back to them."""
    return docs.filter(col("doc_id").isNotNull())


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return documents whose `doc_id` is non-null and not in `rejected`, with all their columns."""
    rejected_ids = materialise_lookup(rejected.select("doc_id"))
    return drop_null_ids(docs).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
