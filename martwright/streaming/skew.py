"""Salted joins and deduplication for streams with skewed keys.

Spark runs stateful streams without adaptive query execution and deduplicates them without
map-side aggregation, so all rows for a hot key would go to a single task. To avoid this, hot keys
are detected as files arrive and their rows are salted with the source partition ID. The set of
hot keys affects only performance and may change on any restart.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Any key these limits exclude has under 0.1% of the rows, or too few to slow down a task.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 5000

_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a column, stored as hashes to bound the size of each entry."""

    column: str
    hashes: Sequence[int] = ()

    @classmethod
    def among(cls, df: DataFrame, column: str) -> "HotKeys":
        """Detect the hot keys of `column` in a static DataFrame."""
        counts_df = df.groupBy(xxhash64(column).alias("hash")).count()
        hot_keys_df = counts_df.filter(col("count") >= MIN_HOT_ROWS).orderBy(
            desc("count")
        )
        return cls(column, [row["hash"] for row in hot_keys_df.take(MAX_HOT_KEYS)])

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return (
            expr(f"xxhash64(`{self.column}`) IN ({hashes})") if hashes else lit(False)
        )


@dataclass(frozen=True)
class LookupTable:
    """A static table, pre-partitioned so that a join shuffles only the micro-batch."""

    rows: DataFrame
    keys: HotKeys
    salts: int

    def enrich(self, stream_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the stream to the lookup table, salting hot keys."""
        salt = when(self.keys.is_hot(), spark_partition_id() % self.salts).otherwise(0)
        salted_df = stream_df.withColumn(_SALT_COLUMN, salt)
        return salted_df.join(self.rows, [self.keys.column, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )


@contextmanager
def prepared_lookup(
    table: DataFrame, keys: HotKeys, partitions: int
) -> Iterator[LookupTable]:
    """Partition and sort a table by its join key once, replicating hot-key rows for each salt.

    The result is cached with its lineage, so Spark can recompute partitions after executor loss.
    """
    max_salt = when(keys.is_hot(), partitions - 1).otherwise(0)
    salted_df = (
        table.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
        .repartition(partitions, keys.column, _SALT_COLUMN)
        .sortWithinPartitions(keys.column, _SALT_COLUMN)
        .persist()
    )
    try:
        salted_df.count()
        yield LookupTable(salted_df, keys, partitions)
    finally:
        salted_df.unpersist()


def deduplicate_stream(
    df: DataFrame, dedup_columns: Sequence[str], keys: HotKeys
) -> DataFrame:
    """Deduplicate on `dedup_columns`, keeping the first row however late its duplicates arrive.

    Rows with a hot key are first deduplicated within each salt to reduce skew.
    """
    hot_df = df.filter(keys.is_hot()).withColumn(_SALT_COLUMN, spark_partition_id())
    deduped_hot_df = hot_df.dropDuplicates([*dedup_columns, _SALT_COLUMN]).drop(
        _SALT_COLUMN
    )
    return (
        df.filter(~keys.is_hot())
        .unionByName(deduped_hot_df)
        .dropDuplicates(list(dedup_columns))
    )
