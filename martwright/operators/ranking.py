"""Exact, distributed row numbering and ranking.

A window function sorts each window partition in a single task, which does not scale to ranking all
buyers, or all sellers in a month. Instead, rows are range-partitioned on the full sort key,
numbered within each partition, and offset by the row counts of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    when,
)

from martwright.functions.numeric import ColumnOrName
from martwright.sources.scratch import materialise

# `monotonically_increasing_id` holds the row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def index_in_partition() -> Column:
    """Return the row's zero-based index within its Spark partition."""
    return monotonically_increasing_id().bitwiseAND(_INDEX_MASK)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Count the rows in each partition of a materialised DataFrame."""
    sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    return [
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0) + 1)
    ]


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> tuple[DataFrame, int]:
    """Add a global, one-based row number and return the DataFrame with its row count.

    End `order_by` with a unique key. That makes positions deterministic and spreads a heavily
    skewed value over multiple partitions. The sorted rows are materialised because Spark
    resamples the range boundaries each time it evaluates a plan.
    """
    sorted_df = materialise(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    offsets, row_count = [], 0
    for partition_size in count_rows_per_partition(sorted_df):
        offsets.append(f"{row_count + 1}L")
        row_count += partition_size
    offset = expr(f"array({', '.join(offsets)})")[spark_partition_id()]
    return sorted_df.withColumn(output_col, offset + index_in_partition()), row_count


def with_rank_in_group(
    df: DataFrame, group: str, value: str, key: str, output_col: str = "rank"
) -> DataFrame:
    """Rank rows by descending `value` within groups of any size, handling ties like SQL `RANK`.

    `key` must be unique within a group, and none of the three columns may contain nulls. Rows are
    ranked within their range partition, then offset using a summary with one row per group and
    partition.
    """
    order_by = [group, desc(value), key]
    sorted_df = materialise(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    indexed = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_index": index_in_partition()}
    )
    range_stats = indexed.groupBy("_range", group).agg(
        count("*").alias("_rows"),
        F.max(value).alias("_top"),
        F.min(value).alias("_bottom"),
        (F.min(struct(value, "_index"))["_index"] - F.min("_index")).alias(
            "_above_bottom"
        ),
    )
    window = Window.partitionBy(group).orderBy("_range")
    range_stats = range_stats.withColumn(
        "_before", F.sum("_rows").over(window) - col("_rows")
    )
    # Tied rows can span consecutive partitions, and take their rank from the first of them.
    tie_start = F.min(expr("_before + _above_bottom")).over(
        Window.partitionBy(group, "_bottom")
    )
    continues_tie = lag("_bottom").over(window) == col("_top")
    tie_offset = when(continues_tie, lag("_began").over(window))
    offsets = range_stats.withColumn("_began", tie_start).withColumn(
        "_above_tie", tie_offset
    )

    local_rank = rank().over(Window.partitionBy("_range", group).orderBy(desc(value)))
    offset = coalesce(when(col(value) == col("_top"), col("_above_tie")), "_before")
    ranked = (
        indexed.drop("_index")
        .withColumn("_local", local_rank)
        .join(offsets, ["_range", group])
    )
    return ranked.select(*df.columns, (offset + col("_local")).alias(output_col))


def get_top_n(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first `n` rows in the given order, numbered by a leading `place` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")
