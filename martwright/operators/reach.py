"""Approximate distinct buyer counts for any period from monthly HyperLogLog sketches.

Distinct counts are not additive across months, but sketches can be merged. Once they are stored,
queries over longer periods do not need to rescan the orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    quarter,
    substring,
    xxhash64,
)

from martwright.functions.dates import month_start
from martwright.operators.freight import STATE_COLUMN, filter_delivered_with_state
from martwright.operators.orders import BUYER_KEY

# 2^15 registers: at most 32 KiB per sketch, for a standard error of about 0.6%.
SKETCH_PRECISION = 15


def build_monthly_sketches(
    fact: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count delivered orders and build an HLL sketch of their buyers per state and month."""
    return (
        filter_delivered_with_state(fact)
        .groupBy(STATE_COLUMN, "order_month")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg(xxhash64(BUYER_KEY), precision).alias("buyers"),
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers per state by month, quarter, year and overall."""
    first_day = month_start("order_month")
    year = substring("order_month", 1, 4)
    periods = {
        "month": col("order_month"),
        "quarter": concat(year, lit("-Q"), quarter(first_day).cast("string")),
        "year": year,
        "all": lit("all"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(
            [STATE_COLUMN, "order_count", "buyers"], list(periods), "grain", "period"
        )
        .groupBy(STATE_COLUMN, "grain", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )
