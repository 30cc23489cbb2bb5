"""Freight cost and delivery time metrics by destination state and shipping lane."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    percentile_approx,
    row_number,
)

from martwright.functions.numeric import exact_mean, percent, round_scaled, total
from martwright.operators.orders import filter_delivered
from martwright.operators.ranking import get_top_n

STATE_COLUMN = "customer_state"

_PERCENTILE_COLUMNS = ("delivery_days", "freight_ratio", "payment_value")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def filter_delivered_with_state(fact: DataFrame) -> DataFrame:
    """Filter to delivered orders with a non-null customer state."""
    return filter_delivered(fact).filter(col(STATE_COLUMN).isNotNull())


def compute_state_freight(fact: DataFrame) -> DataFrame:
    """Compute mean freight, order value and delivery time per state, highest `freight_pct` first.

    `freight_pct` is a ratio of means, so large orders carry more weight than small ones.
    """
    state_means = (
        filter_delivered_with_state(fact)
        .groupBy(STATE_COLUMN)
        .agg(
            F.count("*").alias("total_orders"),
            exact_mean("total_freight").alias("avg_freight"),
            exact_mean("payment_value").alias("avg_order_value"),
            avg("delivery_days").alias("avg_delivery_days"),
        )
    )
    freight_pct = round_scaled(percent("avg_freight", "avg_order_value"), 1)
    return state_means.withColumn("freight_pct", freight_pct).orderBy(
        desc("freight_pct"), STATE_COLUMN
    )


def get_top_freight_states(states: DataFrame, count: int = 15) -> DataFrame:
    """Return the top states by `freight_pct`; `chart_place` ranks them in ascending order."""
    ascending_window = Window.orderBy(asc_nulls_last("freight_pct"), STATE_COLUMN)
    top_states = get_top_n(
        states.select(STATE_COLUMN, "freight_pct"),
        count,
        [desc("freight_pct"), STATE_COLUMN],
    )
    chart_place = row_number().over(ascending_window).cast("long")
    return top_states.withColumn("chart_place", chart_place).orderBy("place")


def compute_freight_lanes(
    fact: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute freight percentage and delivery time per lane (seller state to customer state).

    Items are pre-aggregated by order and origin, so an order counts once in each of its lanes.
    """
    origins = sellers.filter(col("seller_state").isNotNull()).select(
        "seller_id", "seller_state"
    )
    shipments = (
        items.join(origins, "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(
            F.count("*").alias("items"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
        )
    )
    destinations = filter_delivered_with_state(fact).select(
        "order_id", STATE_COLUMN, "delivery_days"
    )
    return (
        shipments.join(destinations, "order_id")
        .groupBy("seller_state", STATE_COLUMN)
        .agg(
            F.sum("items").alias("item_count"),
            F.count("*").alias("order_count"),
            total("price").alias("total_price"),
            total("freight").alias("total_freight"),
            percent(total("freight"), total("price")).alias("freight_pct"),
            avg("delivery_days").alias("avg_delivery_days"),
        )
    )


def compute_state_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate the p50, p90 and p99 of delivery time, freight ratio and order value per state.

    Each percentile is an observed value with a relative rank error of at most 1 / `accuracy`. Tasks
    build mergeable sketches, so a large state's values are never shuffled to a single task.
    """
    measures = [col(name).cast("double").alias(name) for name in _PERCENTILE_COLUMNS]
    state_quantiles = (
        filter_delivered_with_state(fact)
        .unpivot(STATE_COLUMN, measures, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy(STATE_COLUMN, "measure")
        .agg(
            F.count("*").alias("value_count"),
            percentile_approx("value", list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return state_quantiles.select(
        STATE_COLUMN, "measure", "value_count", *quantile_columns
    )
