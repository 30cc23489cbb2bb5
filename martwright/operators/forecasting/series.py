"""Monthly time series: one row per key and month, with `ds` (the month start) and `actual`.

Months without orders have no row. Series length is bounded by the number of months in the data,
so each series fits in one task and any number of them can be partitioned by key across the
cluster. With no keys there is a single series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    when,
)

from martwright.functions.dates import month_start
from martwright.functions.numeric import flag, total
from martwright.operators.categories import CATEGORY, join_categories
from martwright.operators.orders import PURCHASED_AT_COLUMN, filter_delivered

# Default number of months to forecast, and to hold out for evaluation.
HORIZON = 6
HOLDOUT = 3

_ZERO_TOLERANCE = 1e-6
_MACHINE_EPSILON = 2.0**-52


def build_gmv_series(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate delivered GMV by `keys` and month, excluding rows with a null key."""
    orders = filter_delivered(fact)
    for key in keys:
        orders = orders.filter(col(key).isNotNull())
    return _sum_by_month(orders, keys, "payment_value")


def build_gmv_series_from_mart(monthly_revenue: DataFrame) -> DataFrame:
    """Build the total GMV series from the monthly revenue mart."""
    actual = col("gmv").cast("double").alias("actual")
    return monthly_revenue.select(month_start("order_month").alias("ds"), actual)


def build_category_series(
    fact: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate delivered item revenue by category and month."""
    by_order = join_categories(items, products).groupBy("order_id", CATEGORY)
    delivered_revenue = by_order.agg(F.sum("price").alias("price")).join(
        filter_delivered(fact).select("order_id", PURCHASED_AT_COLUMN), "order_id"
    )
    return _sum_by_month(delivered_revenue, [CATEGORY], "price")


def build_partner_series(reports: DataFrame) -> DataFrame:
    """Aggregate partner shop GMV by state and month, after dropping exact duplicate reports."""
    deduplicated = reports.filter(col("customer_state").isNotNull()).distinct()
    return _sum_by_month(deduplicated, ["customer_state"], "gmv", "sales_date")


def with_time_index(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `t`, the zero-based row index within each series, and the series `length`."""
    series_window = Window.partitionBy(*keys)
    return series.withColumns(
        {
            "t": row_number().over(series_window.orderBy("ds")) - 1,
            "length": count("*").over(series_window),
        }
    )


def with_future_months(
    series: DataFrame, keys: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Index each series and append `horizon` future months, flagged by `is_forecast`."""
    if horizon < 0:
        raise ValueError(f"horizon must not be negative: {horizon}")
    months_ahead = when(col("t") == col("length") - 1, horizon).otherwise(0)
    step = col("step")
    return (
        with_time_index(series, keys)
        .withColumn("step", explode(sequence(lit(0), months_ahead)))
        .select(
            *keys,
            add_months("ds", step).alias("ds"),
            (col("t") + step).alias("t"),
            when(step == 0, col("actual")).alias("actual"),
            flag(step > 0).alias("is_forecast"),
        )
    )


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 to remove floating-point noise from a fit."""
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)


def absolute_percentage_error() -> Column:
    """Return the absolute percentage error of `yhat` against `actual`.

    The denominator is floored at machine epsilon, so a zero `actual` gives a huge error, not null.
    """
    actual = col("actual")
    return (
        F.abs(actual - col("yhat"))
        / greatest(F.abs(actual), lit(_MACHINE_EPSILON))
        * 100
    )


def _sum_by_month(
    df: DataFrame,
    keys: Sequence[str],
    amount_column: str,
    date_column: str = PURCHASED_AT_COLUMN,
) -> DataFrame:
    by_month = df.groupBy(*keys, month_start(date_column).alias("ds"))
    return by_month.agg(total(amount_column).cast("double").alias("actual"))
