"""Revenue trends for delivered orders. GMV (gross merchandise value) is the sum of payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    first,
    lag,
    lit,
    month,
    row_number,
    when,
)

from martwright.functions.dates import month_start
from martwright.functions.numeric import exact_mean, growth, ratio, total
from martwright.operators.frames import cast_decimals_to_double
from martwright.operators.orders import BUYER_KEY, filter_delivered
from martwright.operators.ranking import with_rank_in_group

MOVING_AVERAGE_ROWS = 3


def compute_monthly_totals(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate delivered orders into counts, GMV and averages by month and optional `keys`."""
    return (
        filter_delivered(fact)
        .groupBy(*keys, "order_month")
        .agg(
            count("*").alias("order_count"),
            count_distinct(BUYER_KEY).alias("unique_customers"),
            total("payment_value").alias("gmv"),
            exact_mean("payment_value").alias("avg_order_value"),
            avg("avg_review_score").alias("avg_review"),
            exact_mean("total_freight").alias("avg_freight"),
        )
    )


def with_trend(monthly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add lagged GMV, month-over-month growth and a moving average.

    The windows are row-based, so they skip months without orders. Each window partition holds one
    row per month, regardless of order volume.
    """
    month_window = Window.partitionBy(*keys).orderBy("order_month")
    rolling_window = month_window.rowsBetween(
        1 - MOVING_AVERAGE_ROWS, Window.currentRow
    )
    previous_gmv = lag("gmv").over(month_window)
    return monthly.withColumns(
        {
            "gmv_lag1": previous_gmv,
            "mom_growth": growth("gmv", previous_gmv),
            "gmv_3m_avg": when(
                row_number().over(month_window) >= MOVING_AVERAGE_ROWS,
                F.sum("gmv").over(rolling_window).cast("double") / MOVING_AVERAGE_ROWS,
            ),
        }
    )


def build_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Build the monthly revenue mart in chronological order."""
    return with_trend(compute_monthly_totals(fact)).orderBy("order_month")


def refresh_months(
    monthly: DataFrame, fact: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Recompute only `months` from the fact table, then recalculate trends for the whole mart."""
    needs_refresh = col("order_month").isin(list(months))
    recomputed = compute_monthly_totals(fact.filter(needs_refresh))
    unchanged = monthly.filter(~needs_refresh).select(*recomputed.columns)
    return with_trend(unchanged.unionByName(recomputed)).orderBy("order_month")


def build_restatement_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the mart by month, using 0 for a month missing from either one."""

    def alias_metrics(suffix: str) -> list[Column]:
        return [
            col("order_count").alias(f"orders_{suffix}"),
            col("unique_customers").alias(f"customers_{suffix}"),
            col("gmv").alias(f"gmv_{suffix}"),
        ]

    metric_columns = [
        f"{metric}_{suffix}"
        for metric in ("orders", "customers", "gmv")
        for suffix in ("before", "after")
    ]
    joined = before.select("order_month", *alias_metrics("before")).join(
        after.select(
            "order_month", *alias_metrics("after"), "mom_growth", "gmv_3m_avg"
        ),
        "order_month",
        "full",
    )
    gmv_change = (col("gmv_after") - col("gmv_before")).alias("gmv_change")
    return (
        joined.fillna(0, metric_columns)
        .select("order_month", *metric_columns, gmv_change, "mom_growth", "gmv_3m_avg")
        .orderBy("order_month")
    )


def classify_growth_direction(monthly: DataFrame) -> DataFrame:
    """Return the months with non-null growth, labelled 'positive' (0 or more) or 'negative'."""
    direction = when(col("mom_growth") >= 0, "positive").otherwise("negative")
    return monthly.filter(col("mom_growth").isNotNull()).select(
        "order_month", "mom_growth", direction.alias("direction")
    )


def compute_annual_growth(monthly: DataFrame) -> DataFrame:
    """Compute annual orders and GMV, with year-over-year growth and CAGR since the first year.

    Partial years are not annualised. `like_for_like_yoy` corrects for them by comparing only
    the calendar months present in both years.
    """
    year = col("order_year")
    first_day = month_start("order_month")

    def lag_one_year(name: str, window: WindowSpec) -> Column:
        return when(lag(year).over(window) == year - 1, lag(name).over(window))

    same_month_window = Window.partitionBy(month(first_day)).orderBy(year)
    annual_totals = (
        monthly.withColumn("order_year", F.year(first_day).cast("long"))
        .withColumn("gmv_year_before", lag_one_year("gmv", same_month_window))
        .groupBy(year)
        .agg(
            count("*").alias("months"),
            F.sum("order_count").alias("order_count"),
            F.sum("gmv").alias("gmv"),
            F.sum(when(col("gmv_year_before").isNotNull(), col("gmv"))).alias(
                "matched"
            ),
            F.sum("gmv_year_before").alias("matched_before"),
        )
    )

    year_window = Window.orderBy(year)
    first_gmv = first("gmv").over(year_window)
    num_years = year - first(year).over(year_window)
    cagr = when(
        (num_years > 0) & (first_gmv > 0) & (col("gmv") > 0),
        (F.pow(ratio("gmv", first_gmv), ratio(lit(1), num_years)) - 1) * 100,
    )
    return annual_totals.select(
        year,
        "months",
        "order_count",
        "gmv",
        growth("order_count", lag_one_year("order_count", year_window)).alias(
            "order_yoy"
        ),
        growth("gmv", lag_one_year("gmv", year_window)).alias("gmv_yoy"),
        growth("matched", "matched_before").alias("like_for_like_yoy"),
        cagr.alias("gmv_cagr"),
    )


def compute_seller_monthly_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly GMV per seller, with growth, moving average and rank within the month.

    Each order is attributed to its first seller.
    """
    keys = ["seller_id"]
    totals = compute_monthly_totals(
        fact.filter(col("seller_id").isNotNull()), keys
    ).select("seller_id", "order_month", "order_count", "unique_customers", "gmv")
    trends = cast_decimals_to_double(with_trend(totals, keys))
    return with_rank_in_group(trends, "order_month", "gmv", "seller_id", "month_rank")
