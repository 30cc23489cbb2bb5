"""Cohort retention and lifetime value, by the month of each buyer's first delivered order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from martwright.functions.dates import month_start, months_since
from martwright.functions.labels import percent_label
from martwright.functions.numeric import percent, ratio, round_scaled, total
from martwright.operators.orders import BUYER_KEY, PURCHASED_AT_COLUMN, filter_delivered

MATRIX_COHORTS = 12
MATRIX_LAST_PERIOD = 6


def collect_active_months(orders: DataFrame) -> DataFrame:
    """Collect each buyer's distinct months with a delivered order.

    The array size is bounded by the number of months in the data.
    """
    months = collect_set(month_start(PURCHASED_AT_COLUMN)).alias("months")
    return filter_delivered(orders).groupBy(BUYER_KEY).agg(months)


def explode_cohort_periods(buyers: DataFrame) -> DataFrame:
    """Explode `months` to one row per buyer and month, adding `cohort_month` and `period`."""
    return (
        buyers.withColumn("cohort_month", array_min("months"))
        .withColumn("month", explode("months"))
        .withColumn("period", months_since("cohort_month", "month"))
    )


def with_retention_rate(cohort_periods: DataFrame) -> DataFrame:
    """Add the cohort size and the percentage of the cohort active in each period."""
    initial_customers = when(col("period") == 0, col("customers"))
    cohort_size = F.max(initial_customers).over(Window.partitionBy("cohort_month"))
    rate = round_scaled(percent("customers", cohort_size), 1)
    return cohort_periods.withColumns(
        {"cohort_size": cohort_size, "retention_rate": rate}
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention per cohort, omitting periods with no active buyers."""
    cohort_periods = explode_cohort_periods(collect_active_months(fact)).groupBy(
        "cohort_month", "period"
    )
    return with_retention_rate(cohort_periods.agg(count("*").alias("customers")))


def build_cohort_matrix(
    retention: DataFrame,
    num_cohorts: int = MATRIX_COHORTS,
    last_period: int = MATRIX_LAST_PERIOD,
) -> DataFrame:
    """Pivot retention for the latest cohorts into one column per period (m0, m1, ...).

    Cohorts are sorted oldest first. Periods with no active buyers are null.
    """
    rates = [
        F.max(when(col("period") == period, col("retention_rate"))).alias(f"m{period}")
        for period in range(last_period + 1)
    ]
    matrix = retention.groupBy("cohort_month").agg(*rates)
    latest_cohorts = matrix.orderBy(desc("cohort_month")).limit(num_cohorts)
    cohort = col("cohort_month").cast("string").alias("cohort")
    return latest_cohorts.select(cohort, *matrix.columns[1:]).orderBy("cohort")


def summarise_retention(matrix: DataFrame) -> DataFrame:
    """Compute unweighted mean retention at months 0, 1 and 3, ignoring nulls."""
    means = [avg(f"m{period}").alias(f"avg_m{period}") for period in (0, 1, 3)]
    return matrix.agg(count("*").alias("cohorts"), *means)


def build_retention_heatmap(matrix: DataFrame) -> DataFrame:
    """Unpivot the matrix and label each cell with a whole percentage, or a blank if it is null."""
    rates = posexplode(array(*matrix.columns[1:])).alias("period", "retention_rate")
    label = coalesce(percent_label("retention_rate"), lit(""))
    return matrix.select("cohort", rates).withColumn("label", label)


def compute_cohort_lifetime_value(fact: DataFrame) -> DataFrame:
    """Compute cumulative GMV per acquired buyer for each cohort and month since acquisition."""
    buyer_months = (
        filter_delivered(fact)
        .groupBy(BUYER_KEY, month_start(PURCHASED_AT_COLUMN).alias("month"))
        .agg(count("*").alias("order_count"), total("payment_value").alias("gmv"))
    )
    cohort_periods = (
        buyer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(BUYER_KEY))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("customers"),
            F.sum("order_count").alias("order_count"),
            F.sum("gmv").alias("gmv"),
        )
    )

    # Forward-fill cumulative values through the gap before the cohort's next active month.
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    month_ranges = cohort_periods.withColumns(
        {
            "cohort_size": first("customers").over(cohort_window),
            "cumulative_gmv": F.sum("gmv").over(cohort_window),
            "until": coalesce(
                add_months(lead("month").over(cohort_window), -1),
                F.max("month").over(Window.partitionBy()),
            ),
        }
    )
    periods = sequence(
        *[months_since("cohort_month", bound) for bound in ("month", "until")]
    )
    is_active = col("offset") == 0
    return month_ranges.select(
        "*", posexplode(periods).alias("offset", "period")
    ).select(
        "cohort_month",
        "period",
        "cohort_size",
        when(is_active, col("order_count")).otherwise(0).alias("order_count"),
        when(is_active, col("gmv")).otherwise(0).alias("gmv"),
        "cumulative_gmv",
        ratio("cumulative_gmv", "cohort_size").alias("value_per_customer"),
    )
