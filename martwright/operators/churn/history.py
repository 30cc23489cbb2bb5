"""Monthly churn rate history and GMV by buyer status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from martwright.functions.dates import elapsed_days, month_start, months_since
from martwright.functions.numeric import percent, total
from martwright.operators.churn.features import IDLE_DAYS
from martwright.operators.orders import BUYER_KEY, PURCHASED_AT_COLUMN, filter_delivered

_EVENTS = ("joined", "lapsed", "returned")


def compute_churn_rate_history(
    fact: DataFrame, inactivity_days: int = IDLE_DAYS
) -> DataFrame:
    """Compute the churn rate and total, churned, new and won-back buyers at the start of each month.

    A cross join of buyers and snapshots would produce a row per buyer per month. Instead, events
    record each buyer's status changes, and cumulative sums over those events give the totals at
    each snapshot.
    """
    status_changes = _count_status_changes(fact, inactivity_days)
    snapshot_window = Window.orderBy("snapshot")
    last_snapshot = F.max(when(col("had_orders"), col("snapshot"))).over(
        Window.partitionBy()
    )
    running_totals = status_changes.withColumns(
        {
            "customers": F.sum("joined").over(snapshot_window),
            "churned_customers": F.sum(col("lapsed") - col("returned")).over(
                snapshot_window
            ),
            "until": least(
                add_months(lead("snapshot").over(snapshot_window), -1), last_snapshot
            ),
        }
    ).filter(col("snapshot") <= col("until"))

    # Forward-fill the totals across snapshots with no status changes.
    month_offsets = sequence(lit(0), months_since("snapshot", "until").cast("int"))
    is_event_month = col("offset") == 0
    return running_totals.withColumn("offset", explode(month_offsets)).select(
        add_months("snapshot", "offset").alias("snapshot"),
        "customers",
        "churned_customers",
        percent("churned_customers", "customers").alias("churn_rate"),
        when(is_event_month, col("joined")).otherwise(0).alias("new_customers"),
        when(is_event_month, col("returned")).otherwise(0).alias("won_back"),
    )


def compute_gmv_by_buyer_status(
    fact: DataFrame, inactivity_days: int = IDLE_DAYS
) -> DataFrame:
    """Aggregate monthly buyers, orders and GMV by buyer status at their first order of the month.

    A buyer is 'new' in their first month, 'won_back' if they had been inactive for more than
    `inactivity_days`, and 'retained' otherwise. Each buyer's window partition has one row per month.
    """
    buyer_months = (
        filter_delivered(fact)
        .groupBy(BUYER_KEY, "order_month")
        .agg(
            F.min(PURCHASED_AT_COLUMN).alias("first_order"),
            F.max(PURCHASED_AT_COLUMN).alias("last_order"),
            count("*").alias("order_count"),
            F.sum("payment_value").alias("gmv"),
        )
    )
    previous_order_at = lag("last_order").over(
        Window.partitionBy(BUYER_KEY).orderBy("order_month")
    )
    gap_days = col("idle_days")
    status = (
        when(gap_days.isNull(), "new")
        .when(gap_days > inactivity_days, "won_back")
        .otherwise("retained")
    )
    totals = (
        buyer_months.withColumn(
            "idle_days", elapsed_days(previous_order_at, "first_order")
        )
        .groupBy("order_month", status.alias("standing"))
        .agg(
            count("*").alias("customers"),
            F.sum("order_count").alias("order_count"),
            total("gmv").alias("gmv"),
        )
    )
    monthly_gmv = F.sum("gmv").over(Window.partitionBy("order_month"))
    return totals.withColumn("gmv_share", percent("gmv", monthly_gmv))


def _count_status_changes(fact: DataFrame, inactivity_days: int) -> DataFrame:
    """For each snapshot, count buyers who joined, lapsed or returned since the previous one."""
    monthly_last_orders = (
        filter_delivered(fact)
        .groupBy(
            BUYER_KEY, add_months(month_start(PURCHASED_AT_COLUMN), 1).alias("seen_at")
        )
        .agg(F.max(PURCHASED_AT_COLUMN).alias("last_order"))
    )
    active_until = (
        col("last_order")
        + make_dt_interval(lit(inactivity_days + 1))
        - expr("INTERVAL 1 MICROSECOND")
    )
    seen_at = col("seen_at")
    churn_at = add_months(month_start(active_until), 1)

    buyer_window = Window.partitionBy(BUYER_KEY).orderBy(seen_at)
    previous_churn_at = lag(churn_at).over(buyer_window)
    next_seen_at = lead(seen_at).over(buyer_window)
    was_churned = coalesce(previous_churn_at < seen_at, lit(False))
    is_active = churn_at > seen_at
    will_churn = (next_seen_at.isNull() | (churn_at < next_seen_at)) & (
        is_active | ~was_churned
    )

    def build_event(snapshot: Column, had_orders: bool, **conditions: Column) -> Column:
        flags = [conditions.get(name, lit(False)).alias(name) for name in _EVENTS]
        return struct(
            snapshot.alias("snapshot"), lit(had_orders).alias("had_orders"), *flags
        )

    events = array(
        build_event(
            seen_at,
            True,
            joined=previous_churn_at.isNull(),
            returned=was_churned & is_active,
        ),
        build_event(churn_at, False, lapsed=will_churn),
    )
    count_aggs = [count_if(name).alias(name) for name in _EVENTS]
    return (
        monthly_last_orders.select(events.alias("events"))
        .select(inline("events"))
        .groupBy("snapshot")
        .agg(bool_or("had_orders").alias("had_orders"), *count_aggs)
    )
