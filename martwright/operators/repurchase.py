"""Repurchase rates and time-to-repurchase survival analysis.

Orders are first reduced to one row per buyer and purchase date. This limits window partition skew:
a wholesaler with a third of all orders contributes no more rows than a daily shopper.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lead,
    product,
    row_number,
    when,
)

from martwright.functions.dates import elapsed_days, start_of_day
from martwright.functions.numeric import percent, ratio, total
from martwright.operators.churn.features import IDLE_DAYS
from martwright.operators.freight import STATE_COLUMN, filter_delivered_with_state
from martwright.operators.orders import BUYER_KEY, PURCHASED_AT_COLUMN, filter_delivered
from martwright.operators.rfm import DEFAULT_SNAPSHOT


def compute_repurchase_survival(
    fact: DataFrame, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute Kaplan-Meier survival curves of time to repurchase for first-time and repeat buyers.

    Each purchase date starts an interval that ends on the buyer's next purchase date. Intervals
    `still_open` at the snapshot are right-censored, counting as at risk for their observed length.
    """
    day = col("day")
    buyer_window = Window.partitionBy(BUYER_KEY).orderBy("day")
    purchase_days = filter_delivered(fact).select(
        BUYER_KEY, col(PURCHASED_AT_COLUMN).cast("date").alias("day")
    )
    next_purchase = lead(day).over(buyer_window)
    cutoff = start_of_day(snapshot).cast("date")
    buyer_type = when(row_number().over(buyer_window) == 1, "first").otherwise("repeat")
    intervals = (
        purchase_days.filter(day <= cutoff)
        .distinct()
        .select(
            buyer_type.alias("buyer_type"),
            datediff(coalesce(next_purchase, cutoff), day)
            .cast("long")
            .alias("idle_days"),
            next_purchase.isNotNull().alias("ended"),
        )
    )
    event_counts = intervals.groupBy("buyer_type", "idle_days").agg(
        count_if("ended").alias("returned"), count_if(~col("ended")).alias("still_open")
    )
    type_window = Window.partitionBy("buyer_type")
    at_risk = F.sum(expr("returned + still_open")).over(
        type_window.orderBy(desc("idle_days"))
    )
    survival = product(1 - ratio("returned", "at_risk")).over(
        type_window.orderBy("idle_days")
    )
    return event_counts.select(
        "buyer_type", "idle_days", at_risk.alias("at_risk"), "returned", "still_open"
    ).withColumn("survival", survival)


def compute_late_delivery_outcomes(
    fact: DataFrame, snapshot: date = DEFAULT_SNAPSHOT, horizon_days: int = IDLE_DAYS
) -> DataFrame:
    """Compare GMV, review score and repurchase rate for late and on-time deliveries per state.

    An order counts as observed if it was placed at least `horizon_days` before the snapshot, and
    as followed if its buyer also placed a strictly later order within that horizon.
    """
    purchased_at = col(PURCHASED_AT_COLUMN)
    day = purchased_at.cast("date").alias("day")
    purchase_days = (
        filter_delivered(fact)
        .groupBy(BUYER_KEY, day)
        .agg(F.min(purchased_at), F.max(purchased_at))
    )
    next_purchase = lead("opened").over(Window.partitionBy(BUYER_KEY).orderBy("day"))
    purchase_days = purchase_days.toDF(BUYER_KEY, "day", "opened", "closed").withColumn(
        "resumed", next_purchase
    )

    delivery_date = col("order_delivered_customer_date").cast("date")
    is_late = delivery_date > col("order_estimated_delivery_date").cast("date")
    punctuality = when(is_late, "late").when(~is_late, "on_time").otherwise("unknown")
    is_observed = purchased_at <= start_of_day(snapshot - timedelta(days=horizon_days))
    has_repurchase = (purchased_at < col("closed")) | (
        elapsed_days(purchased_at, "resumed") <= horizon_days
    )
    return (
        filter_delivered_with_state(fact)
        .withColumn("day", day)
        .join(purchase_days, [BUYER_KEY, "day"])
        .groupBy(STATE_COLUMN, punctuality.alias("punctuality"))
        .agg(
            count("*").alias("order_count"),
            total("payment_value").alias("gmv"),
            avg("avg_review_score").alias("avg_review"),
            count_if(is_observed).alias("observed_orders"),
            count_if(is_observed & has_repurchase).alias("followed_orders"),
        )
        .withColumn("repurchase_rate", percent("followed_orders", "observed_orders"))
    )
