"""Per-buyer features and churn labels.

There are two labels. The inactivity label marks buyers whose last order is over 180 days old.
It is derived from the `recency_days` feature (target leakage), so a model only relearns that rule.
The forward-looking label covers the 180 days after a cutoff, with features computed as of that
cutoff, so a model trained on it predicts future churn.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from martwright.functions.dates import start_of_day
from martwright.functions.numeric import exact_mean, flag
from martwright.operators.orders import BUYER_KEY, PURCHASED_AT_COLUMN, filter_delivered
from martwright.operators.rfm import (
    DEFAULT_SNAPSHOT,
    compute_buyer_value,
    with_rfm_scores,
)
from martwright.sources.schemas import RFM_SEGMENTS

LABEL = "churned"

# Input feature columns for churn models.
FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "freight_ratio",
    "clv_proxy",
)

IDLE_DAYS = 180
DEFAULT_CUTOFF = DEFAULT_SNAPSHOT - timedelta(days=IDLE_DAYS)

# Freight-to-price ratio imputed for buyers whose orders have no price.
ASSUMED_FREIGHT_RATIO = 0.1

_PROFILE_COLUMNS = (
    *RFM_SEGMENTS,
    "avg_order_value",
    "freight_ratio",
    "avg_review",
    "n_orders",
)


def is_inactive(inactivity_days: int = IDLE_DAYS) -> Column:
    """Return whether a buyer's last order is more than `inactivity_days` old."""
    return col("recency_days") > inactivity_days


def with_churn_label(buyers: DataFrame, inactivity_days: int = IDLE_DAYS) -> DataFrame:
    """Add the `churned` label: 1 for inactive buyers, otherwise 0."""
    return buyers.withColumn(LABEL, flag(is_inactive(inactivity_days)))


def model_features(orders: DataFrame, snapshot: date) -> DataFrame:
    """Compute the six model features per buyer from batch or streaming orders."""
    return compute_buyer_value(orders, snapshot, *_order_mean_aggs()).select(
        BUYER_KEY, *FEATURES
    )


def build_inactivity_features(
    fact: DataFrame, snapshot: date = DEFAULT_SNAPSHOT, inactivity_days: int = IDLE_DAYS
) -> DataFrame:
    """Build the minimal training dataset: six model features and the inactivity label per buyer."""
    return with_churn_label(
        model_features(filter_delivered(fact), snapshot), inactivity_days
    )


def build_churn_features(
    fact: DataFrame, snapshot: date = DEFAULT_SNAPSHOT, inactivity_days: int = IDLE_DAYS
) -> DataFrame:
    """Build each buyer's RFM columns, order averages and inactivity label in one fact table scan."""
    buyers = with_rfm_scores(
        compute_buyer_value(filter_delivered(fact), snapshot, *_order_profile_aggs())
    )
    return with_churn_label(buyers.select(*_PROFILE_COLUMNS), inactivity_days)


def build_churn_features_from_rfm(
    rfm: DataFrame, fact: DataFrame, inactivity_days: int = IDLE_DAYS
) -> DataFrame:
    """Build the same columns as `build_churn_features` from an already scored RFM mart."""
    profiles = filter_delivered(fact).groupBy(BUYER_KEY).agg(*_order_profile_aggs())
    return with_churn_label(
        rfm.join(profiles, BUYER_KEY, "left").select(*_PROFILE_COLUMNS), inactivity_days
    )


def build_forward_features(
    fact: DataFrame, cutoff: date = DEFAULT_CUTOFF, horizon_days: int = IDLE_DAYS
) -> DataFrame:
    """Build features as of the cutoff, labelling buyers with no order in the horizon as churned."""
    purchased_at = col(PURCHASED_AT_COLUMN)
    cutoff_ts = start_of_day(cutoff)
    orders = filter_delivered(fact).filter(
        purchased_at <= start_of_day(cutoff + timedelta(days=horizon_days))
    )
    # Null out post-cutoff orders instead of dropping them, to get features and label in one pass.
    masked_cols = {
        name: when(purchased_at <= cutoff_ts, col(name))
        for name in (PURCHASED_AT_COLUMN, "payment_value", "freight_ratio")
    }
    churn_label = flag(count_if(purchased_at.isNull()) == 0).alias(LABEL)
    buyers = compute_buyer_value(
        orders.withColumns(masked_cols), cutoff, *_order_mean_aggs(), churn_label
    )
    return buyers.filter(col("frequency") > 0).select(BUYER_KEY, *FEATURES, LABEL)


def _order_mean_aggs() -> list[Column]:
    return [
        coalesce(exact_mean("payment_value"), lit(0.0)).alias("avg_order_value"),
        coalesce(avg("freight_ratio"), lit(ASSUMED_FREIGHT_RATIO)).alias(
            "freight_ratio"
        ),
    ]


def _order_profile_aggs() -> list[Column]:
    return [
        *_order_mean_aggs(),
        avg("avg_review_score").alias("avg_review"),
        count("*").alias("n_orders"),
    ]
