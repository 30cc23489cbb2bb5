"""Prioritisation of buyers for retention campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from martwright.operators.churn.features import IDLE_DAYS, is_inactive
from martwright.operators.churn.model import PROBABILITY_COLUMN, RISK_COLUMN, ChurnModel
from martwright.operators.orders import BUYER_KEY
from martwright.operators.ranking import with_position


def retention_targets(
    model: ChurnModel, buyers: DataFrame, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Rank active buyers by spend times churn probability, with `priority` 1 as the highest.

    `model` should be trained on the forward-looking label. A model trained on the inactivity
    label would score every active buyer as low risk.
    """
    scored = model.score(buyers.filter(~is_inactive(idle_days)))
    spend_at_risk = (
        col(PROBABILITY_COLUMN) * col("monetary").cast("double") + 0.0
    ).alias("spend_at_risk")
    targets = scored.select(
        BUYER_KEY,
        "segment",
        "recency_days",
        "monetary",
        PROBABILITY_COLUMN,
        RISK_COLUMN,
        spend_at_risk,
    )
    ranked, _ = with_position(targets, [desc("spend_at_risk"), BUYER_KEY], "priority")
    return ranked
