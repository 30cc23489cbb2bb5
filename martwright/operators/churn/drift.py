"""Feature drift detection between a model's training data and current buyers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    when,
    zeroifnull,
)

from martwright.functions.numeric import ratio, round_significant
from martwright.operators.churn.features import FEATURES
from martwright.operators.frames import union_all
from martwright.operators.orders import BUYER_KEY
from martwright.operators.ranking import with_position

BINS = 10

_DIGITS = 9
_MIN_SHARE = 0.0001


def feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's population stability index (PSI), binned by exact baseline deciles.

    Returns one row per feature and non-empty bin, or no rows if the baseline is empty.
    A PSI above 0.25 is a common threshold for retraining.
    """
    ranked, row_count = with_position(
        _unpivot_features(baseline, features), ["feature", "value", BUYER_KEY]
    )
    buyer_count = row_count // len(features)
    decile_ranks = [-(-i * buyer_count // BINS) for i in range(1, BINS)]
    edge_positions = {
        name: [index * buyer_count + rank for rank in decile_ranks]
        for index, name in enumerate(sorted(features))
    }
    is_edge = col("position").isin(
        [pos for positions in edge_positions.values() for pos in positions]
    )
    edge_values = dict(ranked.filter(is_edge).select("position", "value").collect())

    def assign_bin(name: str) -> Column:
        above_edge = [
            (col("value") > edge_values.get(pos)).cast("long")
            for pos in edge_positions[name]
        ]
        return when(col("feature") == name, sum(above_edge, lit(1)))

    is_baseline = col("position").isNotNull()
    counts = (
        union_all([ranked, _unpivot_features(current, features)])
        .filter(lit(buyer_count > 0))
        .groupBy("feature", coalesce(*map(assign_bin, features)).alias("bin"))
        .agg(
            count_if(is_baseline).alias("baseline_customers"),
            count_if(~is_baseline).alias("current_customers"),
        )
    )
    feature_window = Window.partitionBy("feature")
    expected, actual = (
        greatest(
            ratio(count_col, F.sum(count_col).over(feature_window)), lit(_MIN_SHARE)
        )
        for count_col in ("baseline_customers", "current_customers")
    )
    by_bin = counts.withColumn("bin_psi", (actual - expected) * log(actual / expected))
    return by_bin.withColumn("feature_psi", F.sum("bin_psi").over(feature_window))


def _unpivot_features(buyers: DataFrame, features: Sequence[str]) -> DataFrame:
    rounded = [
        zeroifnull(round_significant(name, _DIGITS)).alias(name) for name in features
    ]
    return buyers.select(BUYER_KEY, *rounded).unpivot(
        BUYER_KEY, list(features), "feature", "value"
    )
