"""Exact, distributed classification metrics for churn models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    zeroifnull,
)

from martwright.functions.numeric import ColumnOrName, ratio, round_significant, total
from martwright.operators.churn.features import FEATURES, LABEL
from martwright.operators.churn.model import PROBABILITY_COLUMN
from martwright.operators.frames import cross_join_all, create_small_dataframe

CLASS_NAMES = ("Retained", "Churned")
DECISION_THRESHOLD = 0.5

_CALIBRATION_BINS = 10
_COUNT_COLUMNS = ("support", "predicted", "correct")
_RATE_COLUMNS = ("precision", "recall", "f1")


def roc_auc(
    df: DataFrame, score_col: str = PROBABILITY_COLUMN, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC AUC per group.

    AUC is the fraction of churned-retained pairs in which the churned buyer scores higher (`wins`).
    Ties count as half, and the result is null if either class is absent. To avoid a cross join or
    score binning, buyers are counted per score and range-partitioned. Each partition contributes
    its internal wins plus its wins against all lower partitions.
    """
    churned = col("churned_customers")
    retained = col("retained_customers")
    sum_aggs = [
        total(name).alias(name)
        for name in ("churned_customers", "retained_customers", "wins")
    ]

    def merge_partials(
        partials: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        wins = col("wins") + churned.cast("double") * zeroifnull(
            F.sum(retained).over(preceding_window)
        )
        return partials.withColumn("wins", wins).groupBy(*keys).agg(*sum_aggs)

    by_score = (
        df.groupBy(*groups, score_col)
        .agg(
            count_if(col(LABEL) == 1).alias("churned_customers"),
            count_if(col(LABEL) == 0).alias("retained_customers"),
        )
        .repartitionByRange(*groups, score_col)
        .withColumns({"range": spark_partition_id(), "wins": churned / 2 * retained})
    )
    totals = merge_partials(
        merge_partials(by_score, [*groups, "range"], score_col), groups, "range"
    )
    auc = ratio("wins", churned.cast("double") * retained)
    return totals.select(*groups, churned, retained, auc.alias("roc_auc"))


def compute_feature_auc(
    buyers: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's univariate ROC AUC. Below 0.5, higher values indicate retention."""
    feature_cols = [col(name).cast("double").alias(name) for name in features]
    unpivoted = buyers.unpivot(LABEL, feature_cols, "feature", "value")
    rounded = unpivoted.withColumn("value", round_significant("value", 9))
    auc_df = roc_auc(rounded, "value", ["feature"])
    names_df = create_small_dataframe(
        buyers.sparkSession, [(name,) for name in features], "feature string"
    )
    return names_df.join(auc_df, "feature", "left").fillna(
        0, ["churned_customers", "retained_customers"]
    )


def compute_calibration_curve(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed churn rates in each non-empty probability bin of width 0.1.

    Spend at risk is weighted by probability, so scores must be calibrated, not just well ranked.
    `z_score` is the difference in standard errors; a magnitude above about 2 is significant.
    """
    probability = col(PROBABILITY_COLUMN)
    upper_edge = (
        greatest(ceil(probability * _CALIBRATION_BINS), lit(1)) / _CALIBRATION_BINS
    )
    std_error = sqrt(F.sum(probability * (1 - probability)))
    return scored.groupBy(upper_edge.alias("probability_up_to")).agg(
        count("*").alias("customers"),
        avg(probability).alias("predicted_rate"),
        avg(LABEL).alias("observed_rate"),
        ratio(F.sum(col(LABEL) - probability), std_error).alias("z_score"),
    )


def build_classification_report(buyers: DataFrame, prediction: Column) -> DataFrame:
    """Return per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    return _build_report_from_counts(_compute_confusion_counts(buyers, prediction))


def build_holdout_report(scored: DataFrame) -> DataFrame:
    """Build the classification report for scored buyers, with the overall ROC AUC on every row."""
    counts = _compute_confusion_counts(
        scored, col(PROBABILITY_COLUMN) > DECISION_THRESHOLD
    )
    return _build_report_from_counts(cross_join_all(counts, roc_auc(scored)), "roc_auc")


def _compute_confusion_counts(buyers: DataFrame, prediction: Column) -> DataFrame:
    count_aggs = []
    for label in range(len(CLASS_NAMES)):
        actual = col(LABEL) == label
        predicted = prediction.cast("int") == label
        conditions = zip(_COUNT_COLUMNS, (actual, predicted, actual & predicted))
        count_aggs += [
            count_if(condition).alias(f"{name}_{label}")
            for name, condition in conditions
        ]
    return buyers.agg(*count_aggs)


def _build_report_from_counts(counts: DataFrame, *passthrough_cols: str) -> DataFrame:
    def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
        return coalesce(ratio(numerator, denominator), lit(0.0))

    report_rows = {}
    for label, class_name in enumerate(CLASS_NAMES):
        support, predicted, correct = (
            col(f"{name}_{label}") for name in _COUNT_COLUMNS
        )
        rates = (
            divide_or_zero(correct, predicted),
            divide_or_zero(correct, support),
            divide_or_zero(2 * correct, support + predicted),
        )
        report_rows[class_name] = dict(
            zip(_COUNT_COLUMNS + _RATE_COLUMNS, (support, predicted, correct, *rates))
        )

    retained, churned = report_rows.values()
    totals = {name: retained[name] + churned[name] for name in _COUNT_COLUMNS}

    def average_rates(
        retained_weight: Column, churned_weight: Column
    ) -> dict[str, Column]:
        return {
            name: divide_or_zero(
                retained[name] * retained_weight + churned[name] * churned_weight,
                retained_weight + churned_weight,
            )
            for name in _RATE_COLUMNS
        }

    report_rows["macro avg"] = totals | average_rates(lit(1), lit(1))
    report_rows["weighted avg"] = totals | average_rates(
        retained["support"], churned["support"]
    )

    structs = [
        struct(
            lit(row_name).alias("class_name"), *[row[name].alias(name) for name in row]
        )
        for row_name, row in report_rows.items()
    ]
    accuracy = divide_or_zero(totals["correct"], totals["support"]).alias("accuracy")
    return counts.select(inline(array(*structs)), accuracy, *passthrough_cols)
