"""Churn labelling, model training and evaluation queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import kpis, repurchase
from martwright.operators.churn import features, history, metrics
from martwright.operators.churn.drift import feature_drift
from martwright.operators.churn.explanations import explain
from martwright.operators.churn.features import LABEL
from martwright.operators.churn.model import (
    FORWARD_SETTINGS,
    PROBABILITY_COLUMN,
    RISK_COLUMN,
    TUNED_SETTINGS,
    ChurnModel,
)
from martwright.operators.churn.splits import with_train_test_split
from martwright.operators.churn.training import compute_loss_curve, train_with_holdout
from martwright.operators.frames import cast_decimals_to_double
from martwright.operators.orders import BUYER_KEY
from martwright.operators.rfm import DEFAULT_SNAPSHOT
from martwright.plans import churn as jobs
from martwright.plans.warehouse import write_rfm_mart
from martwright.queries.inputs import (
    create_result_folder,
    create_warehouse,
    load_order_fact,
)
from martwright.sources.warehouse import FACT_TABLE

RESCORE_SNAPSHOT = DEFAULT_SNAPSHOT + timedelta(days=30)

_OUTCOME_COLUMNS = (LABEL, "subset", PROBABILITY_COLUMN, RISK_COLUMN)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM features, order averages and churn label (inactive over 180 days)."""
    return cast_decimals_to_double(_load_churn_features(spark, data_dir))


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of buyers, stratified by churn label."""
    return with_train_test_split(
        _load_inactivity_features(spark, data_dir).select(BUYER_KEY, LABEL)
    )


def churn_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate at the start of each past month, with new and won-back buyer counts."""
    return history.compute_churn_rate_history(load_order_fact(spark, data_dir))


def gmv_by_buyer_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly GMV by buyer status: new, retained or won back."""
    return cast_decimals_to_double(
        history.compute_gmv_by_buyer_status(load_order_fact(spark, data_dir))
    )


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repurchase survival curves for first-time and repeat buyers, with right censoring."""
    return repurchase.compute_repurchase_survival(load_order_fact(spark, data_dir))


def late_delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review scores and repurchase rates for late and on-time deliveries by state."""
    return cast_decimals_to_double(
        repurchase.compute_late_delivery_outcomes(load_order_fact(spark, data_dir))
    )


def churn_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the forward model's training data and current buyers."""
    fact = load_order_fact(spark, data_dir)
    return feature_drift(
        features.build_forward_features(fact), features.build_inactivity_features(fact)
    )


def churn_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default model on warehouse tables and write every buyer's score."""
    warehouse = create_warehouse(spark)
    warehouse.write(FACT_TABLE, load_order_fact(spark, data_dir))
    write_rfm_mart(warehouse)
    scored = jobs.write_churn_scores(warehouse, create_result_folder(spark))
    return scored.select(BUYER_KEY, "segment", *_OUTCOME_COLUMNS)


def churn_model_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the tuned (larger, subsampled) model, then score every buyer."""
    run = jobs.train_and_save(
        _load_inactivity_features(spark, data_dir),
        TUNED_SETTINGS,
        create_result_folder(spark),
    )
    return run.scored().select(BUYER_KEY, *_OUTCOME_COLUMNS)


def churn_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's training and holdout loss after each boosting iteration."""
    return compute_loss_curve(
        _load_inactivity_features(spark, data_dir), TUNED_SETTINGS
    )


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's feature importances in descending order."""
    return train_with_holdout(
        _load_inactivity_features(spark, data_dir)
    ).model.importances(spark)


def churn_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default model's precision, recall, F1, accuracy and ROC AUC on the holdout set."""
    return metrics.build_holdout_report(
        train_with_holdout(_load_inactivity_features(spark, data_dir)).scored_test()
    )


def churn_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the default model's score for each buyer with Shapley values for the six features."""
    return cast_decimals_to_double(
        explain(*train_with_holdout(_load_inactivity_features(spark, data_dir)))
    )


def churn_rescore_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers before saving and after reloading the model, then rescore 30 days later."""
    fact = load_order_fact(spark, data_dir)
    results = create_result_folder(spark)
    run = train_with_holdout(features.build_inactivity_features(fact))
    model_path = run.model.save(results, jobs.MODEL)

    original_scores = (
        run.scored()
        .withColumnRenamed(PROBABILITY_COLUMN, "probability_before")
        .drop(RISK_COLUMN)
    )
    reloaded_scores = ChurnModel.load(spark, model_path).score(original_scores)
    baseline_scores = reloaded_scores.select(
        BUYER_KEY,
        "probability_before",
        reloaded_scores[PROBABILITY_COLUMN].alias("probability_reloaded"),
    )
    rescored = jobs.rescore(fact, results, model_path, RESCORE_SNAPSHOT)
    return baseline_scores.join(
        rescored.select(
            BUYER_KEY, "recency_days", LABEL, PROBABILITY_COLUMN, RISK_COLUMN
        ),
        BUYER_KEY,
    )


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the churn rate, high-risk buyers, champions and repeat buyers."""
    return kpis.churn_summary(
        train_with_holdout(_load_churn_features(spark, data_dir)).scored()
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers in each risk band of the default model."""
    return kpis.risk_distribution(
        train_with_holdout(_load_inactivity_features(spark, data_dir)).scored()
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, spend, frequency and predicted churn."""
    return kpis.build_segment_profile(
        train_with_holdout(_load_churn_features(spark, data_dir)).scored()
    )


def churn_forward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features as of a cutoff, labelled churned if no purchase follows within 180 days."""
    return cast_decimals_to_double(_load_forward_features(spark, data_dir))


def churn_forward_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts churn over the next 180 days, then score every buyer."""
    run = jobs.train_forward_model(
        load_order_fact(spark, data_dir), create_result_folder(spark)
    )
    return run.scored().select(BUYER_KEY, *_OUTCOME_COLUMNS)


def churn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward model's calibration curve on the holdout set."""
    run = train_with_holdout(_load_forward_features(spark, data_dir), FORWARD_SETTINGS)
    return metrics.compute_calibration_curve(run.scored_test())


def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact univariate ROC AUC against the forward churn label."""
    return metrics.compute_feature_auc(_load_forward_features(spark, data_dir))


def churn_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 180-day inactivity rule as a baseline for churn over the next 180 days."""
    return metrics.build_classification_report(
        _load_forward_features(spark, data_dir), features.is_inactive()
    )


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward model's out-of-fold scores and ROC AUC over five stratified folds."""
    return jobs.cross_validate_forward_model(load_order_fact(spark, data_dir))


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the active buyers, ranked by spend at risk from churn."""
    fact = load_order_fact(spark, data_dir)
    model = train_with_holdout(
        features.build_forward_features(fact), FORWARD_SETTINGS
    ).model
    return cast_decimals_to_double(
        jobs.write_retention_targets(fact, create_result_folder(spark), model)
    )


def _load_inactivity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_inactivity_features(load_order_fact(spark, data_dir))


def _load_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_churn_features(load_order_fact(spark, data_dir))


def _load_forward_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_forward_features(load_order_fact(spark, data_dir))
