"""Train, evaluate, save and apply churn models."""

import statistics
from datetime import date

from pyspark.sql import DataFrame

from martwright.operators.churn.explanations import explain
from martwright.operators.churn.features import (
    DEFAULT_CUTOFF,
    IDLE_DAYS,
    build_churn_features,
    build_churn_features_from_rfm,
    build_forward_features,
    build_inactivity_features,
)
from martwright.operators.churn.metrics import build_holdout_report, roc_auc
from martwright.operators.churn.model import (
    DEFAULT_SETTINGS,
    FORWARD_SETTINGS,
    BoostingSettings,
    ChurnModel,
)
from martwright.operators.churn.targets import retention_targets
from martwright.operators.churn.training import (
    HoldoutResult,
    cross_validate,
    train_with_holdout,
)
from martwright.operators.kpis import churn_summary, build_segment_profile
from martwright.operators.rfm import DEFAULT_SNAPSHOT
from martwright.plans.reporting import log_summary, log
from martwright.session import run_concurrently
from martwright.sources.folders import ResultFolder
from martwright.sources.warehouse import FACT_TABLE, RFM_TABLE, Warehouse

PREDICTIONS = "churn_predictions"
IMPORTANCES = "feature_importance"
MODEL = "churn_model"
FORWARD_MODEL = "churn_forward_model"
RESCORED = "churn_rescored"
EXPLANATIONS = "churn_explanations"
TARGETS = "retention_targets"


def write_churn_scores(
    warehouse: Warehouse,
    results: ResultFolder,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Train on the inactivity label and overwrite the predictions, feature importances and model.

    Logs the churn rate, holdout metrics and segment profiles. Returns all buyers with their
    features, train/test assignment and score.
    """
    rfm, fact = warehouse.read_all([RFM_TABLE, FACT_TABLE]).values()
    training_run = train_with_holdout(
        build_churn_features_from_rfm(rfm, fact, idle_days), settings
    )
    spark = warehouse.spark
    scored = training_run.scored()

    def store_predictions() -> None:
        predictions = results.store(PREDICTIONS, scored)
        log_summary("churn", churn_summary(predictions))
        log_summary("segment", build_segment_profile(predictions))

    holdout_report = build_holdout_report(training_run.scored_test())
    run_concurrently(
        spark,
        [
            store_predictions,
            lambda: results.write(
                IMPORTANCES, training_run.model.importances(spark).coalesce(1)
            ),
            lambda: training_run.model.save(results, MODEL),
            lambda: log_summary("held-out buyers", holdout_report),
        ],
    )
    return scored


def refresh_churn_scores(
    warehouse: Warehouse, results: ResultFolder, idle_days: int = IDLE_DAYS
) -> None:
    """Score the current buyer data with the saved model and overwrite the predictions."""
    rfm, fact = warehouse.read_all([RFM_TABLE, FACT_TABLE]).values()
    model = ChurnModel.load(results.spark, results.path(MODEL))
    results.write(
        PREDICTIONS, model.score(build_churn_features_from_rfm(rfm, fact, idle_days))
    )


def train_and_save(
    buyers: DataFrame,
    settings: BoostingSettings,
    results: ResultFolder,
    model_name: str = MODEL,
) -> HoldoutResult:
    """Train on labelled buyers, log the holdout ROC AUC and save the model."""
    training_run = train_with_holdout(buyers, settings)
    log_summary("held-out buyers", roc_auc(training_run.scored_test()))
    training_run.model.save(results, model_name)
    return training_run


def train_forward_model(
    fact: DataFrame,
    results: ResultFolder,
    cutoff: date = DEFAULT_CUTOFF,
    settings: BoostingSettings = FORWARD_SETTINGS,
) -> HoldoutResult:
    """Train and save a model that uses pre-cutoff features to predict churn in the next 180 days."""
    return train_and_save(
        build_forward_features(fact, cutoff), settings, results, FORWARD_MODEL
    )


def cross_validate_forward_model(
    fact: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    settings: BoostingSettings = FORWARD_SETTINGS,
    num_folds: int = 5,
) -> DataFrame:
    """Log the mean and spread of ROC AUC across folds and return the out-of-fold scores."""
    cv_result = cross_validate(
        build_forward_features(fact, cutoff), settings, num_folds
    )
    fold_aucs = [auc for auc in cv_result.fold_auc.values() if auc is not None]
    if fold_aucs:
        log.info(
            "ROC AUC over %d folds: mean %.4f, standard deviation %.4f, from %.4f to %.4f",
            len(fold_aucs),
            statistics.mean(fold_aucs),
            statistics.pstdev(fold_aucs),
            min(fold_aucs),
            max(fold_aucs),
        )
    else:
        log.warning("no fold holds both labels, so there is no ROC AUC")
    return cv_result.scores


def rescore(
    fact: DataFrame,
    results: ResultFolder,
    model_path: str,
    snapshot: date,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Score all buyers at a snapshot with a saved model; write and return the predictions."""
    model = ChurnModel.load(results.spark, model_path)
    return results.store(
        RESCORED, model.score(build_inactivity_features(fact, snapshot, idle_days))
    )


def write_explanations(
    fact: DataFrame,
    results: ResultFolder,
    model: ChurnModel,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Write and return the feature contributions to each buyer's score at the snapshot."""
    return results.store(
        EXPLANATIONS, explain(model, build_inactivity_features(fact, snapshot))
    )


def write_retention_targets(
    fact: DataFrame,
    results: ResultFolder,
    model: ChurnModel,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Write and return the buyers still active at the snapshot, ranked by spend at risk."""
    targets = retention_targets(model, build_churn_features(fact, snapshot))
    results.write(TARGETS, targets)
    return targets
