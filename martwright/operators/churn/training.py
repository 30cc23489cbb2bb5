"""Churn model training with holdout evaluation and cross-validation."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, element_at, lit

from martwright.operators.churn.features import LABEL
from martwright.operators.churn.metrics import roc_auc
from martwright.operators.churn.model import (
    DEFAULT_SETTINGS,
    FORWARD_SETTINGS,
    PROBABILITY_COLUMN,
    BoostingSettings,
    ChurnModel,
)
from martwright.operators.churn.splits import (
    TEST,
    TRAIN,
    subset,
    with_stratified_fold,
    with_train_test_split,
)
from martwright.operators.frames import create_small_dataframe, union_all
from martwright.operators.orders import BUYER_KEY
from martwright.session import run_concurrently
from martwright.sources.scratch import materialise

_LOG_LOSS_EPSILON = 1e-15


class HoldoutResult(NamedTuple):
    """A trained model and all buyers, with their train/test assignment in `subset`."""

    model: ChurnModel
    buyers: DataFrame

    def scored(self) -> DataFrame:
        """Score all buyers."""
        return self.model.score(self.buyers)

    def scored_test(self) -> DataFrame:
        """Score the buyers in the test set."""
        return self.model.score(subset(self.buyers, TEST))


class CrossValidationResult(NamedTuple):
    """Out-of-fold scores of all buyers, and the ROC AUC of each fold."""

    scores: DataFrame
    fold_auc: dict[int, float | None]


def train_with_holdout(
    buyers: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
) -> HoldoutResult:
    """Make a stratified 80/20 split of labelled buyers and fit a model on the training set."""
    split = with_train_test_split(buyers, seed=settings.seed)
    return HoldoutResult(ChurnModel.train(subset(split, TRAIN), settings), split)


def compute_loss_curve(buyers: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Train one model and compute mean train and test log loss after each boosting iteration."""
    result = train_with_holdout(buyers, settings)
    train = subset(result.buyers, TRAIN)
    test = subset(result.buyers, TEST)
    train_count = train.count()
    test_count = test.count()

    null_losses = [None] * settings.trees
    train_loss = (
        _compute_loss_per_iteration(result.model, train, settings.trees)
        if train_count
        else null_losses
    )
    test_loss = (
        _compute_loss_per_iteration(result.model, test, settings.trees)
        if test_count
        else null_losses
    )
    best_index = test_loss.index(min(test_loss)) if test_count else 0
    return create_small_dataframe(
        buyers.sparkSession,
        [
            (index + 1, *losses, train_count, test_count, int(index == best_index))
            for index, losses in enumerate(zip(train_loss, test_loss))
        ],
        "n_trees bigint, train_loss double, test_loss double, "
        "train_rows bigint, test_rows bigint, is_best bigint",
    )


def cross_validate(
    buyers: DataFrame, settings: BoostingSettings = FORWARD_SETTINGS, num_folds: int = 5
) -> CrossValidationResult:
    """Run stratified k-fold cross-validation, training the fold models concurrently.

    MLlib's `CrossValidator` is avoided because it discards out-of-fold scores, bins the ROC curve
    and refits on the full dataset.
    """
    buyers_with_fold = with_stratified_fold(buyers, num_folds, settings.seed)
    fold_ids = range(1, num_folds + 1)

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = ChurnModel.train(buyers_with_fold.filter(~is_held_out), settings)
        return model.score(buyers_with_fold.filter(is_held_out)).select(
            BUYER_KEY, LABEL, "fold", PROBABILITY_COLUMN
        )

    fold_scores = run_concurrently(
        buyers.sparkSession, [partial(score_fold, fold) for fold in fold_ids]
    )
    scores = materialise(union_all(fold_scores))
    computed_auc = dict(
        roc_auc(scores, groups=["fold"]).select("fold", "roc_auc").collect()
    )
    fold_auc = {fold: computed_auc.get(fold) for fold in fold_ids}
    auc_array = lit(list(fold_auc.values())).cast("array<double>")
    fold_auc_column = element_at(auc_array, col("fold").cast("int"))
    return CrossValidationResult(
        scores.withColumn("fold_auc", fold_auc_column), fold_auc
    )


def _compute_loss_per_iteration(
    model: ChurnModel, buyers: DataFrame, num_trees: int
) -> list[float]:
    if model.trees is not None:
        # MLlib's logistic loss is twice the negative log-likelihood.
        return [
            loss / 2 for loss in model.trees.evaluateEachIteration(model.cells(buyers))
        ]
    error_rate = (
        model.score(buyers)
        .agg(avg(F.abs(col(LABEL) - col(PROBABILITY_COLUMN))))
        .first()[0]
    )
    return [error_rate * math.log(1 / _LOG_LOSS_EPSILON)] * num_trees
