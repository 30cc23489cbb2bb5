"""Tests for churn splits, metrics, small models and explanations using synthetic buyers."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, when

from martwright.errors import MissingDataError, SchemaError
from martwright.operators import kpis
from martwright.operators.churn import binning
from martwright.operators.churn.explanations import explain
from martwright.operators.churn.features import FEATURES
from martwright.operators.churn.metrics import (
    compute_calibration_curve,
    build_holdout_report,
    roc_auc,
)
from martwright.operators.churn.model import BoostingSettings, ChurnModel, risk_band
from martwright.operators.churn.splits import (
    with_stratified_fold,
    with_train_test_split,
)
from martwright.operators.churn.training import (
    cross_validate,
    compute_loss_curve,
    train_with_holdout,
)
from martwright.operators.frames import create_small_dataframe
from martwright.operators.orders import BUYER_KEY
from martwright.sources.folders import ResultFolder
from tests.support import assert_same_rows, collect_by_key, pairwise_auc, settings

SMALL_MODEL_SETTINGS = BoostingSettings(trees=4, depth=3, learning_rate=0.3, bins=32)
SCHEMA = f"{BUYER_KEY} string, {', '.join(f'{name} double' for name in FEATURES)}, churned bigint"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def buyers(spark):
    """Buyers whose churn depends on recency and spend, with constant freight and one null value."""
    rng, rows = random.Random(0), []
    for index in range(403):
        recency = rng.randrange(400)
        spend = rng.randrange(1000)
        churned = (recency > 150 and spend < 600) != (rng.random() < 0.1)
        features = [
            recency,
            rng.randint(1, 3),
            spend,
            rng.randrange(90),
            0.5,
            index or None,
        ]
        rows.append((f"b{index}", *features, int(churned)))
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def run(buyers):
    return train_with_holdout(buyers, SMALL_MODEL_SETTINGS)


def test_split_has_exact_sizes_and_is_independent_of_partitioning(spark, buyers):
    split_rows = with_train_test_split(buyers).collect()
    for label, size in Counter(row.churned for row in split_rows).items():
        assert sum(
            row.subset == "test" for row in split_rows if row.churned == label
        ) == round(size / 5)
    with settings(spark, NO_COALESCE_SETTINGS):
        assert_same_rows(
            with_train_test_split(buyers.repartition(7)).collect(), split_rows
        )
    assert set(with_train_test_split(buyers, seed=1).collect()) != set(split_rows)


def test_folds_are_balanced_within_each_label(buyers):
    sizes = Counter(
        (row.churned, row.fold) for row in with_stratified_fold(buyers).collect()
    )
    for label in (0, 1):
        counts = [sizes[label, fold] for fold in range(1, 6)]
        assert max(counts) - min(counts) <= 1


def test_roc_auc_matches_pairwise_auc_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [(n % 2, rng.randint(0, 1), rng.choice([7, n % 40])) for n in range(600)]
    rows += [(2, 1, 5), (2, 1, 6)]
    df = create_small_dataframe(spark, rows, "team int, churned int, score int")
    with settings(spark, NO_COALESCE_SETTINGS):
        auc_by_team = collect_by_key(roc_auc(df, "score", ["team"]), "team")
        overall_auc = roc_auc(df, "score").first().roc_auc
    assert overall_auc == pytest.approx(pairwise_auc(row[1:] for row in rows))
    for team in range(3):
        expected = pairwise_auc(row[1:] for row in rows if row[0] == team)
        assert auc_by_team[team].roc_auc == pytest.approx(expected)


def test_holdout_report_matches_expected_values(spark):
    rows = [(0, 0.1), (0, 0.5), (0, 0.8), (1, 0.5), (1, 0.9)]
    report_df = build_holdout_report(
        create_small_dataframe(spark, rows, "churned int, churn_probability double")
    )
    expected = [
        ("Retained", 3, 3, 2, *[2 / 3] * 3),
        ("Churned", 2, 2, 1, *[1 / 2] * 3),
        ("macro avg", 5, 5, 3, *[7 / 12] * 3),
        ("weighted avg", 5, 5, 3, *[3 / 5] * 3),
    ]
    assert_same_rows(report_df.collect(), [(*row, 0.6, 0.75) for row in expected])


def test_calibration_curve_matches_expected_values(spark):
    rows = [(0, 0.0), (0, 0.5), (1, 0.5), (1, 0.5), (1, 0.5), (0, 0.8), (1, 1.0)]
    calibration_df = compute_calibration_curve(
        create_small_dataframe(spark, rows, "churned int, churn_probability double")
    )
    expected = [
        (0.1, 1, 0.0, 0.0, None),
        (0.5, 4, 0.5, 0.75, 1.0),
        (0.8, 1, 0.8, 0.0, -2.0),
        (1.0, 1, 1.0, 1.0, None),
    ]
    assert_same_rows(calibration_df.collect(), expected)


def test_risk_band_upper_bounds_are_inclusive(spark):
    cases = {
        None: None,
        0: None,
        1e-9: "Low",
        0.4: "Low",
        0.7: "Medium",
        0.71: "High",
        1: "High",
    }
    df = create_small_dataframe(spark, [(value,) for value in cases], "p double")
    assert [row[0] for row in df.select(risk_band(col("p"))).collect()] == list(
        cases.values()
    )


def test_holdout_data_does_not_leak_into_training(run):
    is_holdout = col("subset") == "test"
    modified_df = run.buyers.withColumn(
        "monetary", when(is_holdout, -1).otherwise(col("monetary"))
    )
    retrained_model = train_with_holdout(
        modified_df.drop("subset").repartition(3), SMALL_MODEL_SETTINGS
    ).model
    assert_same_rows(
        retrained_model.score(run.buyers).collect(), run.scored().collect()
    )


def test_bins_are_balanced_and_independent_of_partitioning(buyers):
    binner = binning.fit_bins(buyers, FEATURES, 4)
    repartitioned_binner = binning.fit_bins(buyers.repartition(7), FEATURES, 4)
    assert binner.getSplitsArray() == repartitioned_binner.getSplitsArray()
    sizes = Counter(
        row.bin_monetary for row in binning.with_bins(buyers, binner).collect()
    )
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) <= 3


def test_training_on_weighted_cells_matches_row_level_training(buyers):
    features = ["recency_days", "monetary"]
    model = ChurnModel.train(
        buyers, replace(SMALL_MODEL_SETTINGS, bins=5, recency_in_days=False), features
    )
    assert model.cells(buyers).count() <= 5 * 5 * 2

    vectors_df = model.with_vector(model.score(buyers))
    classifier = GBTClassifier(
        labelCol="churned",
        maxIter=SMALL_MODEL_SETTINGS.trees,
        maxDepth=SMALL_MODEL_SETTINGS.depth,
        stepSize=SMALL_MODEL_SETTINGS.learning_rate,
    )
    for row in classifier.fit(vectors_df).transform(vectors_df).collect():
        assert row.churn_probability == pytest.approx(row.probability[1])


def create_similar_buyers(spark, count, recency_expr, churned_expr):
    select_exprs = (
        f"{recency_expr} AS recency_days",
        f"bigint({churned_expr}) AS churned",
    )
    return spark.range(count).selectExpr(*select_exprs)


def test_subsampling_is_per_buyer_and_independent_of_parallelism(spark, monkeypatch):
    buyers_df = create_similar_buyers(
        spark, 20_000, "id % 2", "id % 10 IN (0, 1, 3, 5)"
    )
    stump_settings = BoostingSettings(trees=1, depth=1, learning_rate=0.1)

    def train_and_score(train_df, model_settings):
        scored_df = ChurnModel.train(train_df, model_settings, ["recency_days"]).score(
            buyers_df.limit(2)
        )
        return [row.churn_probability for row in scored_df.collect()]

    # With only four weighted cells, sampling whole cells would change a score a lot or not at all.
    baseline_scores = train_and_score(buyers_df, stump_settings)
    sampled_scores = train_and_score(buyers_df, replace(stump_settings, row_share=0.8))
    assert all(
        0 < abs(baseline - sampled) < 0.02
        for baseline, sampled in zip(baseline_scores, sampled_scores)
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert (
        train_and_score(
            buyers_df.repartition(3), replace(stump_settings, row_share=0.8)
        )
        == sampled_scores
    )


def test_learns_inactivity_threshold_from_long_history(spark):
    buyers_df = create_similar_buyers(spark, 5000, "id", "id > 180")
    scored_df = ChurnModel.train(
        buyers_df, replace(SMALL_MODEL_SETTINGS, trees=1), ["recency_days"]
    ).score(buyers_df)
    assert scored_df.filter("churned != bigint(churn_probability > 0.5)").count() == 0


def test_importances_rank_informative_features_first(spark, run):
    rows = run.model.importances(spark).collect()
    assert {row.feature for row in rows[:2]} == {"recency_days", "monetary"}
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert {row.feature: row.importance for row in rows}["freight_ratio"] == 0


def test_model_round_trips_and_reports_missing_path_or_feature(spark, run, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(MissingDataError, match=path):
        ChurnModel.load(spark, path)
    assert run.model.save(ResultFolder(spark, str(tmp_path)), "model") == path
    loaded_model = ChurnModel.load(spark, path)
    assert loaded_model.features == list(FEATURES)
    assert_same_rows(
        loaded_model.score(run.buyers).collect(), run.scored().collect(), tolerance=0
    )
    with pytest.raises(SchemaError, match="freight_ratio"):
        loaded_model.score(run.buyers.drop("freight_ratio"))


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_constant_probability(
    spark, buyers, tmp_path, label
):
    single_class_df = buyers.filter(col("churned") == label)
    path = ChurnModel.train(single_class_df, SMALL_MODEL_SETTINGS).save(
        ResultFolder(spark, str(tmp_path)), "model"
    )
    model = ChurnModel.load(spark, path)
    assert {row.churn_probability for row in explain(model, buyers).collect()} == {
        label
    }
    assert {row.importance for row in model.importances(spark).collect()} == {0}
    assert {
        row[1:3]
        for row in compute_loss_curve(single_class_df, SMALL_MODEL_SETTINGS).collect()
    } == {(0, 0)}


def test_loss_curve_matches_log_loss_of_smaller_ensembles(buyers):
    curve = collect_by_key(compute_loss_curve(buyers, SMALL_MODEL_SETTINGS), "n_trees")
    for n_trees in (1, SMALL_MODEL_SETTINGS.trees):
        scored_rows = (
            train_with_holdout(buyers, replace(SMALL_MODEL_SETTINGS, trees=n_trees))
            .scored()
            .collect()
        )
        for subset in ("train", "test"):
            rows = [row for row in scored_rows if row.subset == subset]
            losses = [
                -math.log(1 - abs(row.churned - row.churn_probability)) for row in rows
            ]
            assert curve[n_trees][f"{subset}_loss"] == pytest.approx(np.mean(losses))
            assert curve[n_trees][f"{subset}_rows"] == len(rows)
    (best_row,) = [row for row in curve.values() if row.is_best]
    assert best_row.test_loss == min(row.test_loss for row in curve.values())


def test_cross_validation_returns_out_of_fold_scores(buyers):
    scores = [
        row
        for row in cross_validate(buyers, SMALL_MODEL_SETTINGS, 3).scores.collect()
        if row.fold == 2
    ]
    folds_df = with_stratified_fold(buyers, 3)
    expected_df = ChurnModel.train(
        folds_df.filter("fold != 2"), SMALL_MODEL_SETTINGS
    ).score(folds_df.filter("fold = 2"))
    rows = expected_df.select(
        BUYER_KEY, "churned", "fold", "churn_probability"
    ).collect()
    auc = pairwise_auc((row.churned, row.churn_probability) for row in rows)
    assert_same_rows(scores, [(*row, auc) for row in rows])


def tree_to_tuple(node):
    """Convert an MLlib node to (sample count, leaf value) or (sample count, split and children)."""
    sample_count = node.impurityStats().count()
    if node.numDescendants() == 0:
        return sample_count, node.prediction()
    children = tree_to_tuple(node.leftChild()), tree_to_tuple(node.rightChild())
    return sample_count, (
        node.split().featureIndex(),
        node.split().threshold(),
        *children,
    )


def conditional_expectation(tree, feature_values):
    """Return the tree's expected output conditioned on the features in `feature_values`."""
    sample_count, node = tree
    if isinstance(node, float):
        return node
    feature, threshold, left, right = node
    if feature in feature_values:
        return conditional_expectation(
            left if feature_values[feature] <= threshold else right, feature_values
        )
    return sum(
        child[0] / sample_count * conditional_expectation(child, feature_values)
        for child in (left, right)
    )


def test_contributions_match_brute_force_shapley_values(run):
    rows = explain(*run).collect()
    for row in rows:
        assert 1 / (1 + math.exp(-row.log_odds)) == pytest.approx(row.churn_probability)

    trees = [tree_to_tuple(tree._java_obj.rootNode()) for tree in run.model.trees.trees]
    weights = run.model.trees.treeWeights
    feature_permutations = list(permutations(range(len(FEATURES))))
    vectors = collect_by_key(run.model.with_vector(run.buyers), BUYER_KEY)

    def compute_log_odds(row, feature_indices):
        feature_values = {
            index: vectors[row[BUYER_KEY]].features[index] for index in feature_indices
        }
        return 2 * sum(
            weight * conditional_expectation(tree, feature_values)
            for tree, weight in zip(trees, weights)
        )

    for row in rows[::80]:
        expected = np.zeros(len(FEATURES))
        for permutation in feature_permutations:
            prefix_log_odds = [
                compute_log_odds(row, permutation[:size])
                for size in range(len(permutation) + 1)
            ]
            expected[list(permutation)] += np.diff(prefix_log_odds) / len(
                feature_permutations
            )
        assert [row[f"{name}_contribution"] for name in FEATURES] == pytest.approx(
            expected
        )
        assert row.top_feature == FEATURES[np.abs(expected).argmax()]


def test_summaries_match_expected_values(spark):
    rows = [
        ("Champions", 2, 10.0, 0, 0.0),
        ("Lost", 1, -25.0, 1, 0.71),
        ("Lost", 1, 0.0, 0, 0.75),
    ]
    schema = "segment string, frequency int, monetary double, churned int, churn_probability double"
    scored_df = create_small_dataframe(spark, rows, schema)
    scored_df = scored_df.withColumn(
        "churn_risk", risk_band(scored_df.churn_probability)
    )
    assert_same_rows(
        kpis.churn_summary(scored_df).collect(), [(3, 1, 100 / 3, 1, 1, 2)]
    )
    assert kpis.risk_distribution(scored_df).collect() == [
        ("Low", 0, 0, None, None),
        ("Medium", 0, 0, None, None),
        ("High", 2, 1, 0.71, 0.75),
    ]
    lost_segment = collect_by_key(kpis.build_segment_profile(scored_df), "segment")[
        "Lost"
    ]
    assert lost_segment == ("Lost", 2, -12.5, 1.0, 0.73, "R$-12", "73%")
    with pytest.raises(SchemaError, match="churned"):
        kpis.churn_summary(scored_df.drop("churned"))
