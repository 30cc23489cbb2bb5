"""Tests for the full-size churn models, evaluated on holdout buyers from the generated dataset."""

import logging
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from martwright.operators.churn.features import FEATURES
from martwright.operators.orders import BUYER_KEY
from martwright.queries import churn, streams
from martwright.queries.churn_sql import CHURN_FEATURES, CHURN_FORWARD_FEATURES
from martwright.session import run_concurrently
from tests.support import assert_same_rows, pairwise_auc, fetch_sql_rows

MODEL_QUERIES = [
    churn.churn_model_tuned,
    churn.churn_loss_curve,
    churn.churn_forward_model,
    churn.churn_calibration,
    churn.retention_targets,
    churn.churn_scoring_job,
    churn.churn_feature_importance,
    churn.churn_holdout_report,
    churn.churn_explanations,
    churn.churn_rescore_saved_model,
    churn.churn_summary,
    churn.risk_distribution,
    churn.segment_profile,
    streams.stream_churn_scoring,
]


def run_all(spark, data_dir, queries):
    """Run the queries concurrently, since training mostly waits on small Spark jobs."""
    actions = [
        lambda query=query: query(spark, data_dir).collect() for query in queries
    ]
    return dict(zip(queries, run_concurrently(spark, actions)))


@pytest.fixture(scope="module")
def results(spark, market_dir):
    return run_all(spark, market_dir, MODEL_QUERIES)


@pytest.fixture(scope="module")
def features(market_dir):
    return {row[BUYER_KEY]: row for row in fetch_sql_rows(market_dir, CHURN_FEATURES)}


@pytest.fixture(scope="module")
def at_cutoff(market_dir):
    return {
        row[BUYER_KEY]: row
        for row in fetch_sql_rows(market_dir, CHURN_FORWARD_FEATURES)
    }


@pytest.fixture(scope="module")
def default_scores(results):
    return {
        row[BUYER_KEY]: row.churn_probability
        for row in results[churn.churn_scoring_job]
    }


def model_auc(rows):
    return pairwise_auc((row.churned, row.churn_probability) for row in rows)


def recency_auc(rows, features_by_buyer):
    return pairwise_auc(
        (row.churned, features_by_buyer[row[BUYER_KEY]]["recency_days"]) for row in rows
    )


def held_out(rows):
    return [row for row in rows if row.subset == "test"]


@pytest.mark.parametrize("query", [churn.churn_scoring_job, churn.churn_model_tuned])
def test_inactivity_models_learn_label_rule(results, features, query):
    labels = [(key, row["churned"]) for key, row in features.items()]
    assert_same_rows([(row[BUYER_KEY], row.churned) for row in results[query]], labels)
    holdout_rows = held_out(results[query])
    assert model_auc(holdout_rows) > 0.99
    assert (
        np.mean([(row.churn_probability > 0.5) == row.churned for row in holdout_rows])
        > 0.99
    )


def test_loss_decreases_over_300_trees(results):
    curve = results[churn.churn_loss_curve]
    assert [row.n_trees for row in curve] == list(range(1, 301))
    assert curve[-1].train_loss < min(curve[0].train_loss, 0.05)
    assert curve[-1].test_loss < min(curve[0].test_loss, 0.05)


def test_recency_dominates_importances_and_explanations(results, default_scores):
    top_row = results[churn.churn_feature_importance][0]
    assert (top_row.feature, top_row.importance_rank) == (
        "recency_days",
        1,
    ) and top_row.importance > 0.9
    explanations = results[churn.churn_explanations]
    assert {row.top_feature for row in explanations} == {"recency_days"}
    reconstructed_scores = {
        row[BUYER_KEY]: 1 / (1 + math.exp(-row.log_odds)) for row in explanations
    }
    assert reconstructed_scores == pytest.approx(default_scores)


def test_reports_are_consistent_with_model_scores(results, features, default_scores):
    holdout_rows = held_out(results[churn.churn_scoring_job])
    overall = results[churn.churn_holdout_report][-1]
    assert (overall.support, overall.roc_auc) == (
        len(holdout_rows),
        pytest.approx(model_auc(holdout_rows)),
    )

    high_risk_count = sum(score > 0.7 for score in default_scores.values())
    assert results[churn.churn_summary][0].high_risk == high_risk_count
    assert results[churn.risk_distribution][-1][:2] == ("High", high_risk_count)
    for row in results[churn.segment_profile]:
        buyer_ids = [key for key in features if features[key]["segment"] == row.segment]
        scores = [default_scores[key] for key in buyer_ids]
        assert (row.customers, row.avg_churn_prob) == (
            len(scores),
            np.round(np.mean(scores), 2),
        )


def test_saved_model_scores_later_snapshot(results, features):
    rows = results[churn.churn_rescore_saved_model]
    assert len(rows) == len(features)
    for row in rows:
        assert row.probability_before == row.probability_reloaded
        assert row.recency_days == features[row[BUYER_KEY]]["recency_days"] + 30
    matches_label = [
        (row.churn_probability > 0.5) == (row.recency_days > 180) for row in rows
    ]
    assert np.mean(matches_label) > 0.99


def test_streaming_scores_match_batch_scores(results, features, default_scores):
    expected = [
        (key, *[row[name] for name in FEATURES], default_scores[key])
        for key, row in features.items()
    ]
    assert_same_rows(
        [row[:-1] for row in results[streams.stream_churn_scoring]], expected
    )


def test_forward_model_is_calibrated_and_near_recency_baseline(results, at_cutoff):
    holdout_rows = held_out(results[churn.churn_forward_model])
    assert (
        abs(np.mean([row.churn_probability - row.churned for row in holdout_rows]))
        < 0.05
    )
    assert model_auc(holdout_rows) > recency_auc(holdout_rows, at_cutoff) - 0.1


def test_forward_model_matches_recency_baseline_on_large_dataset(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    holdout_rows = held_out(churn.churn_forward_model(spark, data_dir).collect())
    features_by_buyer = {
        row[BUYER_KEY]: row for row in fetch_sql_rows(data_dir, CHURN_FORWARD_FEATURES)
    }
    assert model_auc(holdout_rows) > recency_auc(holdout_rows, features_by_buyer) - 0.03


def test_calibration_curve_matches_forward_model_holdout(results):
    bins = defaultdict(list)
    for row in held_out(results[churn.churn_forward_model]):
        bins[math.ceil(row.churn_probability * 10)].append(
            (row.churn_probability, row.churned)
        )
    expected = [
        (bin_index / 10, len(rows), *np.mean(rows, axis=0))
        for bin_index, rows in bins.items()
    ]
    assert_same_rows([row[:-1] for row in results[churn.churn_calibration]], expected)


def test_retention_targets_rank_all_active_buyers_by_spend_at_risk(results, features):
    targets = results[churn.retention_targets]
    rows = sorted(targets, key=lambda row: (-row.spend_at_risk, row[BUYER_KEY]))
    assert [row.priority for row in rows] == list(range(1, len(rows) + 1))
    active_buyer_ids = {
        key for key, row in features.items() if row["recency_days"] <= 180
    }
    assert {row[BUYER_KEY] for row in rows} == active_buyer_ids
    assert all(
        row.spend_at_risk == row.churn_probability * row.monetary for row in rows
    )


def test_cross_validation_reports_auc_across_folds(
    spark, market_dir, at_cutoff, caplog
):
    with caplog.at_level(logging.INFO, "martwright"):
        rows = churn.churn_cross_validation(spark, market_dir).collect()
    assert "ROC AUC over 5 folds" in caplog.text
    auc_by_fold = {row.fold: row.fold_auc for row in rows}
    for fold, auc in auc_by_fold.items():
        assert auc == pytest.approx(model_auc(row for row in rows if row.fold == fold))
    assert np.mean(list(auc_by_fold.values())) > recency_auc(rows, at_cutoff) - 0.05


def test_empty_input_returns_rows_only_for_fixed_size_reports(spark, empty_dir):
    rows_by_query = run_all(
        spark, empty_dir, [*MODEL_QUERIES, churn.churn_cross_validation]
    )
    assert {
        query.__name__: len(rows) for query, rows in rows_by_query.items() if rows
    } == {
        "churn_loss_curve": 300,
        "churn_feature_importance": 6,
        "churn_holdout_report": 4,
        "churn_summary": 1,
        "risk_distribution": 3,
    }
