"""Test pooling of training cells, the weighted rows of binned features used for boosting.

When one feature separates the labels, pooling reduces the row count without changing the model.
"""

from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from martwright.operators.churn import binning
from martwright.operators.churn.features import LABEL, with_churn_label
from martwright.operators.churn.model import (
    PROBABILITY_COLUMN,
    BoostingSettings,
    ChurnModel,
)
from tests.support import assert_same_rows

FEW_TREES = BoostingSettings(trees=3, depth=2, learning_rate=0.1)
FEATURES = ("recency_days", "frequency", "monetary")


@pytest.fixture
def buyers(spark):
    """Return synthetic buyers with null and duplicate IDs and null features.

    Recency values near the churn threshold are excluded.
    """
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "nullif(id % 2900, 7) AS customer_unique_id",
        "nullif(id * 7 % 601 - 20, 300) AS recency_days",
        "1 + id % 3 AS frequency",
        "nullif(id % 5, 2) AS monetary",
    )
    return with_churn_label(
        df.filter("coalesce(recency_days, 0) NOT BETWEEN 176 AND 190")
    )


@pytest.fixture
def boosted(monkeypatch):
    """Record the cell count and total weight (buyer count) passed to each MLlib fit."""
    input_sizes, original_fit = [], GBTClassifier.fit

    def spy_fit(classifier, cells_df):
        input_sizes.append(
            tuple(cells_df.agg(count("*"), F.sum(binning.WEIGHT)).first())
        )
        return original_fit(classifier, cells_df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    return input_sizes


def test_pooling_by_recency_preserves_inactivity_model(
    spark, buyers, boosted, monkeypatch
):
    pooled_model = ChurnModel.train(buyers, FEW_TREES, FEATURES)
    ((num_cells, total_weight),) = boosted
    assert num_cells == buyers.select(zeroifnull("recency_days")).distinct().count()
    assert total_weight == buyers.count()

    monkeypatch.setattr(binning, "separating_entries", lambda *_: [])
    unpooled_model = ChurnModel.train(buyers, FEW_TREES, FEATURES)
    assert boosted[1][0] > 4 * num_cells

    recency_grid_df = spark.range(-30, 700).selectExpr(
        "id recency_days", "1 frequency", "3 monetary"
    )
    for df in (buyers, recency_grid_df):
        scores = [
            model.score(df).select(*FEATURES, PROBABILITY_COLUMN)
            for model in (pooled_model, unpooled_model)
        ]
        assert_same_rows(
            *[scored_df.collect() for scored_df in scores], tolerance=1e-12
        )
    assert (
        pooled_model.importances(spark).collect()
        == unpooled_model.importances(spark).collect()
    )


@pytest.mark.parametrize(
    ("changes", "columns"),
    [
        ({"row_share": 0.8}, {}),
        ({"feature_share": 0.5}, {}),
        ({"min_leaf_size": 20}, {}),
        ({}, {LABEL: "if(customer_unique_id <=> 11, 1 - churned, churned)"}),
        ({}, {"frequency": "churned"}),
    ],
    ids=[
        "drawn buyers",
        "drawn features",
        "large leaves",
        "labels overlap",
        "rival feature",
    ],
)
def test_skips_pooling_when_another_split_could_be_selected(
    buyers, monkeypatch, changes, columns
):
    monkeypatch.setattr(
        binning, "pooled_by", lambda *_: pytest.fail("cells were pooled")
    )
    train_df = buyers.withColumns(
        {name: F.expr(expr) for name, expr in columns.items()}
    )
    assert ChurnModel.train(
        train_df, replace(FEW_TREES, trees=1, **changes), FEATURES
    ).trees
