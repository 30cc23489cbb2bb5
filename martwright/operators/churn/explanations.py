"""Exact Shapley values (path-dependent TreeSHAP) for gradient-boosted churn models.

Following Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018), a split on an excluded feature follows both branches, weighted by their share of
the training data. A leaf's contribution then depends only on which of its few path conditions a
row satisfies. One lookup table is precomputed per leaf, so executors only perform lookups.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    lit,
    pandas_udf,
    when,
)

from martwright.operators.churn.model import PROBABILITY_COLUMN, ChurnModel
from martwright.operators.orders import BUYER_KEY
from martwright.sources import filesystem
from martwright.sources.scratch import new_scratch_path

# Per feature on a leaf's path: (exclusive lower bound, inclusive upper bound, cover fraction).
# The cover fraction is the share of training rows that pass the feature's splits.
Conditions = dict[int, tuple[float, float, float]]
Leaf = tuple[float, Conditions]


def explain(model: ChurnModel, buyers: DataFrame) -> DataFrame:
    """Return each buyer's features, churn probability and per-feature SHAP contributions.

    Contributions are in log-odds. Adding them to `base_log_odds`, the model's mean over its training
    data, gives `log_odds`, whose sigmoid is the probability. `top_feature` has the largest absolute
    contribution, or is null if all are zero. A constant model has no finite log-odds and gets null.
    """
    features = model.features
    scored = model.with_vector(model.score(buyers))
    if model.trees is None:
        base_value = lit(None).cast("double")
        shap_values = lit([0.0] * len(features))
    else:
        base_value, shap_values = _shapley_columns(buyers.sparkSession, model.trees)

    shap_cols = [col("effects")[index] for index in range(len(features))]
    magnitudes = array(*map(F.abs, shap_cols))
    top_position = array_position(magnitudes, array_max(magnitudes)).cast("int")
    top_feature = when(
        array_max(magnitudes) > 0, element_at(lit(features), top_position)
    )
    return scored.withColumn("effects", shap_values).select(
        BUYER_KEY,
        *features,
        PROBABILITY_COLUMN,
        sum(shap_cols, base_value).alias("log_odds"),
        base_value.alias("base_log_odds"),
        *[
            column.alias(f"{name}_contribution")
            for name, column in zip(features, shap_cols)
        ],
        top_feature.alias("top_feature"),
    )


def _shapley_columns(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> tuple[Column, Column]:
    """Return columns for the base value and the array of SHAP values of the `features` vector."""
    base_value, lookup_tables = 0.0, []
    for log_odds, conditions in _read_leaves(spark, gbt_model):
        lower_bounds, upper_bounds, cover = (
            np.array(list(conditions.values())).reshape(-1, 3).T
        )
        base_value += log_odds * cover.prod()
        if conditions:
            lookup_tables.append(
                (
                    list(conditions),
                    lower_bounds,
                    upper_bounds,
                    log_odds * _leaf_shapley_table(cover),
                )
            )

    @pandas_udf("array<double>")
    def compute_shap_values(vectors: pd.Series) -> pd.Series:
        values = np.stack(vectors.to_numpy())
        shap_values = np.zeros_like(values)
        for indices, lower, upper, table in lookup_tables:
            satisfied = (values[:, indices] > lower) & (values[:, indices] <= upper)
            shap_values[:, indices] += table[satisfied @ (1 << np.arange(len(indices)))]
        return pd.Series(list(shap_values))

    return lit(float(base_value)), compute_shap_values(vector_to_array(col("features")))


def _leaf_shapley_table(cover: np.ndarray) -> np.ndarray:
    """Compute the Shapley values of a unit-valued leaf for each bitmask of satisfied conditions.

    The value function is a product, so Owen's integral has a polynomial integrand, which
    Gauss-Legendre quadrature integrates exactly.
    """
    feature_count = len(cover)
    satisfied = (np.arange(1 << feature_count)[:, None] >> np.arange(feature_count)) & 1
    nodes, weights = np.polynomial.legendre.leggauss(feature_count)
    factors = cover + (satisfied - cover) * ((nodes + 1) / 2)[:, None, None]
    leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
    return (satisfied - cover) * np.tensordot(
        weights / 2, leave_one_out_products, axes=1
    )


def _read_leaves(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> Iterator[Leaf]:
    """Yield each leaf's log-odds and path conditions.

    PySpark exposes tree nodes and their training counts only through the saved model. The number
    of rows collected to the driver is bounded by tree count and depth.
    """
    model_path = new_scratch_path(spark, "trees")
    gbt_model.write().session(spark).save(model_path)
    nodes_df = spark.read.parquet(filesystem.join(model_path, "data")).select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}
    tree_weights = gbt_model.treeWeights

    def traverse(node: Row, conditions: Conditions) -> Iterator[Leaf]:
        if node.leftChild < 0:
            # MLlib's margin is half the log-odds.
            yield 2 * tree_weights[node.treeID] * node.prediction, conditions
            return
        feature_index = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        lower, upper, cover = conditions.get(feature_index, (-np.inf, np.inf, 1.0))
        for child_id, bounds in (
            (node.leftChild, (lower, min(upper, threshold))),
            (node.rightChild, (max(lower, threshold), upper)),
        ):
            child = nodes[node.treeID, child_id]
            child_condition = (
                *bounds,
                cover * child.impurityStats[0] / node.impurityStats[0],
            )
            yield from traverse(child, {**conditions, feature_index: child_condition})

    for tree_id in range(len(tree_weights)):
        yield from traverse(nodes[tree_id, 0], {})
