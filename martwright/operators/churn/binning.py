"""Quantile binning and pre-aggregation of buyers into weighted training rows.

Histogram-based boosting uses only the quantile bin of each feature, and scans the training data
once per level of each tree. Buyers with identical bins and label are therefore aggregated into
one weighted row (a cell) ahead of those hundreds of scans. The cell count is bounded by the bin
combinations, and grows more slowly than the buyer count as the features are highly correlated.
"""

from collections.abc import Collection, Sequence

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, percentile

from martwright.functions.numeric import round_significant
from martwright.operators.churn.features import LABEL

WEIGHT = "buyers"

_VALUE_PREFIX, _BIN_PREFIX = "value_", "bin_"
# Rounding limits each feature's cardinality, and therefore the size of its histogram.
_EDGE_DIGITS = 3
_INFINITY = float("inf")


def fit_bins(buyers: DataFrame, features: Sequence[str], bins: int) -> Bucketizer:
    """Fit a `Bucketizer` with at most `bins` roughly equal-frequency bins per feature.

    Bin edges are exact quantiles of slightly rounded values. Unlike those from MLlib's
    `QuantileDiscretizer`, they do not depend on row order or partitioning.
    """
    rounded = [
        round_significant(_feature_value(name), _EDGE_DIGITS).alias(name)
        for name in features
    ]
    histogram = (
        buyers.unpivot([], rounded, "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    quantiles = percentile("value", [i / bins for i in range(1, bins)], col("count"))
    edges = dict(histogram.groupBy("feature").agg(quantiles).collect())
    return Bucketizer(
        splitsArray=[
            sorted({-_INFINITY, *edges.get(name, [0.0]), _INFINITY})
            for name in features
        ],
        inputCols=[_VALUE_PREFIX + name for name in features],
        outputCols=[_BIN_PREFIX + name for name in features],
    )


def binned_features(binner: Bucketizer) -> list[str]:
    """Return the names of the features that `binner` was fitted on, in order."""
    return [name.removeprefix(_VALUE_PREFIX) for name in binner.getInputCols()]


def with_bins(buyers: DataFrame, binner: Bucketizer) -> DataFrame:
    """Add the preprocessed value and bin index of each feature."""
    value_cols = {
        _VALUE_PREFIX + name: _feature_value(name) for name in binned_features(binner)
    }
    # MLlib marks bins as nominal; adding zero drops that metadata so they are treated as numeric.
    numeric_bins = {name: col(name) + 0.0 for name in binner.getOutputCols()}
    return binner.transform(buyers.withColumns(value_cols)).withColumns(numeric_bins)


def build_assembler(
    features: Sequence[str], unbinned: Collection[str]
) -> VectorAssembler:
    """Build a `features` vector assembler over bin indices, or values for `unbinned` features."""
    input_cols = [
        (_VALUE_PREFIX if name in unbinned else _BIN_PREFIX) + name for name in features
    ]
    return VectorAssembler(inputCols=input_cols, outputCol="features")


def weighted_cells(
    buyers: DataFrame, binner: Bucketizer, assembler: VectorAssembler
) -> DataFrame:
    """Group by assembler inputs and label, storing the row count in the `buyers` weight column."""
    grouped = with_bins(buyers, binner).groupBy(*assembler.getInputCols(), LABEL)
    return grouped.agg(count("*").alias(WEIGHT))


def single_buyers(
    buyers: DataFrame, binner: Bucketizer, assembler: VectorAssembler
) -> DataFrame:
    """Return one unit-weight row per buyer in the `weighted_cells` schema, for row subsampling."""
    unit_weight = lit(1).cast("long").alias(WEIGHT)
    return with_bins(buyers, binner).select(
        *assembler.getInputCols(), LABEL, unit_weight
    )


def separating_entries(cells: DataFrame, assembler: VectorAssembler) -> list[str]:
    """Return the assembler input columns on which one threshold perfectly separates the classes."""
    input_cols = assembler.getInputCols()
    range_aggs = [array(F.min(name), F.max(name)).alias(name) for name in input_cols]
    class_ranges = cells.groupBy(LABEL).agg(*range_aggs).collect()

    def separates_classes(col_name: str) -> bool:
        min_values, max_values = zip(*(row[col_name] for row in class_ranges))
        return min(max_values) < max(min_values)

    return list(filter(separates_classes, input_cols))


def pooled_by(cells: DataFrame, col_name: str) -> DataFrame:
    """Sum cell weights by `col_name` and label, setting all other feature columns to 0."""
    aggregated = cells.groupBy(col_name, LABEL).agg(F.sum(WEIGHT).alias(WEIGHT))
    other_cols = [name for name in cells.columns if name not in aggregated.columns]
    return aggregated.withColumns(dict.fromkeys(other_cols, lit(0.0)))


def _feature_value(feature: str) -> Column:
    """Fill nulls with 0 and round to single precision so summation order does not affect scores."""
    return coalesce(col(feature).cast("double").cast("float"), lit(0.0)) + 0.0
