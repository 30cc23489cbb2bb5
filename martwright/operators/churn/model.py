"""Gradient-boosted churn models on MLlib: training, scoring, inspecting, saving and loading."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit, when

from martwright.errors import MissingDataError, require_columns
from martwright.operators.churn import binning
from martwright.operators.churn.features import FEATURES, LABEL
from martwright.operators.churn.splits import SEED
from martwright.operators.frames import create_small_dataframe
from martwright.sources import filesystem
from martwright.sources.folders import DatasetFolder
from martwright.sources.scratch import materialise

PROBABILITY_COLUMN = "churn_probability"
RISK_COLUMN = "churn_risk"

# Risk bands and the exclusive lower probability thresholds for Medium and High.
RISK_BANDS = ("Low", "Medium", "High")
MEDIUM_RISK_ABOVE, HIGH_RISK_ABOVE = 0.4, 0.7

_CELLS_PER_TASK = 100_000
# Information gain below this threshold is floating-point noise.
_MIN_INFO_GAIN = 1e-12


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. Training always uses log loss, without early stopping.

    Each feature is discretised into quantile `bins`. With `recency_in_days`, recency stays unbinned
    so the model can learn the exact inactivity threshold. Each child of a split must contain at
    least `min_leaf_size` buyers. `row_share` is the fraction of buyers subsampled for each tree.
    """

    trees: int
    depth: int
    learning_rate: float
    row_share: float = 1.0
    feature_share: float = 1.0
    bins: int = 32
    recency_in_days: bool = True
    min_leaf_size: int = 1
    seed: int = SEED

    @property
    def tries_every_split(self) -> bool:
        """Whether split search is exhaustive: no row or feature subsampling, no leaf size limit."""
        return self.row_share == self.feature_share == self.min_leaf_size == 1


DEFAULT_SETTINGS = BoostingSettings(trees=100, depth=4, learning_rate=0.1)
TUNED_SETTINGS = BoostingSettings(
    trees=300, depth=5, learning_rate=0.05, row_share=0.8, feature_share=0.8
)
# The forward-looking label is noisy, so fine-grained thresholds and small leaves would overfit.
FORWARD_SETTINGS = replace(DEFAULT_SETTINGS, recency_in_days=False, min_leaf_size=20)
PRESETS = {
    "default": DEFAULT_SETTINGS,
    "tuned": TUNED_SETTINGS,
    "forward": FORWARD_SETTINGS,
}


def risk_band(probability: Column) -> Column:
    """Map a probability to 'Low', 'Medium' or 'High' (upper bounds inclusive); 0 maps to null."""
    low, medium, high = RISK_BANDS
    return (
        when(probability > HIGH_RISK_ABOVE, high)
        .when(probability > MEDIUM_RISK_ABOVE, medium)
        .when(probability > 0, low)
    )


@dataclass(frozen=True)
class ChurnModel:
    """A fitted pipeline: binning, then boosted trees, or a constant predictor for single-class data."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls,
        buyers: DataFrame,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        features: Sequence[str] = FEATURES,
    ) -> "ChurnModel":
        """Fit a model on all of `buyers`. The input is scanned twice, so materialise it first."""
        require_columns(buyers.columns, [LABEL, *features], "training data")
        binner = binning.fit_bins(buyers, features, settings.bins)
        assembler = binning.build_assembler(
            features, ["recency_days"] if settings.recency_in_days else []
        )
        build_cells = (
            binning.single_buyers if settings.row_share < 1 else binning.weighted_cells
        )
        cells = materialise(build_cells(buyers, binner, assembler))
        return cls(
            PipelineModel(
                [binner, assembler, _fit_binned_features(cells, assembler, settings)]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a saved model, raising `MissingDataError` if it is missing or incomplete."""
        if not filesystem.is_complete(spark, path):
            raise MissingDataError(f"churn model is missing or incomplete: {path}")
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, folder: DatasetFolder, name: str) -> str:
        """Save the model and its feature list, overwriting any existing model, and return the path."""
        path = folder.target(name)
        self.pipeline.write().session(folder.spark).overwrite().save(path)
        filesystem.mark_complete(folder.spark, path)
        return path

    @property
    def features(self) -> list[str]:
        """The model's input column names, in feature vector order."""
        return binning.binned_features(self.pipeline.stages[0])

    @property
    def trees(self) -> GBTClassificationModel | None:
        """The fitted GBT model, or None for a constant model."""
        last_stage = self.pipeline.stages[-1]
        return last_stage if isinstance(last_stage, GBTClassificationModel) else None

    def with_vector(self, buyers: DataFrame) -> DataFrame:
        """Add the assembled `features` vector used as input to the trees."""
        require_columns(buyers.columns, self.features, "data to score")
        binner, assembler, _ = self.pipeline.stages
        vectors = assembler.transform(binning.with_bins(buyers, binner))
        return vectors.select(*buyers.columns, "features")

    def cells(self, buyers: DataFrame) -> DataFrame:
        """Count labelled buyers by `features` vector and label."""
        binner, assembler, _ = self.pipeline.stages
        return assembler.transform(binning.weighted_cells(buyers, binner, assembler))

    def score(self, buyers: DataFrame) -> DataFrame:
        """Add `churn_probability` and `churn_risk`."""
        scored = self.pipeline.stages[-1].transform(self.with_vector(buyers))
        if self.trees is not None:
            scored = scored.withColumn(
                PROBABILITY_COLUMN, vector_to_array("probability")[1]
            )
        risk = risk_band(col(PROBABILITY_COLUMN)).alias(RISK_COLUMN)
        return scored.select(*buyers.columns, PROBABILITY_COLUMN, risk)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalised gain-based feature importances, descending; all 0 if there are no splits."""
        features, gbt_model = self.features, self.trees
        importances = (
            gbt_model.featureImportances.toArray().tolist()
            if gbt_model
            else [0.0] * len(features)
        )
        ranked = sorted(
            zip(features, importances), key=lambda pair: (-pair[1], pair[0])
        )
        rows = [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, importance_rank bigint"
        )


def _fit_binned_features(
    cells: DataFrame, assembler: VectorAssembler, settings: BoostingSettings
) -> Transformer:
    # Bin indices and days are integers, so a feature's range gives its number of split thresholds.
    max_range = greatest(
        lit(1), *[F.max(name) - F.min(name) for name in assembler.getInputCols()]
    )
    cell_count, buyer_count, labels, threshold_count = cells.agg(
        count("*"), F.sum(binning.WEIGHT), collect_set(LABEL), max_range.cast("int")
    ).first()
    if len(labels) < 2:
        constant = max(labels, default=0)
        return SQLTransformer(
            statement=f"SELECT *, {constant}D AS {PROBABILITY_COLUMN} FROM __THIS__"
        )

    # If exactly one feature perfectly separates the classes (e.g. recency for the inactivity label),
    # it is the root split of every tree and deeper splits have no gain. Cells with the same value of
    # that feature always share a leaf, so pre-aggregating them produces identical trees.
    separating_cols = (
        binning.separating_entries(cells, assembler)
        if settings.tries_every_split
        else []
    )
    if len(separating_cols) == 1:
        cells = binning.pooled_by(cells, separating_cols[0])
        cell_count = min(cell_count, threshold_count + 1)

    # Each level of each tree runs a Spark job, so use few partitions for small inputs. MLlib sampling
    # depends on partitioning and row order; deriving both from the data alone makes the model
    # reproducible across clusters.
    num_partitions = math.ceil(cell_count / _CELLS_PER_TASK)
    sorted_cells = cells.repartition(
        num_partitions, *cells.columns
    ).sortWithinPartitions(*cells.columns)
    vectors = assembler.transform(sorted_cells).select(
        "features", LABEL, binning.WEIGHT
    )
    return _build_gbt_classifier(settings, buyer_count, threshold_count).fit(
        materialise(vectors)
    )


def _build_gbt_classifier(
    settings: BoostingSettings, buyer_count: int, threshold_count: int
) -> GBTClassifier:
    # MLlib expects the minimum leaf size as a fraction of total weight, which must be below 0.5.
    min_weight_fraction = min((settings.min_leaf_size - 0.5) / buyer_count, 0.49)
    return GBTClassifier(
        labelCol=LABEL,
        weightCol=binning.WEIGHT,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=threshold_count + 1,
        minWeightFractionPerNode=min_weight_fraction,
        minInfoGain=_MIN_INFO_GAIN,
        seed=settings.seed,
    )
