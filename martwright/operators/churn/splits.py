"""Deterministic stratified splits of buyers with exact sizes.

`randomSplit` and `sampleBy` give only approximate sizes and depend on how rows are partitioned.
Instead, buyers are sorted within each label by a seeded hash of their id and assigned by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from martwright.operators.churn.features import LABEL
from martwright.operators.orders import BUYER_KEY
from martwright.operators.ranking import with_position

SEED = 42
TRAIN, TEST = "train", "test"


def with_train_test_split(
    buyers: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `subset`: 'test' for `test_fraction` of each label (rounded half up), else 'train'."""
    shuffled, total_count = _shuffle_within_label(buyers, seed)
    retained_count = shuffled.filter(col(LABEL) == 0).count()

    def get_test_size(class_size: int) -> int:
        return int(class_size * test_fraction + 0.5)

    last_test_position = when(col(LABEL) == 0, get_test_size(retained_count)).otherwise(
        retained_count + get_test_size(total_count - retained_count)
    )
    subset = when(col("_position") <= last_test_position, TEST).otherwise(TRAIN)
    return shuffled.withColumn("subset", subset).drop("_position")


def with_stratified_fold(
    buyers: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold` column. Within each label, fold sizes differ by at most one."""
    shuffled, _ = _shuffle_within_label(buyers, seed)
    return shuffled.withColumn("fold", (col("_position") - 1) % num_folds + 1).drop(
        "_position"
    )


def subset(buyers: DataFrame, name: str) -> DataFrame:
    """Filter buyers to the 'train' or 'test' subset."""
    return buyers.filter(col("subset") == name)


def _shuffle_within_label(buyers: DataFrame, seed: int) -> tuple[DataFrame, int]:
    return with_position(
        buyers, [LABEL, xxhash64(lit(seed), BUYER_KEY), BUYER_KEY], "_position"
    )
