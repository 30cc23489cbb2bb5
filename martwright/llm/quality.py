"""Grade document quality with an ordinal regression model trained on ratings.

The model is fitted to a bounded sample of rated documents, whose features the executors compute.
Its size is fixed by the hash width, so it is broadcast, and grading is one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from martwright.llm import ordinal
from martwright.llm.ordinal import OrdinalModel
from martwright.llm.staging import select_texts, exclude_documents
from martwright.llm.tasks import Columns, map_chunks, release_memory
from martwright.llm.text_features import hashed_features

GRADES = 3
MAX_TRAINING_ROWS = 20_000
HASH_BITS = 22
PENALTY = 0.3
MIN_PROBABILITY = 0.5


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert 0/1 flags to ratings: one point for `quality`, and one for not being `toxic`."""
    return labels.select("doc_id", (col("quality") + 1 - col("toxic")).alias("grade"))


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    grades: int = GRADES,
    max_rows: int = MAX_TRAINING_ROWS,
    bits: int = HASH_BITS,
    penalty: float = PENALTY,
    rounds: int = ordinal.ROUNDS,
) -> OrdinalModel:
    """Train a model on documents (doc_id, text) and their zero-based `ratings` (doc_id, grade).

    At most `max_rows` ratings are used, sampled by the hash of their id, so the model does not
    depend on partitioning. Ratings that are null, out of range or have no matching document are
    ignored, and duplicates count once. With no valid ratings, all grades are equally likely.
    """
    texts = select_texts(docs)
    valid_ratings = ratings.filter(col("grade").between(0, grades - 1))
    distinct_ratings = valid_ratings.select(
        "doc_id", col("grade").cast("long")
    ).distinct()
    matched_ratings = distinct_ratings.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched_ratings.orderBy(xxhash64("doc_id"), "doc_id", "grade").limit(
        max_rows
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], chunk["grade"], hashed_features(chunk["text"], bits)

    examples = map_chunks(
        texts.join(broadcast(sample), "doc_id"),
        extract_features,
        "doc_id long, grade long, features array<int>",
    )
    deduplicated = examples.groupBy("doc_id", "grade").agg(
        F.min("features").alias("features")
    )
    table = deduplicated.orderBy("doc_id", "grade").toArrow()
    features = table["features"].combine_chunks()
    labels = table["grade"].to_numpy()
    del table
    release_memory()
    return ordinal.fit(features, labels, grades, 2**bits, penalty, rounds)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return `expected_grade`, `tail_probability` and `kept` for each document (doc_id, text).

    `tail_probability` is P(grade >= `min_grade`), where `min_grade` defaults to the highest grade.
    A document is kept if that is at least `min_probability`. Null texts are graded as empty, and
    long texts are not truncated. Every input row produces one output row, including duplicates and
    rows with a null id.
    """
    max_grade = len(model.thresholds)
    min_grade = max_grade if min_grade is None else min_grade
    if not 1 <= min_grade <= max_grade:
        raise ValueError(f"min_grade must lie between 1 and {max_grade}")
    bits = int(np.log2(len(model.weights)))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_chunk(chunk: pa.RecordBatch) -> Columns:
        tail_probs = broadcast_model.value.tails(hashed_features(chunk["text"], bits))
        return chunk["doc_id"], tail_probs.sum(axis=1), tail_probs[:, min_grade - 1]

    schema = "doc_id long, expected_grade double, tail_probability double"
    graded = map_chunks(select_texts(docs), grade_chunk, schema)
    return graded.withColumn("kept", col("tail_probability") >= min_probability)


def select_by_grade(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Filter to documents with a non-null id that `grade_documents` keeps, with all columns."""
    graded = grade_documents(docs, model, min_grade, min_probability)
    return exclude_documents(docs, graded.filter(~col("kept")))
