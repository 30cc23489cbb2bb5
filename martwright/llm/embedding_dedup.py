"""Detect near-duplicate embeddings using random-hyperplane LSH (Charikar).

In each hash table, the signs of a vector's projections determine its bucket. Vectors that share a
bucket in any table are compared by exact cosine similarity, and the resulting links are grouped
into connected components.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.linking import BLOCK_ITEMS, SKETCH_SCHEMA, link_similar
from martwright.llm.tasks import Batches, Columns, map_batches

THRESHOLD = 0.95
RECALL = 0.999

# Extra hyperplanes per table on top of log2(row count), to keep random collisions rare.
_EXTRA_BITS = 10
_BLOCK_ELEMENTS = 2**21
_ROWS_PER_BATCH = 1024


def link_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Link vectors (vec_id, embedding) whose float64 cosine similarity is at least `threshold`.

    Returns one row per `vec_id` with `n_links`, the number of other directly linked vectors;
    `component_id`, the smallest id in the connected component; and `kept`, true only for that id.
    There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, regardless of input size.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different lengths. Duplicate rows count once, and rows with a null
    id are dropped.
    """
    contents = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("content"),
    ).filter(col("id").isNotNull())
    num_tables, num_bits = choose_lsh_params(contents.count(), threshold, recall)

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                yield _compute_sketches(
                    batch.slice(start, _ROWS_PER_BATCH), num_tables, num_bits, seed
                )

    def is_similar(
        embeddings: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return _cosine_similarities(embeddings, left, right) >= threshold

    sketches = map_batches(contents, sketch_batches, SKETCH_SCHEMA)
    return link_similar(sketches, num_tables, contents, is_similar, block_items).select(
        col("id").alias("vec_id"),
        "n_links",
        col("component").alias("component_id"),
        (col("id") == col("component")).alias("kept"),
    )


def choose_lsh_params(
    num_rows: int, threshold: float, recall: float
) -> tuple[int, int]:
    """Return the number of hash tables and of hyperplanes per table for `num_rows` vectors.

    Larger inputs get more hyperplanes to keep buckets small, and more tables to maintain recall.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    num_bits = num_rows.bit_length() + _EXTRA_BITS
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)), num_bits


def _as_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a zero-padded matrix, and their lengths. Invalid vectors are zeroed.

    Rows are scaled by a power of two, which preserves cosines and avoids overflow when squaring.
    """
    lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = embeddings.flatten().to_numpy(zero_copy_only=False)
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents), lengths


@lru_cache(maxsize=1)
def _generate_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Return random hyperplane normals as columns.

    Every task generates the same values, and increasing `dimensions` only appends rows.
    """
    return np.random.default_rng(seed).standard_normal((dimensions, count))


def _compute_sketches(
    batch: pa.RecordBatch, num_tables: int, num_bits: int, seed: int
) -> Columns:
    matrix, lengths = _as_matrix(batch["content"])
    valid = matrix.any(axis=1)
    signs = (
        matrix[valid]
        @ _generate_hyperplanes(matrix.shape[1], num_tables * num_bits, seed)
        > 0
    )
    codes = signs.reshape(-1, num_tables, num_bits) @ (1 << np.arange(num_bits))
    buckets = np.arange(num_tables) << num_bits | codes
    fingerprints = [
        xxhash.xxh3_128_digest(row[:length]) if is_valid else None
        for row, length, is_valid in zip(matrix, lengths, valid)
    ]
    row_buckets = pa.ListArray.from_arrays(
        lengths_to_offsets(valid * num_tables), buckets.ravel()
    )
    return batch["id"], fingerprints, lengths / _BLOCK_ELEMENTS, row_buckets


def _cosine_similarities(
    embeddings: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    matrix, lengths = _as_matrix(embeddings)
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    return np.where(lengths[left, None] == lengths[right], cosines, 0)
