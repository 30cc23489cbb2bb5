"""Join documents on the Jaccard similarity of their word n-grams using MinHash LSH.

Only band hashes are shuffled to find candidates. Documents that share a band are compared on their
full n-gram sets, so there are no false positives, and pairs at the threshold are found with the
configured recall.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix64,
)
from martwright.llm.linking import BLOCK_ITEMS, SKETCH_SCHEMA, link_similar
from martwright.llm.staging import drop_null_ids, select_texts, exclude_documents
from martwright.llm.tasks import Columns, map_chunks
from martwright.llm.words import split_words

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 144

_BLOCK_BYTES = 3 * 2**20
_NGRAMS_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**20
_COLUMNS_PER_BATCH = 1024
# N-grams shared by over this fraction of a tile's pairs are cheaper to count by matrix product.
_DENSITY_THRESHOLD = 1 / 256


def jaccard_join(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    ngram_size: int = NGRAM_WORDS,
    recall: float = RECALL,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Link documents (doc_id, text) whose n-gram Jaccard similarity is at least `threshold`.

    Returns one row per `doc_id` with `n_links`, the number of other directly linked documents,
    including exact duplicates; `class_id`, the smallest id in the connected component; and `kept`,
    true only for that id.

    Text is ASCII-lowercased and split on whitespace. A text with fewer than `ngram_size` words
    forms one n-gram; null or blank texts have none and are never linked. Long texts are not
    truncated. Duplicate rows count once, and rows with a null id are dropped.
    """
    num_bands, rows_per_band = choose_banding(threshold, recall)

    def is_similar(texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sets = _ngram_sets(texts, ngram_size)
        sizes = np.array([len(grams) for grams in sets])
        overlap = _intersection_sizes(sets, left, right)
        return (
            overlap / np.maximum(sizes[left, None] + sizes[right] - overlap, 1)
            >= threshold
        )

    texts = drop_null_ids(select_texts(docs))
    sketches = map_chunks(
        texts,
        lambda chunk: _compute_sketches(chunk, ngram_size, num_bands, rows_per_band),
        SKETCH_SCHEMA,
    )
    return link_similar(
        sketches, num_bands, texts.toDF("id", "content"), is_similar, block_items
    ).select(
        col("id").alias("doc_id"),
        col("component").alias("class_id"),
        "n_links",
        (col("id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, ngram_size: int = NGRAM_WORDS
) -> DataFrame:
    """Keep the lowest-id document in each `jaccard_join` component, preserving all columns."""
    return exclude_documents(
        docs, jaccard_join(docs, threshold, ngram_size).filter(~col("kept"))
    )


def choose_banding(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the number of bands and rows per band that achieve `recall` at `threshold`.

    Uses as many rows per band as `max_hashes` allows, so dissimilar documents collide less often.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at {threshold}"
    )


def _ngram_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's n-grams."""
    words = split_words(pc.ascii_lower(texts))
    pad_offsets = (ngram_size - 1) * np.arange(len(texts) + 1)
    starts = words.offsets[:-1] + pad_offsets[:-1]
    # Zero-pad each text so that a short text still yields one n-gram.
    padded = np.zeros(len(words.ids) + pad_offsets[-1], np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.hashes()[words.ids]
    grams = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(ngram_size)) | 1):
        grams += padded[offset : offset + len(grams)] * multiplier
    counts = np.maximum(words.lengths - ngram_size + 1, words.lengths > 0)
    sorted_hashes = (
        np.sort(grams[start : start + count]) for start, count in zip(starts, counts)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def _compute_sketches(
    chunk: pa.RecordBatch, ngram_size: int, num_bands: int, rows_per_band: int
) -> Columns:
    sets = _ngram_sets(chunk["text"], ngram_size)
    signatures = _compute_minhashes(
        [grams for grams in sets if len(grams)], num_bands * rows_per_band
    )
    band_hashes = mix64(np.arange(num_bands))
    for row in range(rows_per_band):
        band_hashes = mix64(band_hashes + signatures[:, row::rows_per_band])
    offsets = lengths_to_offsets(
        np.array([num_bands * bool(len(grams)) for grams in sets])
    )
    return (
        chunk["doc_id"],
        [xxhash.xxh3_128_digest(grams) if len(grams) else None for grams in sets],
        pc.binary_length(chunk["text"]).fill_null(0).to_numpy() / _BLOCK_BYTES,
        pa.ListArray.from_arrays(offsets, band_hashes.ravel().view(np.int64)),
    )


def _compute_minhashes(sets: list[np.ndarray], num_hashes: int) -> np.ndarray:
    """Return each set's MinHash signature over `num_hashes` permutations of the 32-bit integers."""
    sizes = np.array([len(grams) for grams in sets], np.int64)
    multipliers = mix64(np.arange(num_hashes)).astype(np.uint32) | 1
    signatures = np.empty((len(sets), num_hashes), np.uint32)
    for batch in bounded_slices(sizes, _NGRAMS_PER_BATCH):
        grams = mix64(np.concatenate(sets[batch])).astype(np.uint32)
        starts = lengths_to_offsets(sizes[batch])[:-1]
        for column, multiplier in enumerate(multipliers):
            signatures[batch, column] = np.minimum.reduceat(grams * multiplier, starts)
    return signatures


class _Postings:
    """Inverted index from n-grams to the documents containing them, for one side of a tile."""

    def __init__(
        self, grams: np.ndarray, doc_indices: np.ndarray, side: np.ndarray, size: int
    ):
        side_mask = np.isin(doc_indices, side)
        self.size = len(side)
        self.docs = np.searchsorted(side, doc_indices[side_mask])
        self.counts = np.bincount(grams[side_mask], minlength=size)
        self.starts = lengths_to_offsets(self.counts)[:-1]

    def holders(self, grams: np.ndarray) -> np.ndarray:
        return self.docs[concat_ranges(self.starts[grams], self.counts[grams])]

    def matrix(self, grams: np.ndarray) -> np.ndarray:
        incidence = np.zeros((self.size, len(grams)), np.float32)
        incidence[
            self.holders(grams), np.repeat(np.arange(len(grams)), self.counts[grams])
        ] = 1
        return incidence


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each pair of left and right sets."""
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    doc_indices = np.repeat(np.arange(len(sets)), [len(grams) for grams in sets])[order]
    is_first = is_run_start(hashes[order])
    grams = np.cumsum(is_first) - 1
    left_index, right_index = (
        _Postings(grams, doc_indices, side, is_first.sum()) for side in (left, right)
    )

    overlap = np.zeros((len(left), len(right)))
    pair_counts = left_index.counts * right_index.counts
    is_dense = pair_counts > math.ceil(_DENSITY_THRESHOLD * overlap.size)
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense & (pair_counts > 0))
    for start in range(0, len(dense), _COLUMNS_PER_BATCH):
        batch_grams = dense[start : start + _COLUMNS_PER_BATCH]
        overlap += left_index.matrix(batch_grams) @ right_index.matrix(batch_grams).T
    for batch in bounded_slices(pair_counts[sparse], _PAIRS_PER_BATCH):
        left_grams = np.repeat(sparse[batch], left_index.counts[sparse[batch]])
        row = np.repeat(
            left_index.holders(sparse[batch]), right_index.counts[left_grams]
        )
        cell_counts = np.bincount(
            row * len(right) + right_index.holders(left_grams), minlength=overlap.size
        )
        overlap += cell_counts.reshape(overlap.shape)
    return overlap
