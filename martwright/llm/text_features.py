"""Extract hashed features from text: words, stems, word shapes and a few document statistics.

Features are binary rather than counts, so an informative word has the same weight in a long text
as in a short one.
"""

import string
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import lengths_to_offsets, is_run_start, mix64
from martwright.llm.words import (
    Words,
    split_normalised_words,
    split_words,
    translate_bytes,
)

# A word's shape keeps its punctuation, and reduces the rest to runs of a, A and 0.
_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)
_STEM_CHARS = 4
_SHAPE_THRESHOLDS = (0.03, 0.1, 0.3)
_RATIO_EDGES = np.array([0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9])
_WORD_COUNT_EDGES = 2 ** np.arange(0, 14, 0.5)
_WORD_BYTES_EDGES = np.arange(2, 14)

_FeatureEntries = tuple[np.ndarray, np.ndarray]


def hashed_features(texts: pa.Array, bits: int) -> pa.ListArray:
    """Return the sorted, distinct feature ids of each full text, all below 2^bits.

    Words use the upper half of the hash space, so a rare word cannot collide with a statistic.
    """
    words = split_normalised_words(texts)
    doc_indices, word_ids, counts = words.tally()
    half_range = 1 << bits - 1
    stems = replace(
        words, vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_CHARS)
    )
    keys = [
        doc_indices << bits
        | half_range
        | (hashes % half_range).astype(np.int64)[word_ids]
        for hashes in (words.hashes(), mix64(stems.hashes()))
    ]
    for rows, hashes in [
        *_shape_features(texts),
        *_statistic_features(words, doc_indices, word_ids, counts),
    ]:
        keys.append(rows << bits | (mix64(hashes) % half_range).astype(np.int64))
    sorted_keys = np.sort(np.concatenate(keys))
    rows, features = np.divmod(sorted_keys[is_run_start(sorted_keys)], 1 << bits)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, features.astype(np.int32))


def _shape_features(texts: pa.Array) -> list[_FeatureEntries]:
    """For each threshold, return the word shapes whose relative frequency in a text reaches it."""
    raw_shapes = split_words(translate_bytes(texts, _SHAPE_TABLE))
    reduced = pc.replace_substring_regex(
        raw_shapes.vocabulary, "(a)+|(A)+|(0)+", r"\1\2\3"
    )
    reduced = reduced.dictionary_encode()
    shapes = Words(
        reduced.indices.to_numpy()[raw_shapes.ids],
        raw_shapes.offsets,
        reduced.dictionary,
    )
    doc_indices, shape_ids, counts = shapes.tally()
    frequencies = counts / shapes.lengths[doc_indices]
    hashes = shapes.hashes()[shape_ids]
    return [
        (
            doc_indices[frequencies >= threshold],
            hashes[frequencies >= threshold] + level,
        )
        for level, threshold in enumerate(_SHAPE_THRESHOLDS)
    ]


def _statistic_features(
    words: Words, doc_indices: np.ndarray, word_ids: np.ndarray, counts: np.ndarray
) -> list[_FeatureEntries]:
    """Binarise word count, type-token ratio, top-word frequency and mean word length per text."""
    n_docs = len(words.lengths)
    lengths = np.maximum(words.lengths, 1)
    top_word_counts = np.zeros(n_docs, np.int64)
    np.maximum.at(top_word_counts, doc_indices, counts)
    n_bytes = np.bincount(
        doc_indices,
        pc.binary_length(words.vocabulary).to_numpy()[word_ids] * counts,
        n_docs,
    )
    indicators = np.hstack(
        [
            words.lengths[:, None] < _WORD_COUNT_EDGES,
            (np.bincount(doc_indices, minlength=n_docs) / lengths)[:, None]
            < _RATIO_EDGES,
            (top_word_counts / lengths)[:, None] > _RATIO_EDGES,
            (n_bytes / lengths)[:, None] > _WORD_BYTES_EDGES,
        ]
    )
    return [np.nonzero(indicators)]
