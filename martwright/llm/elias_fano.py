"""Elias-Fano encoding of sorted integers, with vectorised search over the encoded data.

Each value's low bits are stored verbatim. Its high bits identify a bucket, and a bitmap holds a 0
at the start of every bucket and a 1 for every value. This takes about 2 + log2(max_value / count)
bits per value.

Sparse queries are looked up individually in the bitmap. For dense queries, the range that covers
them is decoded once instead.
"""

import numpy as np

from martwright.llm.arrays import batch_lower_bound, lengths_to_offsets

# Lookup table of the position of the k-th set bit in each byte value.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)
# Decoding this many members, or bitmap bits, costs about as much as one individual search.
_MEMBERS_PER_SEARCH, _BITS_PER_SEARCH = 6, 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing array of non-negative integers as 64-bit words."""
    count, max_value = len(values), int(values[-1])
    width = min(max((max_value // count).bit_length() - 1, 0), 56)

    bitmap = np.zeros((count + (max_value >> width) + 66) // 64 * 64, bool)
    bitmap[(values >> width) + np.arange(1, count + 1)] = True
    high = np.packbits(bitmap, bitorder="little").view(np.int64)

    low = np.zeros(count * width // 64 + 2, np.int64)
    bit_offsets = np.arange(count) * width
    remainders = values & (1 << width) - 1
    np.add.at(low, bit_offsets >> 6, remainders << (bit_offsets & 63))
    np.add.at(low, (bit_offsets >> 6) + 1, remainders >> 1 >> 63 - (bit_offsets & 63))
    return np.concatenate([[width, max_value, len(high)], high, low])


class EliasFano:
    """A zero-copy view of an Elias-Fano encoded sequence."""

    def __init__(self, words: np.ndarray):
        self._width, self._largest, high_words = words[:3].tolist()
        self._mask = (1 << self._width) - 1
        self._high = words[3 : 3 + high_words]
        low = words[3 + high_words :]
        self._word_at_byte = np.ndarray(low.nbytes - 7, np.int64, low, strides=(1,))
        ones_before = lengths_to_offsets(np.bitwise_count(self._high.view(np.uint64)))
        self._bits_before = 64 * np.arange(high_words + 1) - ones_before, ones_before

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(1, indices) - indices - 1 << self._width | self._low(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first member >= each value, and whether it is an exact match."""
        values = np.minimum(values, self._largest + 1)
        bucket = values >> self._width
        remainder = values & self._mask
        if len(values):
            first, stop = self._bucket_start(np.array([bucket.min(), bucket.max() + 1]))
            if 0 < stop - first <= _MEMBERS_PER_SEARCH * len(values):
                members = self[np.arange(first, stop)]
                offsets = np.searchsorted(members, values)
                return first + offsets, members.take(offsets, mode="clip") == values
        start, end = self._bucket_start(np.stack([bucket, bucket + 1]))
        index = batch_lower_bound(self._low, remainder, start, end)
        return index, (index < end) & (self._low(index) == remainder)

    def _bucket_start(self, buckets: np.ndarray) -> np.ndarray:
        return self._select(0, buckets) - buckets

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the bitmap positions of the zeros or ones with the given zero-based `ranks`."""
        prefix_counts = self._bits_before[bit]
        flip_mask = bit - 1
        if ranks.size:
            first, last = (
                np.searchsorted(prefix_counts, [ranks.min(), ranks.max()], "right") - 1
            )
            if 64 * (last - first) < _BITS_PER_SEARCH * ranks.size:
                segment = (self._high[first : last + 1] ^ flip_mask).view(np.uint8)
                positions = np.flatnonzero(
                    np.unpackbits(segment, bitorder="little").view(bool)
                )
                return 64 * first + positions[ranks - prefix_counts[first]]
        word = np.searchsorted(prefix_counts, ranks, "right") - 1
        return 64 * word + _select_in_word(
            self._high[word] ^ flip_mask, ranks - prefix_counts[word]
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7) & self._mask


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word."""
    position = np.zeros_like(ranks)
    for width in (32, 16, 8):
        popcount = np.bitwise_count(words >> position & (1 << width) - 1)
        in_upper_half = ranks >= popcount
        ranks = ranks - popcount * in_upper_half
        position += in_upper_half * width
    return position + _SELECT_IN_BYTE[words >> position & 0xFF, ranks]
