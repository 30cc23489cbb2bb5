"""Index arithmetic for ragged arrays: many short sequences concatenated in one NumPy array."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    bounds = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of 64-bit integers.

    Sorting values is several times faster than argsort, so each key is packed with its index in
    the low bits. Keys too wide to pack are radix sorted in passes, least significant bits first.
    """
    order = indices = np.arange(len(keys))
    index_bits = len(keys).bit_length()
    unsigned_keys = (keys - keys.min(initial=0)).view(np.uint64)
    for shift in range(
        0, int(unsigned_keys.max(initial=0)).bit_length(), 63 - index_bits
    ):
        digits = (unsigned_keys[order] >> shift if shift else unsigned_keys) & (
            1 << 63 - index_bits
        ) - 1
        pass_order = (
            np.sort(digits.view(np.int64) << index_bits | indices)
            & (1 << index_bits) - 1
        )
        order = order[pass_order] if shift else pass_order
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of 64-bit integer `keys` and the inverse indices."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    inverse = np.empty_like(order)
    is_start = is_run_start(sorted_keys)
    inverse[order] = np.cumsum(is_start) - 1
    return sorted_keys[is_start], inverse


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into size-balanced slices; a slice may exceed `limit` by less than one item."""
    offsets = lengths_to_offsets(sizes)
    total = max(int(offsets[-1]), 1)
    return run_slices(offsets[:-1] * -(-total // limit) // (total + 1))


def batch_lower_bound(
    value_at: Callable[[np.ndarray], np.ndarray],
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find the first index in [low, high) with value >= each target, by vectorized binary search.

    A search with no such index returns `high`. Values must be sorted ascending within each range.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        lower, upper = low[active], high[active]
        middle = (lower + upper) >> 1
        below_target = value_at(middle) < targets[active]
        low[active] = lower = np.where(below_target, middle + 1, lower)
        high[active] = upper = np.where(below_target, upper, middle)
        active = active[lower < upper]
    return low


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
