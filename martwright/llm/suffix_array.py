"""A suffix array over the words of one shard of documents."""

import numpy as np

from martwright.llm.arrays import batch_lower_bound, is_run_start


class SuffixArray:
    """The suffixes of `tokens` in sorted order. Tokens are positive, and 0 ends each document."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)

    def find(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of `pattern`, return the range of `order` whose suffixes start with it.

        Slices are given by `starts` and `lengths`. Every range is narrowed by binary search, one
        token at a time.
        """
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = pattern[starts[active] + depth]
            low[active] = self._first_with(targets, depth, low[active], high[active])
            high[active] = self._first_with(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_with(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return batch_lower_bound(
            lambda i: self.tokens[self.order[i] + depth], targets, low, high
        )


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only tied groups (Larsson and Sadakane)."""
    size = len(tokens)
    rank = np.append(tokens.astype(np.int64) + 1, 0)
    order, tied = np.arange(size), np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_length, size)]
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_group_start = is_run_start(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return order
