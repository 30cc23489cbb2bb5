"""One shard of a language model, stored as an Elias-Fano trie (Pibiri and Venturini).

Level k holds the k-th words of the shard's n-grams and pointers to each parent's first child. Word
ids are offset by the previous parent's last entry, which makes the level monotonically increasing,
so a child is found with one successor search relative to its context. The last two levels store
interpolated absolute discounting probabilities, quantised to one byte each.
"""

import mmap
import tempfile

import numpy as np

from martwright.llm import elias_fano
from martwright.llm.arrays import lengths_to_offsets, is_run_start
from martwright.llm.elias_fano import EliasFano

ABSENT = -1

# A trie may hold only some of a context's continuations. Two reserved last-word ids then carry the
# token and type counts of the rest, so that its probabilities match those of the full model.
OTHER_TOKENS, OTHER_TYPES, FIRST_WORD = range(3)

# Codes are evenly spaced in sqrt(-log10(p)), finest near 1 and down to 1e-16. The last encodes 0.
_ZERO_CODE, _DECADES = 255, 16
PROBABILITY_OF_CODE = np.append(
    10 ** (-_DECADES * np.linspace(0, 1, _ZERO_CODE) ** 2), 0
)


def build_trie(grams: np.ndarray, counts: np.ndarray, discount: float) -> np.ndarray:
    """Build a trie, serialised as 64-bit words, from distinct sorted n-grams (one per column)."""
    sections = []
    is_new_prefix = np.zeros(len(counts), bool)
    nodes = np.zeros(len(counts), np.int64)
    n_nodes = 1
    for words in grams:
        contexts = nodes
        is_new_prefix |= is_run_start(words)
        sections += _encode_level(
            contexts[is_new_prefix], words[is_new_prefix], n_nodes
        )
        nodes = np.cumsum(is_new_prefix) - 1
        n_nodes = is_new_prefix.sum()

    last_words = grams[-1]
    totals = np.bincount(contexts, counts * (last_words != OTHER_TYPES))
    type_counts = np.bincount(
        contexts,
        np.where(last_words == OTHER_TYPES, counts, last_words != OTHER_TOKENS),
    )
    # ABSENT indexes the last entry: an unseen n-gram gets a discounted probability of 0, and an
    # unseen context gets a backoff weight of 1, deferring entirely to the shorter context.
    sections.append(
        _quantise_probabilities((counts - discount) / totals[contexts], absent=0.0)
    )
    sections.append(
        _quantise_probabilities(discount * type_counts / totals, absent=1.0)
    )
    return np.concatenate([[len(sections), *map(len, sections)], *sections])


def memory_map(words: np.ndarray, folder: str | None) -> np.ndarray:
    """Copy `words` to a memory map backed by a temporary file in `folder`, or anonymous if None."""
    if folder is None:
        buffer = mmap.mmap(-1, words.nbytes)
        buffer.write(words)
    else:
        with tempfile.TemporaryFile(dir=folder) as file:
            file.write(words)
            file.flush()
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return np.frombuffer(buffer, np.int64)


class NgramTrie:
    """A view over a serialised trie produced by `build_trie`."""

    def __init__(self, words: np.ndarray):
        section_sizes = words[1 : 1 + words[0]]
        body = words[1 + words[0] :]
        *sequences, probability_codes, backoff_codes = np.split(
            body, np.cumsum(section_sizes)[:-1]
        )
        encoded = [EliasFano(sequence) for sequence in sequences]
        self._levels = list(zip(encoded[::2], encoded[1::2]))
        self._own = probability_codes.view(np.uint8)
        self._spare = backoff_codes.view(np.uint8)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes for each n-gram's discounted probability and backoff weight.

        A prefix shared by adjacent n-grams is traversed once, so sorted input is fastest.
        """
        is_new_prefix = np.zeros(grams.shape[1], bool)
        nodes = np.zeros(1, np.int64)
        node_indices = np.zeros(grams.shape[1], np.int64)
        for level, words in zip(self._levels, grams):
            contexts = nodes[node_indices]
            is_new_prefix |= is_run_start(words)
            nodes = _children(
                *level, nodes, node_indices[is_new_prefix], words[is_new_prefix]
            )
            node_indices = np.cumsum(is_new_prefix) - 1
        return self._own[nodes[node_indices]], self._spare[contexts]


def _encode_level(
    parents: np.ndarray, words: np.ndarray, n_parents: int
) -> list[np.ndarray]:
    deltas = np.where(is_run_start(parents), words + 1, np.diff(words, prepend=0))
    pointers = lengths_to_offsets(np.bincount(parents, minlength=n_parents))
    return [elias_fano.encode(pointers), elias_fano.encode(lengths_to_offsets(deltas))]


def _children(
    pointers: EliasFano,
    entries: EliasFano,
    nodes: np.ndarray,
    node_indices: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Return the child of `nodes[node_indices]` that matches each word, or ABSENT."""
    is_present = nodes != ABSENT
    base = np.zeros_like(nodes)
    end = np.zeros_like(nodes)
    start, end[is_present] = pointers[nodes[is_present] + np.arange(2)[:, None]]
    base[is_present] = entries[start]
    children = np.full(len(words), ABSENT)
    active_indices = np.flatnonzero(is_present[node_indices])
    node_indices = node_indices[active_indices]
    index, is_match = entries.successor(base[node_indices] + words[active_indices] + 1)
    children[active_indices] = np.where(
        is_match & (index <= end[node_indices]), index - 1, ABSENT
    )
    return children


def _quantise_probabilities(probabilities: np.ndarray, absent: float) -> np.ndarray:
    padded = np.pad(
        probabilities, (0, 8 - len(probabilities) % 8), constant_values=absent
    )
    scaled_neg_log = -np.log10(np.clip(padded, 10.0**-_DECADES, 1)) / _DECADES
    codes = np.where(
        padded > 0, np.rint((_ZERO_CODE - 1) * np.sqrt(scaled_neg_log)), _ZERO_CODE
    )
    return codes.astype(np.uint8).view(np.int64)
