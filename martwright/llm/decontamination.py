"""Detect and remove benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. Document text is never shuffled, so
duplicates and common passages cause no skew. The benchmark is broadcast in blocks based on its
measured size, and each block requires one pass over the documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from martwright.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges
from martwright.llm.staging import drop_null_ids, select_texts, exclude_documents
from martwright.llm.suffix_array import SuffixArray
from martwright.llm.tasks import Columns, map_chunks
from martwright.llm.words import Words, split_normalised_words
from martwright.operators.frames import union_all

WINDOW_WORDS = 10
BLOCK_BYTES = 8 * 2**20

_OCCURRENCES_PER_BATCH = 2**20
_NO_WORD = -1
_MATCH_FIELDS = ["start", "length", "item_id", "item_start"]
_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find passages from `benchmark` (item_id, text) in each document (doc_id, text).

    Text is ASCII-lowercased and split on non-alphanumeric ASCII characters. A match is a verbatim
    run of at least `window` words, or an entire shorter item, that cannot be extended in either
    direction. Returns one row per `doc_id` with:

    - `matches`: all matches as (start, length, item_id, item_start), with zero-based word offsets
    - `n_words`, `n_hit` (words covered by any match), `longest_match` and `contaminated`
    - `item_ids`: the distinct ids of the matched items, as sorted strings

    Null or empty texts on either side have no words and never match. Long texts are not truncated.
    Duplicate rows count once. Items with a null id still match but are omitted from `item_ids`.
    Documents with a null id are dropped.
    """
    texts = drop_null_ids(select_texts(docs))
    block_results = [
        _search_block(texts, block, window)
        for block in _partition_benchmark(benchmark, block_bytes)
    ]
    matches = sort_array(array_distinct(flatten(collect_set("matches"))))
    grouped = union_all(block_results).groupBy("doc_id")
    return grouped.agg(
        F.max("n_words").alias("n_words"), matches.alias("matches")
    ).select(
        "doc_id",
        "n_words",
        _covered_words(col("matches")).alias("n_hit"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
        (size("matches") > 0).alias("contaminated"),
        sort_array(array_compact(array_distinct("matches.item_id"))).alias("item_ids"),
        "matches",
    )


def longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each matched item's longest match and its location, taking the earliest on ties."""
    matches = contamination.select("doc_id", inline("matches"))
    location = struct("doc_id", "start", "item_start", "length")
    longest = min_by(location, struct(-col("length"), location))
    return (
        matches.groupBy("item_id")
        .agg(longest.alias("best"))
        .select("item_id", "best.*")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window).filter("contaminated")
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    item_ids: pa.Array
    words: Words


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark items into blocks with a target size of `block_bytes`."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [items.filter(block_id == i).distinct() for i in range(num_blocks)]


def _search_block(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    item_ids, item_texts = (
        column.combine_chunks() for column in items.toArrow().columns
    )
    block = texts.sparkSession.sparkContext.broadcast(
        _BenchmarkBlock(item_ids, split_normalised_words(item_texts))
    )
    return map_chunks(
        texts, lambda shard: _search_shard(shard, block.value, window), _SCHEMA
    )


def _search_shard(
    shard: pa.RecordBatch, block: _BenchmarkBlock, window: int
) -> Columns:
    words = split_normalised_words(shard["text"])
    items = block.words
    tokens, doc_starts = _insert_separators(words.ids + 1, words.offsets, 0)
    token_ids = pc.add(pc.index_in(items.vocabulary, words.vocabulary), 1).fill_null(
        _NO_WORD
    )
    pattern, item_starts = _insert_separators(
        token_ids.to_numpy()[items.ids], items.offsets, _NO_WORD
    )

    min_lengths = np.clip(items.lengths, 1, window)
    suffix_counts = items.lengths - min_lengths + 1
    shard_pos, pattern_pos, length = _find_maximal_matches(
        SuffixArray(tokens),
        pattern,
        concat_ranges(item_starts, suffix_counts),
        np.repeat(min_lengths, suffix_counts),
    )
    doc = np.searchsorted(doc_starts, shard_pos, "right") - 1
    item = np.searchsorted(item_starts, pattern_pos, "right") - 1
    matches = pa.StructArray.from_arrays(
        [
            shard_pos - doc_starts[doc],
            length,
            block.item_ids.take(item),
            pattern_pos - item_starts[item],
        ],
        _MATCH_FIELDS,
    )
    offsets = lengths_to_offsets(np.bincount(doc, minlength=shard.num_rows))
    matches_by_doc = pa.ListArray.from_arrays(offsets, matches.take(np.argsort(doc)))
    return shard["doc_id"], words.lengths, matches_by_doc


def _insert_separators(
    ids: np.ndarray, offsets: np.ndarray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a separator after each text and return the tokens and the new start offsets."""
    return np.insert(ids, offsets[1:], separator), offsets[:-1] + np.arange(
        len(offsets) - 1
    )


def _find_maximal_matches(
    index: SuffixArray, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard position, pattern position and length of each maximal match.

    An occurrence starts a match if the preceding words differ, and ends one if the following words
    differ. For a given shift between shard and pattern, starts and ends alternate.
    """
    low, high = index.find(pattern, starts, lengths)
    counts = high - low
    start_batches = [np.empty((2, 0), np.int64)]
    end_batches = [np.empty((2, 0), np.int64)]
    for batch in bounded_slices(counts, _OCCURRENCES_PER_BATCH):
        shard_pos = index.order[concat_ranges(low[batch], counts[batch])]
        pattern_pos, length = np.repeat(
            [starts[batch], lengths[batch]], counts[batch], axis=1
        )
        is_start = index.tokens[shard_pos - 1] != pattern[pattern_pos - 1]
        is_end = index.tokens[shard_pos + length] != pattern[pattern_pos + length]
        start_batches.append(
            np.stack([pattern_pos, shard_pos - pattern_pos])[:, is_start]
        )
        end_batches.append(
            np.stack([pattern_pos + length, shard_pos - pattern_pos])[:, is_end]
        )
    match_starts = np.hstack(start_batches)
    match_ends = np.hstack(end_batches)
    pattern_pos, shift = match_starts[:, np.lexsort(match_starts)]
    return (
        pattern_pos + shift,
        pattern_pos,
        match_ends[0, np.lexsort(match_ends)] - pattern_pos,
    )


def _covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_interval(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        covered = acc["covered"] + max_end - greatest(acc["reach"], match["start"])
        return struct(covered.alias("covered"), max_end.alias("reach"))

    initial = expr("struct(0L AS covered, 0L AS reach)")
    return aggregate(matches, initial, merge_interval, lambda acc: acc["covered"])
