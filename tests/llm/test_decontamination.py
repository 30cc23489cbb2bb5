"""Test suffix-array search for benchmark passages against a sliding-window reference."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from martwright.llm.queries import benchmark_contamination
from martwright.llm.suffix_array import SuffixArray
from martwright.operators.frames import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import (
    index_texts_by_id,
    create_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, collect_by_key


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def reference_ngram_overlap(docs, items, ngram_size=10):
    """Return each document's word count, matched word count and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    overlaps = {}
    for doc_id, text in docs.items():
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        overlaps[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return overlaps


def create_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 0]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert SuffixArray(np.array(tokens)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_repetitive_and_edge_case_texts_match_reference(spark, block_bytes):
    rng = random.Random(1)

    def generate_text(max_words):
        return " ".join(rng.choices(["a", "A,", "b", "é"], k=rng.randint(0, max_words)))

    rows = [
        *((doc_id, generate_text(40)) for doc_id in range(60)),
        (70, "a " * 3000),
        *make_edge_case_rows(),
    ]
    items = [
        *((item_id, generate_text(14)) for item_id in range(15)),
        (3, "a " * 30),
        (20, None),
        (21, "!"),
    ]
    items += [(None, "over again"), items[0]]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        5,
        block_bytes,
    )
    summary = {
        doc_id: (row.n_words, row.n_hit, row.item_ids)
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    assert summary == reference_ngram_overlap(index_texts_by_id(rows), items, 5)


def test_locates_matches_and_removes_contaminated_documents(spark):
    words = prose("item", 30).split()
    rows = [
        (1, f"one two {' '.join(words[5:17]).upper()}, end"),
        (2, " ".join(words[:9])),
        (3, "\n".join(words[9:])),
        (4, None),
    ]
    docs_df = create_documents_df(spark, rows, partitions=1)
    benchmark_df = create_benchmark_df(spark, [(7, " ".join(words))])
    result_df = find_contamination(docs_df.sortWithinPartitions("doc_id"), benchmark_df)
    matches = {
        doc_id: row.matches
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    assert matches == {1: [(2, 12, "7", 5)], 2: [], 3: [(0, 21, "7", 9)], 4: []}
    assert longest_matches(result_df).collect() == [("7", 3, 0, 9, 21)]
    assert_same_rows(
        decontaminate(docs_df, benchmark_df).collect(),
        docs_df.filter("doc_id IN (2, 4)").collect(),
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = create_documents_df(spark, [(1, "a few words")])
    benchmark_df = create_benchmark_df(spark, [(1, "few")])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, 3, 0, 0, False, [], [])
    ]


def test_benchmark_contamination_matches_reference_on_generated_data(spark):
    docs = dict(corpus.read_generated_rows("documents", "doc_id", "text"))
    overlaps = reference_ngram_overlap(
        docs, corpus.read_generated_rows("benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in overlaps.items()
    ]
    result_df = benchmark_contamination(spark, corpus.get_generated_dir()).drop(
        "longest_match"
    )
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df.collect(), expected)
