"""Encoded tries round-trip their input, and scores match a dictionary-based reference model."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from martwright.llm import arrays, elias_fano, language_model
from martwright.llm.language_model import DISCOUNT, score_documents
from martwright.llm.ngram_trie import (
    FIRST_WORD,
    PROBABILITY_OF_CODE,
    NgramTrie,
    build_trie,
    memory_map,
)
from martwright.llm.queries import language_model_scores
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import collect_by_key

END_TOKEN = None


def quantise(probability):
    """Round to the nearest of 255 levels from 1 to 1e-16, evenly spaced in sqrt(-log10(p))."""
    if probability == 0:
        return 0
    level = round(254 * math.sqrt(-math.log10(probability) / 16))
    return 10 ** (-16 * (level / 254) ** 2)


class ReferenceModel:
    """An n-gram model using interpolated absolute discounting over exact counts."""

    def __init__(self, texts, order=3):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.ngrams(text):
                for length in range(order):
                    self.followers[tuple(context[len(context) - length :])][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }

    def ngrams(self, text):
        words = re.findall(r"[^ \t-\r]+", corpus.ascii_lower(text))
        padded = [END_TOKEN] * (self.order - 1) + words + [END_TOKEN]
        return [padded[start : start + self.order] for start in range(len(words) + 1)]

    def check(self, row, text):
        unigrams = self.followers[()]
        train_tokens = self.totals[()]
        base_score = score = n_known = 0
        for *context, word in self.ngrams(text):
            probability = (unigrams[word] + 0.1) / (
                train_tokens + 0.1 * (len(unigrams) + 1)
            )
            base_score = base_score + math.log10(probability)
            n_known = n_known + (word in unigrams)
            for length in range(1, self.order):
                if counts := self.followers.get(key := tuple(context[-length:])):
                    discounted = quantise(
                        max(counts[word] - DISCOUNT, 0) / self.totals[key]
                    )
                    backoff = quantise(DISCOUNT * len(counts) / self.totals[key])
                    probability = discounted + backoff * probability
            score += math.log10(probability)
        assert (row.n_tokens, row.n_known) == (len(self.ngrams(text)), n_known)
        assert (row.train_tokens, row.base_score) == (
            train_tokens,
            pytest.approx(base_score),
        )
        assert row.score == pytest.approx(score)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**40), min_size=1, max_size=300))
def test_elias_fano_access_and_successor_search(numbers):
    values = np.sort(numbers)
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, [0, 2**50]])
    index, is_match = encoded.successor(targets)
    assert index.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("asked", [0, 1, 20, 5000, 100_000])
def test_sparse_and_dense_lookups_match_numpy(asked):
    rng = np.random.default_rng(asked)
    values = np.cumsum(rng.integers(0, 2 ** rng.integers(1, 9, 50_000)))
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    positions = rng.integers(10_000, len(values), asked)
    assert np.array_equal(encoded[positions], values[positions])
    targets = values[positions] + rng.integers(-1, 2, asked)
    index, is_match = encoded.successor(targets)
    assert np.array_equal(index, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_stable_argsort_and_distinct_match_numpy_for_any_key_width(numbers):
    keys = np.array(numbers, np.int64)
    assert np.array_equal(arrays.stable_argsort(keys), np.argsort(keys, kind="stable"))
    assert all(
        map(np.array_equal, arrays.distinct(keys), np.unique(keys, return_inverse=True))
    )


@pytest.mark.parametrize("from_file", [True, False])
def test_memory_mapped_trie_is_compact_and_probabilities_sum_to_one(
    tmp_path, from_file
):
    samples = np.random.default_rng(0).integers(FIRST_WORD, 30, (3, 20_000))
    ngrams, counts = np.unique(samples, axis=1, return_counts=True)
    encoded = build_trie(ngrams, counts, DISCOUNT)
    assert encoded.nbytes < 2 * len(counts)

    trie = NgramTrie(memory_map(encoded, str(tmp_path) if from_file else None))
    codes = trie.look_up(np.indices((31, 31, 31)).reshape(3, -1))
    discounted, backoff = (
        PROBABILITY_OF_CODE[code].reshape(31, 31, 31) for code in codes
    )
    assert np.array_equal(np.nonzero(discounted), ngrams)
    assert discounted.sum(axis=2) + backoff[:, :, 0] == pytest.approx(1, abs=0.04)
    assert not list(tmp_path.iterdir())


def test_merges_counts_incrementally_with_large_ids(monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_ENTRIES", 10)
    batches = np.random.default_rng(0).integers(0, 4, (20, 3, 8)) << 40
    ngrams, counts = language_model._merge_counts(
        (batch, np.ones(8, int)) for batch in batches
    )
    expected = np.unique(np.hstack(batches), axis=1, return_counts=True)
    assert np.array_equal(ngrams, expected[0]) and np.array_equal(counts, expected[1])


@pytest.mark.parametrize(("order", "shard_entries"), [(2, 2**20), (4, 5000)])
def test_scores_match_reference_on_repetitive_and_edge_case_texts(
    spark, order, shard_entries
):
    rng = random.Random(0)
    phrases = ["the cat sat", "On the mat", "a dog\tran off", "the the"]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(100)]
    shuffled = " ".join(rng.sample(texts[5].split(), len(texts[5].split())))
    rows = [*enumerate([*texts, shuffled]), *make_edge_case_rows()]
    is_train = when(col("doc_id") % 5 > 0, True)
    result = score_documents(
        create_documents_df(spark, rows), is_train, order, shard_entries=shard_entries
    )

    rows_with_id = [(doc_id, text) for doc_id, text in rows if doc_id is not None]
    model = ReferenceModel([text for doc_id, text in rows_with_id if doc_id % 5], order)
    scores = sorted(result.collect())
    for row, (doc_id, text) in zip(scores, rows_with_id, strict=True):
        assert (row.doc_id, row.trained_on) == (doc_id, doc_id % 5 > 0)
        model.check(row, text)
    assert scores[5].score > scores[100].score / 2


def test_skewed_context_is_distributed_across_shards():
    size, num_shards = 30_000, 60
    tokens = np.column_stack(
        [np.full(size, 1), np.full(size, 2), np.arange(size) + 3]
    ).ravel()
    tokens = np.append(tokens, 0)
    ones = np.ones(1, int)
    lengths = np.array([len(tokens)])
    ids = FIRST_WORD + np.arange(size + 3)
    token_slice = language_model._TokenSlice(
        ones, ones, lengths, tokens, ids, np.bincount(tokens)
    )
    # The hot context's n-grams span a third of the shards; as many other n-grams span all shards.
    max_shard_size = size / (num_shards / 3) + size / num_shards
    _, shard_ids, _ = next(
        language_model._ShardLayout(2, num_shards, len(tokens)).ngrams(token_slice)
    )
    assert np.bincount(shard_ids).max() == pytest.approx(max_shard_size, rel=0.1)
    *_, (_, shard_ids, _) = language_model._ShardLayout(
        3, num_shards, len(tokens)
    ).ngrams(token_slice)
    assert np.bincount(shard_ids).max() == pytest.approx(
        max_shard_size + size / num_shards, rel=0.1
    )


def test_scores_do_not_depend_on_sharding_of_frequent_contexts(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"of the w{rng.randrange(60)}" for _ in range(3)) for _ in range(40)
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    scores = score_documents(docs, col("doc_id") < 8, shard_entries=12).collect()
    model = ReferenceModel(texts[:8])
    for row, text in zip(sorted(scores), texts, strict=True):
        model.check(row, text)


def test_empty_training_set_and_empty_input(spark):
    docs = create_documents_df(spark, [(1, "a b")])
    assert score_documents(docs, lit(False)).collect() == [(1, False, 3, 0, 0, 0, 0)]
    assert score_documents(docs.limit(0), lit(True)).collect() == []


def test_query_matches_reference_on_generated_documents(spark):
    texts = dict(corpus.read_generated_rows("documents", "doc_id", "text"))
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = ReferenceModel(
        text for doc_id, text in texts.items() if doc_id not in held_out
    )
    result = collect_by_key(
        language_model_scores(spark, corpus.get_generated_dir()), "doc_id"
    )
    assert {doc_id for doc_id, row in result.items() if row.held_out} == held_out
    for doc_id, text in texts.items():
        model.check(result[doc_id], text)
