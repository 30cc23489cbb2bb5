"""Test that the banded LSH join finds the same pairs and clusters as a brute-force comparison."""

import re
from itertools import combinations

import pytest

from martwright.llm.jaccard_join import (
    choose_banding,
    drop_near_duplicates,
    jaccard_join,
)
from martwright.llm.queries import similar_documents
from tests.llm import corpus
from tests.llm.corpus import (
    index_texts_by_id,
    create_documents_df,
    replace_random_words,
    jaccard,
    summarise_links,
    make_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, collect_by_key


def ngrams(text):
    words = re.findall(r"[^ \t-\r]+", corpus.ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compare_all_pairs(docs):
    shingles = {doc_id: ngrams(text) for doc_id, text in docs.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if jaccard(shingles[a], shingles[b]) >= 0.8
    ]
    return summarise_links(shingles, edges)


def collect_link_summary(result_df):
    rows_by_id = collect_by_key(result_df, "doc_id")
    return {
        doc_id: (row.n_links, row.class_id, row.kept)
        for doc_id, row in rows_by_id.items()
    }


@pytest.mark.parametrize("block_items", [1024, 16])
def test_large_cluster_chains_duplicates_and_edge_cases_match_brute_force(
    spark, block_items
):
    base_text = prose("popular", 120)
    shared_prefix = prose("passage", 60)
    chain = [prose("chain", 100)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step))
    texts = [replace_random_words(base_text, seed, seed % 4) for seed in range(200)]
    texts += [
        *chain[::2],
        *chain[1::2],
        *(f"{shared_prefix} {prose(seed, 12)}" for seed in range(30)),
    ]
    threshold_text = prose("edge", 9)
    texts += [
        threshold_text,
        threshold_text.rsplit(" ", 1)[0],
        "Two words",
        "two\nwords",
    ]
    rows = [
        *enumerate([*texts, "", replace_random_words(prose("long", 40_000), 0, 200)]),
        *make_edge_case_rows(),
    ]
    result_df = jaccard_join(create_documents_df(spark, rows), block_items=block_items)
    assert collect_link_summary(result_df) == compare_all_pairs(index_texts_by_id(rows))


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = prose("text", 100)
    docs_df = create_documents_df(
        spark,
        [
            (5, text),
            (2, replace_random_words(text, 0)),
            (3, None),
            (4, None),
            (9, text),
        ],
    )
    expected = docs_df.filter("doc_id < 5").collect()
    assert_same_rows(drop_near_duplicates(docs_df).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("threshold", "recall"), [(0.8, 0.999), (0.5, 0.9), (1, 0.99)])
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    num_bands, rows_per_band = choose_banding(threshold, recall)
    band_miss_probability = 1 - threshold**rows_per_band
    assert (
        1 - band_miss_probability ** (num_bands - 1)
        < recall
        <= 1 - band_miss_probability**num_bands
    )


def test_similar_documents_matches_brute_force_on_generated_data(spark):
    expected = compare_all_pairs(
        dict(corpus.read_generated_rows("documents", "doc_id", "text"))
    )
    assert any(n_links for n_links, _, _ in expected.values())
    assert (
        collect_link_summary(similar_documents(spark, corpus.get_generated_dir()))
        == expected
    )
