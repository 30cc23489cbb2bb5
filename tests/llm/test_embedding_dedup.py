"""Test that hyperplane LSH matches brute-force cosine similarity with no false positives."""

import math

import numpy as np
import pytest

from martwright.llm.embedding_dedup import choose_lsh_params, link_embeddings
from martwright.operators.frames import create_small_dataframe
from tests.llm.corpus import summarise_links, with_conflicting_columns
from tests.support import collect_by_key


def run_embedding_dedup(spark, rows, **options):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    result_df = link_embeddings(with_conflicting_columns(df), **options)
    return {
        vec_id: tuple(row[1:])
        for vec_id, row in collect_by_key(result_df, "vec_id").items()
    }


def compare_all_pairs(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    return summarise_links(range(len(matrix)), edges)


def test_large_cluster_arc_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + 0.1 * rng.normal(size=(150, 32))
    angles = rng.permutation(12) * 0.2
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    matrix = np.vstack(
        [rng.normal(size=(200, 32)), cluster, arc, 3 * arc[:2], [cluster[0]] * 50]
    )
    rows = list(enumerate(matrix.tolist()))
    assert run_embedding_dedup(spark, rows, block_items=32) == compare_all_pairs(matrix)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(1000, 64, 2)))[0]
    rows = []
    for vec_id, basis in enumerate(bases):
        cosine = 0.95 + (1e-9 if vec_id < 700 else -1e-9)
        rotated = basis @ [cosine, math.sqrt(1 - cosine**2)]
        rows += [(vec_id, basis[:, 0].tolist()), (vec_id + 1000, rotated.tolist())]
    result = run_embedding_dedup(spark, rows)
    assert sum(result[vec_id][0] for vec_id in range(700)) >= 0.99 * 700
    assert sum(result[vec_id][0] for vec_id in range(700, 1000)) == 0


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [*enumerate(invalid_vectors), (20, [1.0, 2.0, 0.0]), (None, [1.0, 2.0])]
    rows += [
        (30, [1.0, 2.0]),
        (30, [1.0, 2.0]),
        (31, [1e300, 2e300]),
        (32, [1e-300, 2e-300]),
    ]
    expected = summarise_links(
        [*range(12), 20, 30, 31, 32], [(30, 31), (30, 32), (31, 32)]
    )
    assert run_embedding_dedup(spark, rows) == expected


def test_empty_input_returns_no_rows(spark):
    assert run_embedding_dedup(spark, []) == {}


@pytest.mark.parametrize("rows", [0, 10**4, 10**10])
def test_lsh_params_meet_target_recall_at_any_row_count(rows):
    num_tables, num_bits = choose_lsh_params(rows, 0.95, 0.999)
    miss_probability = (1 - (1 - math.acos(0.95) / math.pi) ** num_bits) ** num_tables
    assert 0.0005 < miss_probability <= 0.001 and 2**num_bits > 1000 * rows
