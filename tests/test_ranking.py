"""Test distributed row positions, ranks and quintiles against local reference implementations."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from martwright.operators import quintiles
from martwright.operators.frames import create_small_dataframe
from martwright.operators.quintiles import find_quintiles
from martwright.operators.ranking import (
    count_rows_per_partition,
    with_position,
    with_rank_in_group,
)
from martwright.sources.scratch import materialise
from tests.support import collect_by_key, settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE coalescing so that small inputs still exercise range partition boundaries."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with settings(spark, overrides):
        yield


def make_rows_with_ties(count):
    """Generate rows in random order with a long common key prefix and mostly tied values."""
    rng = random.Random(count)
    rows = [
        (f"buyer-00000000-{n}", rng.choice([1] * 7 + [2, 3, n])) for n in range(count)
    ]
    return rng.sample(rows, count)


def scores(spark, rows, tolerance=0.0):
    df = materialise(
        create_small_dataframe(spark, rows, "key string, x bigint").repartition(5)
    )
    bins = find_quintiles(df, ["x"], "key", tolerance)["x"]
    by_position = bins.by_position(col("x"), col("key")).alias("by_position")
    return collect_by_key(
        df.select("key", by_position, bins.by_value(col("x")).alias("tied")), "key"
    )


def expected_quintile(position, count):
    return max(1, -(-5 * (position - 1) // max(count - 1, 1)))


def test_positions_follow_sort_order_without_partition_skew(spark):
    rows = make_rows_with_ties(3000)
    df = create_small_dataframe(spark, rows, "key string, x bigint")
    numbered_df, count = with_position(df, [desc("x"), "key"])
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert count == len(rows)
    assert {row.position: row.key for row in numbered_df.collect()} == {
        position: key for position, (key, _) in enumerate(expected, start=1)
    }
    assert max(count_rows_per_partition(numbered_df)) < len(rows) / 5


def test_ties_share_group_rank_across_partitions(spark):
    indexed_rows = enumerate(make_rows_with_ties(900))
    rows = [(key, "hot" if n % 3 else f"g{n % 7}", x) for n, (key, x) in indexed_rows]
    df = create_small_dataframe(spark, rows, "key string, team string, x bigint")
    ranked = collect_by_key(with_rank_in_group(df, "team", "x", "key"), "key")
    for key, team, x in rows:
        assert ranked[key]["rank"] == 1 + sum(
            other[1] == team and other[2] > x for other in rows
        )


@pytest.mark.parametrize("count", [2, 7, 11, 1234])
def test_quintiles_match_pandas(spark, count):
    rows = make_rows_with_ties(count)
    values = pd.Series(dict(rows)).sort_index()
    expected = pd.qcut(values.rank(method="first"), 5, labels=False) + 1
    min_ranks = values.rank(method="min").astype(int)
    for key, row in scores(spark, rows).items():
        assert row.by_position == expected[key]
        assert row.tied == expected_quintile(min_ranks[key], count)


@pytest.mark.parametrize("presorted", [False, True])
def test_exact_quintiles_avoid_full_sort_on_large_input(spark, monkeypatch, presorted):
    key_expr = "if(id % 4 = 0, NULL, concat('buyer-', id % 50021)) AS key"
    df = spark.range(0, 120_011, 1, 7).selectExpr(
        key_expr, "if(id % 4 = 0, id % 997, 1) AS x", "id * 7919 % 10007 AS y"
    )
    df = materialise(df.orderBy("x", "key") if presorted else df)
    sort_sizes = []

    def spy_with_position(input_df, order_by):
        numbered_df, count = with_position(input_df, order_by)
        sort_sizes.append(count)
        return numbered_df, count

    monkeypatch.setattr(quintiles, "with_position", spy_with_position)
    bins = find_quintiles(df, ["x", "y"], "key")
    rows = df.collect()
    for column in ("x", "y"):
        sorted_pairs = sorted((row[column], row.key or "") for row in rows)
        edges = [
            sorted_pairs[quintile * (len(rows) - 1) // 5] for quintile in range(1, 5)
        ]
        assert bins[column].boundaries == [(value, key or None) for value, key in edges]
    assert sum(sort_sizes) < 2 * len(rows) / 10


def test_single_row_is_in_first_quintile(spark):
    assert tuple(scores(spark, [("only", 9)])["only"]) == ("only", 1, 1)


def test_keys_compare_by_code_point(spark):
    keys = ["Z", "a", "é", "～", "🙂"]
    scored = scores(spark, [(key, 1) for key in reversed(keys)])
    assert [scored[key].by_position for key in keys] == [1, 2, 3, 4, 5]


def test_approximate_quintiles_are_within_tolerance(spark):
    count, tolerance = 20_000, 0.005
    rows = make_rows_with_ties(count)
    scored = scores(spark, rows, tolerance)
    max_error = int(tolerance * count) + 1
    ordered_scores = [
        scored[key].by_position for _, key in sorted((x, key) for key, x in rows)
    ]
    assert ordered_scores == sorted(ordered_scores)
    for position, score in enumerate(ordered_scores, start=1):
        assert (
            expected_quintile(position - max_error, count)
            <= score
            <= expected_quintile(position + max_error, count)
        )
