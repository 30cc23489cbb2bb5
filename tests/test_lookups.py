"""Test that keyed-table lookups return all matching rows without broadcasting the lookup keys."""

import re

import pytest
from pyspark.sql.functions import col, md5

from martwright.sources.keyed_tables import KeyedTable
from tests.support import settings


def create_hashed_ids_df(spark, *range_args):
    return spark.range(*range_args).select(
        md5(col("id").cast("string")).alias("name"), "id"
    )


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("keyed"))
    keyed_table = KeyedTable(spark, folder, "name", {"name": "string", "id": "bigint"})
    keyed_table.replace(
        create_hashed_ids_df(spark, 20_000).union(spark.sql("SELECT string(NULL), -1")),
        4,
    )
    return keyed_table


def test_lookup_returns_exact_matches_without_broadcasting_keys(spark, table, capsys):
    keys_df = create_hashed_ids_df(spark, 0, 30_000, 10).union(
        spark.sql("SELECT string(NULL), -1")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = table.look_up(keys_df.union(keys_df))
        matched_df.explain()
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(0, 20_000, 10)
        )
    broadcast_types = re.findall(
        r"BroadcastExchange.*?input\[\d+, (\w+)", capsys.readouterr().out
    )
    assert broadcast_types == ["bigint"]


def test_candidates_have_low_false_positive_rate(spark, table):
    candidate_ids = {
        row.id for row in table.candidates(create_hashed_ids_df(spark, 2000)).collect()
    }
    assert (
        candidate_ids >= set(range(2000)) and len(candidate_ids) < 2000 + 0.02 * 18_000
    )
