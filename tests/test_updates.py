"""Test that incremental merges match a full rebuild regardless of batching, replays or failures."""

from pathlib import Path

import pytest

from martwright.errors import MissingDataError
from martwright.operators import lookups
from martwright.operators.frames import cast_decimals_to_double
from martwright.operators.revenue import build_monthly_revenue
from martwright.plans.updates import (
    batch_by_received_date,
    merge_updates,
    get_or_prepare_details,
    restate_monthly_revenue,
)
from martwright.queries.inputs import load_order_fact
from martwright.queries.warehouse_sql import (
    UPDATED_FACT_ORDERS,
    UPDATED_MONTHLY_REVENUE,
)
from martwright.sources import filesystem, keyed_tables
from martwright.sources import warehouse as storage
from martwright.sources.exports import Exports
from martwright.sources.folders import ResultFolder
from martwright.sources.warehouse import FACT_TABLE, MONTHLY_REVENUE_TABLE, Warehouse
from tests import shop
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    get_file_stats,
    settings,
    stopping_after,
)


@pytest.fixture
def warehouse(spark, shop_dir, tmp_path):
    shop_warehouse = Warehouse(spark, str(tmp_path / "tables"))
    shop_warehouse.write(
        MONTHLY_REVENUE_TABLE,
        build_monthly_revenue(
            shop_warehouse.store(FACT_TABLE, load_order_fact(spark, shop_dir))
        ),
    )
    return shop_warehouse


@pytest.fixture
def updates(spark, shop_dir):
    return Exports(spark, shop_dir).read("order_updates")


@pytest.fixture
def details(spark, shop_dir, warehouse):
    return get_or_prepare_details(warehouse, Exports(spark, shop_dir))


@pytest.fixture
def restate(spark, warehouse, updates, details, tmp_path):
    results = ResultFolder(spark, str(tmp_path / "out"))
    return lambda: restate_monthly_revenue(warehouse, results, updates, details)


def assert_equals_rebuild(warehouse, shop_dir):
    assert_matches_sql(
        cast_decimals_to_double(warehouse.read(FACT_TABLE)),
        shop_dir,
        UPDATED_FACT_ORDERS,
    )
    assert_matches_sql(
        cast_decimals_to_double(warehouse.read(MONTHLY_REVENUE_TABLE)),
        shop_dir,
        UPDATED_MONTHLY_REVENUE,
    )


def test_merge_handles_out_of_order_and_replayed_batches(
    warehouse, updates, details, shop_dir
):
    early_df, late_df = batch_by_received_date(updates, 2)
    assert (
        early_df.count()
        and late_df.count()
        and early_df.count() + late_df.count() == updates.count()
    )
    for batch_df in (late_df, early_df, late_df):
        merge_updates(warehouse, batch_df, details)
    assert_matches_sql(
        cast_decimals_to_double(warehouse.read(FACT_TABLE)),
        shop_dir,
        UPDATED_FACT_ORDERS,
    )


def test_merge_rewrites_only_affected_partitions(warehouse, updates, details):
    unaffected_partition = Path(warehouse.path(FACT_TABLE), "order_month=2018-01")
    stats_before = get_file_stats(unaffected_partition)
    moved_order_df = updates.filter("order_id = 'o4'")
    assert merge_updates(warehouse, moved_order_df, details) == ["2018-03", "2018-07"]
    assert stats_before and get_file_stats(unaffected_partition) == stats_before
    assert (
        collect_by_key(warehouse.read(FACT_TABLE), "order_id")["o4"].order_month
        == "2018-07"
    )
    assert not list(Path(warehouse.folder).glob("staging-*"))


def test_restatement_is_idempotent_and_matches_rebuild(warehouse, restate, shop_dir):
    report = collect_by_key(restate(), "order_month")
    assert (report["2018-03"].gmv_change, report["2018-07"].gmv_change) == (-180, 180)
    assert_equals_rebuild(warehouse, shop_dir)
    assert {row.gmv_change for row in restate().collect()} == {0}
    assert_equals_rebuild(warehouse, shop_dir)


def test_single_order_batch_prunes_buckets_and_writes_partitions_once(
    spark, market_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "ROWS_PER_BUCKET", 400)
    exports = Exports(spark, market_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(FACT_TABLE, load_order_fact(spark, market_dir))
    backlog_df = exports.read("order_updates")
    merge_updates(warehouse, backlog_df, get_or_prepare_details(warehouse, exports))

    read_paths, write_inputs = set(), []
    original_read = keyed_tables.KeyedTable._read
    original_write = storage._write_by_month

    def spy_read(table, names):
        read_paths.update(Path(table.folder, name) for name in names)
        return original_read(table, names)

    def spy_write(df, path):
        write_inputs.append(df.inputFiles())
        original_write(df, path)

    monkeypatch.setattr(keyed_tables.KeyedTable, "_read", spy_read)
    monkeypatch.setattr(storage, "_write_by_month", spy_write)
    batch_df = backlog_df.filter(backlog_df.order_id == backlog_df.first().order_id)
    assert (
        1
        <= len(
            merge_updates(
                warehouse, batch_df, get_or_prepare_details(warehouse, exports)
            )
        )
        <= 2
    )
    assert len(read_paths) == 4 and len(list(tmp_path.rglob("key_bucket=*"))) >= 40
    assert len(write_inputs) == 1 and all(
        str(tmp_path) in file for file in write_inputs[0]
    )


def find_shuffled_scans(plan, is_shuffled=False):
    """Return the directory names of the Parquet scans that feed a shuffle in a physical plan."""
    if plan.nodeName().startswith("Scan parquet"):
        return (
            [plan.relation().location().rootPaths().head().getName()]
            if is_shuffled
            else []
        )
    children = plan.children()
    below_exchange = is_shuffled or plan.nodeName() == "Exchange"
    child_plans = map(children.apply, range(children.size()))
    return [
        name
        for child in child_plans
        for name in find_shuffled_scans(child, below_exchange)
    ]


@pytest.mark.parametrize("huge_batch", [False, True])
def test_unchanged_orders_are_shuffled_only_when_batch_exceeds_broadcast_limit(
    spark, warehouse, updates, details, shop_dir, monkeypatch, huge_batch
):
    shuffled_scans = []
    original_write = storage._write_by_month

    def spy_write(df, path):
        shuffled_scans.extend(
            find_shuffled_scans(df._jdf.queryExecution().executedPlan().initialPlan())
        )
        with monkeypatch.context() as patch:
            patch.setattr(
                type(df), "hint", lambda *_: pytest.fail("all rows are dealt anew")
            )
            original_write(df, path)

    monkeypatch.setattr(storage, "_write_by_month", spy_write)
    if huge_batch:
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge_updates(warehouse, updates, details)
    assert shuffled_scans and (FACT_TABLE in shuffled_scans) == huge_batch
    assert_matches_sql(
        cast_decimals_to_double(warehouse.read(FACT_TABLE)),
        shop_dir,
        UPDATED_FACT_ORDERS,
    )


def test_details_are_rebuilt_only_when_exports_change(spark, warehouse, tmp_path):
    exports = Exports(spark, shop.write(tmp_path / "raw", shop.TABLES))
    customers_dir = get_or_prepare_details(warehouse, exports).customers.folder
    stats_before = get_file_stats(customers_dir)
    assert (
        get_or_prepare_details(warehouse, exports)
        and get_file_stats(customers_dir) == stats_before
    )
    shop.write(exports.folder, {"customers": shop.TABLES["customers"][:2]})
    assert get_or_prepare_details(warehouse, exports).customers.read().count() == 2


@pytest.mark.parametrize("moves", [1, 2])
def test_recovers_from_failure_during_partition_swap(
    warehouse, restate, shop_dir, moves
):
    with stopping_after(filesystem, "move", moves):
        restate()
    with pytest.raises(MissingDataError, match=FACT_TABLE):
        warehouse.read(FACT_TABLE)
    restate()
    assert_equals_rebuild(warehouse, shop_dir)


@pytest.mark.parametrize("mart_half_written", [False, True])
def test_recovers_from_failure_after_fact_merge(
    warehouse, updates, details, restate, shop_dir, mart_half_written
):
    merge_updates(warehouse, updates, details)
    if mart_half_written:
        Path(warehouse.path(MONTHLY_REVENUE_TABLE), "_SUCCESS").unlink()
    restate()
    assert_equals_rebuild(warehouse, shop_dir)
