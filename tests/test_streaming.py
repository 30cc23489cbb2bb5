"""Test that streaming results match batch results across out-of-order files and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from martwright.operators.churn.features import FEATURES, build_inactivity_features
from martwright.operators.churn.model import BoostingSettings, ChurnModel
from martwright.operators.frames import cast_decimals_to_double, create_small_dataframe
from martwright.queries import (
    churn_sql,
    customers_sql,
    profitability_sql,
    revenue_sql,
    streams_sql,
)
from martwright.queries.inputs import load_order_fact
from martwright.sources.exports import Exports
from martwright.sources.folders import ResultFolder
from martwright.streaming import feeds, skew
from martwright.streaming.buyers import keep_churn_scores, keep_customer_value
from martwright.streaming.cohorts import keep_cohort_retention
from martwright.streaming.feeds import Feed, HotKeyWatch
from martwright.streaming.orders import keep_order_fact, keep_order_status
from martwright.streaming.tables import StreamTable
from martwright.streaming.totals import keep_category_margin, keep_monthly_gmv
from tests import shop
from tests.support import assert_matches_sql, assert_same_rows, settings

STREAMS = [
    (keep_order_status, "order_updates", [], streams_sql.ORDER_STATUS),
    (
        keep_monthly_gmv,
        "order_payments",
        ["market_orders", "customers"],
        streams_sql.MONTHLY_GMV,
    ),
    (
        keep_category_margin,
        "order_items",
        ["products"],
        profitability_sql.CATEGORY_PROFITABILITY,
    ),
    (
        keep_cohort_retention,
        "market_orders",
        ["customers"],
        customers_sql.COHORT_RETENTION,
    ),
    (
        keep_customer_value,
        "market_orders",
        ["customers", "order_payments"],
        streams_sql.CUSTOMER_VALUE,
    ),
]
parametrize_streams = pytest.mark.parametrize(
    ("keep", "source", "lookups", "sql"),
    STREAMS,
    ids=[case[0].__name__ for case in STREAMS],
)


@pytest.fixture
def exports(spark, shop_dir):
    return Exports(spark, shop_dir)


@pytest.fixture
def rough_ride(spark, tmp_path, monkeypatch):
    """Return a runner that streams three files, with a clean stop and a crash right after a write.

    Rows arrive in reverse order, duplicates span files, and the last file has a backdated mtime.
    The first run has no hot keys; later runs treat every key in the new files as hot.
    """
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    original_write = StreamTable._write

    def write_and_crash(*args):
        original_write(*args)
        raise InterruptedError

    def run_with_restarts(stream_fn, source, *lookups):
        def write_input_file(index):
            path = input_dir / f"{index}.parquet"
            pq.write_table(
                shop.to_arrow_table(source, shop.TABLES[source][index::3][::-1]), path
            )
            return path

        def run_stream():
            return stream_fn(
                Feed(spark, str(input_dir)), *lookups, str(tmp_path / "table")
            )

        write_input_file(2)
        assert run_stream().read().count() > 0
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
        write_input_file(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StreamTable, "_write", write_and_crash)
            run_stream()
        os.utime(write_input_file(0), (10**9, 10**9))
        return cast_decimals_to_double(run_stream().read())

    return run_with_restarts


@parametrize_streams
def test_stream_matches_batch_after_restarts(
    rough_ride, exports, shop_dir, keep, source, lookups, sql
):
    assert_matches_sql(
        rough_ride(keep, source, *map(exports.read, lookups)), shop_dir, sql
    )


@parametrize_streams
def test_stream_runs_without_broadcasts_on_one_shuffle_partition(
    spark, exports, tmp_path, keep, source, lookups, sql
):
    feed = Feed(spark, shop.write(tmp_path / "arrivals", {source: shop.TABLES[source]}))
    conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        table = keep(feed, *map(exports.read, lookups), str(tmp_path / "table"))
    assert_matches_sql(cast_decimals_to_double(table.read()), exports.folder, sql)


def test_order_fact_matches_batch_after_restarts(rough_ride, exports, shop_dir):
    fact_df = rough_ride(keep_order_fact, "market_orders", exports.order_details())
    assert_matches_sql(fact_df, shop_dir, revenue_sql.FACT_ORDERS)


def test_churn_scores_match_batch_after_restarts(
    spark, rough_ride, exports, shop_dir, tmp_path
):
    features_df = build_inactivity_features(load_order_fact(spark, shop_dir))
    model = ChurnModel.train(
        features_df, BoostingSettings(trees=2, depth=2, learning_rate=0.1)
    )
    model_path = model.save(ResultFolder(spark, str(tmp_path)), "model")
    lookups = map(exports.read, ("customers", "order_items", "order_payments"))
    scores_df = rough_ride(keep_churn_scores, "market_orders", *lookups, model_path)

    features_sql = f"SELECT customer_unique_id, {', '.join(FEATURES)} FROM ({churn_sql.CHURN_FEATURES})"
    assert_matches_sql(
        scores_df.drop("churn_probability", "churn_risk"), shop_dir, features_sql
    )
    expected_df = cast_decimals_to_double(model.score(features_df)).select(
        *scores_df.columns
    )
    assert_same_rows(scores_df.collect(), expected_df.collect())


def test_skewed_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 10_000).selectExpr("id AS key", "id * 2 AS doubled")
    hot_keys = skew.HotKeys.among(skewed_df, "key")
    assert len(hot_keys.hashes) == 1

    streaming_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, streaming_conf), skew.prepared_lookup(
        lookup_df, hot_keys, 16
    ) as lookup:
        joined_df = lookup.enrich(skewed_df, "left")
        assert_same_rows(
            joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
        )
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert max(partition_sizes.values()) < 30_000 / 5


def test_deduplicates_hot_and_non_hot_keys(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "arrivals"))
    checkpoint = str(tmp_path / "state")
    output_rows = []
    for run, num_copies in enumerate(
        [2, 2 * skew.MIN_HOT_ROWS, 2, 2 * skew.MIN_HOT_ROWS]
    ):
        key_expr = f"explode(array('always', if(id = 0, 'rare {run}', 'since {run // 2}'))) AS key"
        input_df = spark.range(0, num_copies, numPartitions=2).selectExpr(key_expr)
        input_df.write.parquet(feed.folder, "append")
        hot_keys = skew.HotKeys.among(input_df, "key")
        assert bool(hot_keys.hashes) == (num_copies > 2)
        deduped_df = skew.deduplicate_stream(
            feed.read({"key": "string"}), ["key"], hot_keys
        )
        feed.run_stateful(
            deduped_df,
            lambda df, _: output_rows.extend(df.collect()),
            checkpoint,
            "append",
        )
    rare_keys = [f"rare {run}" for run in range(4)]
    assert sorted(row.key for row in output_rows) == [
        "always",
        *rare_keys,
        "since 0",
        "since 1",
    ]


def write_skewed_batch(spark, folder, batch_name, hot_key):
    """Atomically add a directory of eight files in which half of the rows have the hot key."""
    df = spark.range(0, 4 * skew.MIN_HOT_ROWS, numPartitions=8)
    staging_dir = Path(folder).with_name(batch_name)
    df.selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key").write.parquet(
        str(staging_dir)
    )
    Path(folder).mkdir(exist_ok=True)
    staging_dir.rename(Path(folder, batch_name))


def count_hot_tasks(feed, checkpoint, hot_key, report):
    """Join a feed to a lookup and report how many tasks processed the hot key in each batch."""

    def sink(batch_df, _):
        rows = batch_df.select("key", spark_partition_id().alias("task")).collect()
        report(len({row.task for row in rows if row.key == hot_key}))

    monitor = HotKeyWatch(feed, {"key": "bigint"}, checkpoint, "key")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(feed.spark, conf):
        for (hot_keys,) in monitor:
            with skew.prepared_lookup(
                feed.spark.range(-9, 9).toDF("key"), hot_keys, 8
            ) as lookup:
                joined_df = lookup.enrich(feed.read({"key": "bigint"}))
                feed.run_stateful(joined_df, sink, checkpoint, "append", monitor)


def test_hot_key_is_distributed_after_restart_mid_backlog(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "in"), state_partitions=8)
    task_counts = []
    write_skewed_batch(spark, feed.folder, "backlog", -1)
    for file in Path(feed.folder).rglob("*.parquet"):
        os.utime(file, (10**9, 10**9))
    with pytest.raises(StreamingQueryException):
        count_hot_tasks(
            feed, str(tmp_path / "state"), -1, lambda num_tasks: num_tasks / 0
        )
    count_hot_tasks(feed, str(tmp_path / "state"), -1, task_counts.append)
    assert task_counts[0] > 2


def test_hot_key_detected_mid_stream_is_distributed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "WATCH_SECONDS", 0.5)
    (tmp_path / "in").mkdir()
    feed = Feed(spark, str(tmp_path / "in"), interval="1 second", state_partitions=8)
    task_counts = []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            count_hot_tasks, feed, str(tmp_path / "state"), -2, task_counts.append
        )

        def wait_for(condition):
            deadline = time.monotonic() + 90
            while not (
                (result := condition()) or future.done() or time.monotonic() > deadline
            ):
                time.sleep(0.1)
            return result

        def get_active_run_ids():
            return {query.runId for query in spark.streams.active}

        initial_run_ids = wait_for(get_active_run_ids)
        write_skewed_batch(spark, feed.folder, "first", -2)
        wait_for(lambda: get_active_run_ids() - initial_run_ids)
        write_skewed_batch(spark, feed.folder, "second", -2)
        wait_for(lambda: max(task_counts, default=0) > 2)
        for query in spark.streams.active:
            query.stop()
    assert future.exception() is None and max(task_counts) > 2


def test_state_partitions_ignore_session_shuffle_partitions(spark, shop_dir):
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert Feed(spark, shop_dir).partitions == 2


def test_backfill_runs_in_multiple_batches_and_preserves_session_conf(
    spark, market_dir, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    feed = Feed.replaying(
        Exports(spark, market_dir).read("order_updates"), str(tmp_path / "in")
    )
    table = keep_order_status(feed, str(tmp_path / "table"))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert spark.conf.getAll == original_conf


def test_stream_with_trigger_interval_ingests_new_files(spark, shop_dir, tmp_path):
    updates = shop.TABLES["order_updates"]
    table_dir = str(tmp_path / "table")
    input_dir = shop.write(tmp_path / "arrivals", {"order_updates": updates[:4]})
    staging_dir = shop.write(tmp_path / "later", {"order_updates": updates[4:]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            keep_order_status, Feed(spark, input_dir, interval="1 second"), table_dir
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            os.rename(staging_dir, f"{input_dir}/later")
            while (
                sum(bool(progress.numInputRows) for progress in query.recentProgress)
                < 2
            ):
                query.processAllAvailable()
            query.stop()
    assert_matches_sql(future.result().read(), shop_dir, streams_sql.ORDER_STATUS)


def test_keyed_table_upserts_compacts_and_ignores_uncommitted_writes(spark, tmp_path):
    table = StreamTable(
        spark, str(tmp_path), {"key": "string", "x": "int"}, "key", compact_every=3
    )
    batches = [[("a", 0), ("b", 0)], [("a", None)], [("c", 2)], [("b", 3)], [("c", 4)]]
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.add(
            create_small_dataframe(spark, batches[batch_id], "key string, x int"),
            batch_id,
        )
    assert dict(table.read().collect()) == {"a": None, "b": 3, "c": 4}
    assert dict(table.read(before_batch=2).collect()) == {"a": None, "b": 0}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3

    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": None, "b": 3, "c": 2}


def test_append_only_table_compacts_batches(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path), {"x": "int"}, compact_every=3)
    for batch_id in [*range(9), 8, *range(9, 13)]:
        table.add(create_small_dataframe(spark, [(batch_id,)], "x int"), batch_id)
    assert sorted(row.x for row in table.read().collect()) == list(range(13))
    assert sorted(row.x for row in table.read(before_batch=8).collect()) == list(
        range(8)
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
