"""Check physical plans for scalable scan, shuffle, broadcast and skew handling."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.errors import MartwrightError
from martwright.operators import lookups, sellers, validation
from martwright.operators.categories import category_profitability
from martwright.operators.increments import PreparedDetails
from martwright.operators.order_lines import parse_order_lines
from martwright.operators.orders import build_order_fact
from martwright.queries import churn, customers, forecasts, profitability, revenue
from martwright.session import SHUFFLE_PARTITIONS_KEY, configure_shuffle_partitions
from martwright.sources.exports import Exports
from martwright.sources.scratch import ensure_checkpoint_dir, new_scratch_path
from tests.support import assert_same_rows, settings

SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        revenue.fact_orders,
        revenue.annual_growth,
        revenue.overview_kpis,
        revenue.revenue_reconciliation,
        profitability.margin_summary,
        profitability.seller_gmv_allocation,
        profitability.seller_monthly_trend,
        customers.segment_category_margin,
        customers.cohort_lifetime_value,
        forecasts.forecast_by_seller,
        forecasts.forecast_rolling_backtest,
        churn.churn_rate_history,
        churn.churn_feature_auc,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_broadcast(
    spark, shop_dir, plan_of, query
):
    assert not re.findall(
        "Python|Pandas|Cartesian|Broadcast", plan_of(query(spark, shop_dir))
    )


def test_unused_tables_are_pruned_and_filters_are_pushed_down(spark, shop_dir, plan_of):
    plan = plan_of(customers.cohort_retention(spark, shop_dir))
    assert plan.count("FileScan") == 2
    assert re.search(r"PushedFilters: \[[^\]]*order_status", plan)
    assert plan_of(forecasts.forecast_by_state(spark, shop_dir)).count("FileScan") == 3


def test_aggregate_joins_share_one_orders_shuffle(spark, shop_dir, plan_of):
    plan = plan_of(revenue.fact_orders(spark, shop_dir))
    assert plan.count("Exchange") == plan.count("FileScan") + 1


@pytest.mark.parametrize("query", [customers.rfm_segments, churn.churn_split])
def test_buyer_scoring_adds_no_window_or_shuffle(spark, shop_dir, plan_of, query):
    assert not re.findall("Window|Exchange", plan_of(query(spark, shop_dir)))


def test_forecast_windows_share_one_shuffle(spark, shop_dir, plan_of):
    plan = plan_of(forecasts.forecast_by_seller(spark, shop_dir))
    assert (
        "Exchange" not in plan[: plan.rindex("Window")]
        and "SinglePartition" not in plan
    )


@pytest.fixture
def scans_of(spark, plan_of, monkeypatch):
    """Count scans per raw table across result plans and the DataFrames `module` materialises."""

    def count_scans(module, build_results):
        intermediate_dfs = []
        materialise = module.materialise

        def spy_materialise(df):
            intermediate_dfs.append(df)
            return materialise(df)

        monkeypatch.setattr(module, "materialise", spy_materialise)
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plans = "".join(
                plan_of(df.select("*")) for df in [*build_results(), *intermediate_dfs]
            )
        return Counter(re.findall(r"FileScan.*/(\w+)\.parquet", plans))

    return count_scans


def test_validation_scans_each_table_at_most_three_times(spark, shop_dir, scans_of):
    def validate():
        tables = Exports(spark, shop_dir).warehouse_inputs()
        checks = validation.build_table_checks(tables)
        failing_rows = validation.failing_rows(tables, checks)
        return [validation.validation_report(tables, checks, failing_rows)]

    scans = scans_of(validation, validate)
    assert len(scans) == 7 and max(scans.values()) == 3


def test_gmv_allocation_scans_order_items_once(spark, shop_dir, scans_of):
    scans = scans_of(
        sellers, lambda: [profitability.seller_gmv_allocation(spark, shop_dir)]
    )
    assert scans["order_items"] == 1


def test_seller_rows_are_not_shuffled_by_month_alone(spark, shop_dir, plan_of):
    plan = plan_of(profitability.seller_monthly_trend(spark, shop_dir))
    (shuffle_input,) = re.findall(
        r"Exchange hashpartitioning\(order_month.*\n(.*)", plan
    )
    assert re.search(r"Aggregate\(keys?=\[_range", shuffle_input)


def test_skew_join_splits_hot_customer_and_product_keys(spark, market_dir, plan_of):
    def with_hot_key(df, join_key):
        skewed_key = when(F.hash("order_id") % 2 == 0, "hot").otherwise(col(join_key))
        return df.withColumn(join_key, skewed_key).repartition(4).checkpoint()

    exports = Exports(spark, market_dir)
    orders_df = with_hot_key(exports.read("market_orders"), "customer_id")
    items_df = with_hot_key(exports.read("order_items"), "product_id")
    with settings(spark, SKEW_JOIN_SETTINGS):
        for result_df in (
            build_order_fact(orders_df, exports.order_details()),
            category_profitability(items_df, exports.read("products")),
        ):
            result_df.collect()
            assert "skew=true" in plan_of(result_df)


def test_batch_keys_are_broadcast_only_below_threshold(
    spark, shop_dir, plan_of, monkeypatch
):
    exports = Exports(spark, shop_dir)
    orders_df = exports.read("market_orders")
    details = PreparedDetails.prepare(
        exports.order_details(), new_scratch_path(spark, "details")
    )
    broadcast_df = details.fact_rows(orders_df)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    shuffle_df = details.fact_rows(orders_df)
    assert "Broadcast" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        shuffle_df
    )
    assert_same_rows(shuffle_df.collect(), broadcast_df.collect())


def test_file_layouts_are_broadcast_only_below_threshold(
    spark, market_dir, plan_of, monkeypatch
):
    lines_df = Exports(spark, market_dir).read("order_csv_lines")
    broadcast_df = parse_order_lines(lines_df)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
    shuffle_df = parse_order_lines(lines_df)
    assert "hashpartitioning" not in plan_of(
        broadcast_df
    ) and "Broadcast" not in plan_of(shuffle_df)
    assert_same_rows(shuffle_df.collect(), broadcast_df.collect())


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "7"}):
        configure_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "7"
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        configure_shuffle_partitions(spark, 2**40)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "16384"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MartwrightError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
