"""Tests for batch job overwrites, missing-input errors and recovery from interrupted runs."""

import csv
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.errors import (
    ForeignFilesError,
    MissingDataError,
    SchemaError,
    StageError,
)
from martwright.operators.churn.model import BoostingSettings
from martwright.operators.frames import cast_decimals_to_double
from martwright.plans.dashboard import publish_dashboard
from martwright.plans.forecast import write_forecast
from martwright.plans.intake import FAILING_ROWS, validate_exports
from martwright.plans.profitability import write_profitability_reports
from martwright.plans.refresh import RefreshPipeline
from martwright.plans.reporting import row_counts
from martwright.plans.updates import batch_by_received_date
from martwright.plans.warehouse import build_warehouse
from martwright.queries import churn_sql, customers_sql, profitability_sql, revenue_sql
from martwright.queries.warehouse import dashboard_publish
from martwright.queries.warehouse_sql import CURRENT_ORDERS
from martwright.sources import filesystem
from martwright.sources.exports import Exports
from martwright.sources.folders import ResultFolder, TableFolder
from martwright.sources.warehouse import Warehouse
from tests import shop
from tests.support import (
    assert_matches_sql,
    get_file_stats,
    settings,
    fetch_sql_rows,
    stopping_after,
)

TWO_TREES = BoostingSettings(trees=2, depth=2, learning_rate=0.1)


def create_refresh_job(exports, folder):
    spark = exports.spark
    warehouse = Warehouse(spark, f"{folder}/tables")
    results = ResultFolder(spark, f"{folder}/out")
    return RefreshPipeline(exports, warehouse, results, churn_settings=TWO_TREES)


def read_csv_records(folder):
    records = []
    for part_path in sorted(Path(folder).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.fixture(scope="module")
def raw(spark, shop_dir, tmp_path_factory):
    return Exports(spark, shop_dir).to_csv(str(tmp_path_factory.mktemp("raw")))


@pytest.fixture(scope="module")
def built_folder(raw, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    create_refresh_job(raw, folder).run()
    return folder


@pytest.fixture
def built(raw, built_folder, tmp_path):
    """Return a pipeline backed by a per-test copy of a completed refresh."""
    return create_refresh_job(raw, shutil.copytree(built_folder, tmp_path / "copy"))


def assert_refresh_output(pipeline, shop_dir, orders_source="market_orders"):
    reference_sql = {
        "fact_orders": revenue_sql.FACT_ORDERS,
        "rfm_segments": customers_sql.RFM_SEGMENTS,
        "fct_monthly_revenue": revenue_sql.MONTHLY_REVENUE,
        "dim_customers": "FROM customers",
        "profitability_category": profitability_sql.CATEGORY_RANKING,
        "profitability_sellers": profitability_sql.SELLER_SCORECARD,
        "profitability_states": profitability_sql.STATE_FREIGHT,
        "churn_predictions": churn_sql.CHURN_FEATURES,
    }
    stored = pipeline.warehouse.read_all() | pipeline.results.read_all()
    for name, sql in reference_sql.items():
        df = cast_decimals_to_double(stored[name]).drop(
            "churn_probability", "churn_risk"
        )
        assert_matches_sql(df, shop_dir, sql.replace("market_orders", orders_source))
    actuals = [
        row.actual
        for row in sorted(stored["forecast"].collect())
        if not row.is_forecast
    ]
    assert actuals == [
        float(row.gmv) for row in sorted(stored["fct_monthly_revenue"].collect())
    ]


def test_refresh_outputs_match_reference_sql(built, shop_dir):
    assert_refresh_output(built, shop_dir)


@pytest.mark.parametrize("stop", ["month swap", "mart write"])
def test_resume_after_interruption_preserves_merged_updates(
    spark, built, shop_dir, stop
):
    early, late = batch_by_received_date(
        Exports(spark, shop_dir).read("order_updates"), 2
    )
    model_stats = get_file_stats(built.results.path("churn_model"))
    built.apply_updates(early)
    with stopping_after(
        *((filesystem, "move") if stop == "month swap" else (Warehouse, "_write"))
    ):
        built.apply_updates(late)
    if stop == "mart write":
        Path(built.warehouse.path("fct_monthly_revenue"), "_SUCCESS").unlink()

    rerun_stages = [
        "fact_marts",
        "revenue_forecast_job",
        "churn_rescoring",
        "profitability_job",
    ]
    assert built.resume() == rerun_stages
    assert built.apply_updates(late) == rerun_stages
    assert_refresh_output(built, shop_dir, f"({CURRENT_ORDERS})")
    assert get_file_stats(built.results.path("churn_model")) == model_stats


def test_fact_rebuild_preserves_merged_updates(spark, built, shop_dir):
    built.apply_updates(Exports(spark, shop_dir).read("order_updates"))
    Path(built.warehouse.path("fact_orders"), "_SUCCESS").unlink()
    assert built.resume()[0] == "warehouse_build"
    assert_refresh_output(built, shop_dir, f"({CURRENT_ORDERS})")


def test_changepoint_forecast_warns_on_missing_holiday_calendar(built, caplog):
    write_forecast(built.warehouse, built.results)
    assert "holiday" not in caplog.text
    write_forecast(built.warehouse, built.results, model="changepoint")
    assert "no holiday calendar" in caplog.text


def test_csv_reports_are_sorted(built):
    categories = read_csv_records(built.results.path("profitability_category"))
    names = [row["product_category_name"] for row in categories]
    assert names == ["toys", "auto", " Toys", "giveaways"]
    cohorts = read_csv_records(built.results.path("cohort_retention"))
    assert list(cohorts[0]) == ["Cohort", *[f"M+{period}" for period in range(7)]]
    assert [row["Cohort"] for row in cohorts] == sorted(
        row["Cohort"] for row in cohorts
    )


def test_rerun_overwrites_outputs_and_preserves_raw_files(built):
    raw_stats = get_file_stats(built.exports.folder)
    counts = built.stored_rows()
    output_stats = get_file_stats(Path(built.results.folder).parent)
    assert {row.dataset: row.row_count for row in built.run().collect()} == counts
    assert (
        not output_stats.items()
        & get_file_stats(Path(built.results.folder).parent).items()
    )
    assert get_file_stats(built.exports.folder) == raw_stats


@pytest.mark.parametrize("tables", ["shop_dir", "empty_dir"])
def test_run_reuses_stage_row_counts(spark, request, tmp_path, monkeypatch, tables):
    counted_datasets = []

    def spy_row_counts(folder, names):
        counted_datasets.extend(names)
        return row_counts(folder, names)

    monkeypatch.setattr("martwright.plans.refresh.row_counts", spy_row_counts)
    pipeline = create_refresh_job(
        Exports(spark, request.getfixturevalue(tables)), tmp_path
    )
    reported_counts = {row.dataset: row.row_count for row in pipeline.run().collect()}
    assert counted_datasets == ["forecast", "churn_predictions", "feature_importance"]
    assert len(reported_counts) == 14 and reported_counts == pipeline.stored_rows()


def test_resume_is_noop_when_outputs_are_complete(built):
    stats_before = get_file_stats(Path(built.results.folder).parent)
    assert built.resume() == []
    assert get_file_stats(Path(built.results.folder).parent) == stats_before


def test_resume_reruns_only_stages_with_incomplete_outputs(built):
    counts = built.stored_rows()
    table_stats = get_file_stats(built.warehouse.folder)
    for name in ("forecast", "churn_model"):
        Path(built.results.path(name), "_SUCCESS").unlink()
    assert "forecast" not in built.stored_rows()
    assert built.resume() == ["revenue_forecast_job", "churn_scoring_job"]
    assert (built.stored_rows(), get_file_stats(built.warehouse.folder)) == (
        counts,
        table_stats,
    )


def test_resume_overwrites_stale_results_after_failed_run(built):
    with pytest.raises(StageError):
        replace(built, churn_settings=replace(TWO_TREES, depth=-1)).run()
    assert all(map(built.results.is_complete, built.results.declared))
    assert built.resume() == ["churn_scoring_job", "profitability_job"]
    assert built.resume() == []


def test_outputs_are_marked_complete_when_success_markers_are_disabled(spark, tmp_path):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        assert (
            TableFolder(spark, str(tmp_path)).store("numbers", spark.range(3)).count()
            == 3
        )


def test_stage_failure_reports_stage_name_and_aborts_run(raw, tmp_path):
    pipeline = create_refresh_job(raw, tmp_path)
    with pytest.raises(StageError, match="churn_scoring_job"):
        replace(pipeline, churn_settings=replace(TWO_TREES, depth=-1)).run()
    assert set(pipeline.stored_rows()) == {*Warehouse.declared, "forecast"}


def test_invalid_inputs_are_reported_before_any_write(spark, tmp_path):
    tables = {name: rows for name, rows in shop.TABLES.items() if name != "sellers"}
    exports = Exports(spark, shop.write(tmp_path / "raw", tables))
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    with pytest.raises(MissingDataError, match="sellers"):
        build_warehouse(exports, warehouse)

    sellers = shop.to_arrow_table("sellers", shop.TABLES["sellers"]).drop_columns(
        "seller_city"
    )
    pq.write_table(sellers, tmp_path / "raw" / "sellers.parquet")
    with pytest.raises(SchemaError, match="seller_city"):
        build_warehouse(exports, warehouse)

    mistyped_sellers = sellers.append_column("seller_city", [list(range(len(sellers)))])
    pq.write_table(mistyped_sellers, tmp_path / "raw" / "sellers.parquet")
    with pytest.raises(SchemaError, match="seller_city is bigint"):
        validate_exports(exports, warehouse)
    assert not (tmp_path / "tables").exists()


def test_rejects_raw_files_inside_output_path(spark, tmp_path):
    exports = Exports(spark, shop.write(tmp_path / "dim_sellers", shop.TABLES))
    with pytest.raises(ForeignFilesError, match="dim_sellers"):
        build_warehouse(exports, Warehouse(spark, str(tmp_path)))


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    for unrelated_file in (tmp_path / "file", tmp_path / "folder" / "notes.txt"):
        unrelated_file.write_text("keep")
    stats_before = get_file_stats(tmp_path)
    for name in ("file", "folder"):
        for folder_cls in (ResultFolder, TableFolder):
            with pytest.raises(ForeignFilesError, match=name):
                folder_cls(spark, str(tmp_path)).write(name, spark.range(1))
    assert get_file_stats(tmp_path) == stats_before


def test_resolves_raw_table_path_by_pattern_and_alias(spark, tmp_path):
    (tmp_path / "shop_orders_export.csv").touch()
    exports = Exports(spark, str(tmp_path), "csv", pattern="shop_{table}_export.csv")
    assert exports.path("market_orders").endswith("shop_orders_export.csv")


def test_jobs_report_missing_table_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    results = ResultFolder(spark, str(tmp_path))
    with pytest.raises(MissingDataError, match="fct_monthly_revenue"):
        write_forecast(warehouse, results)
    with pytest.raises(MissingDataError, match="fact_orders"):
        write_profitability_reports(warehouse, results)
    with pytest.raises(MissingDataError, match="fact_orders"):
        warehouse.sql("SELECT * FROM fact_orders")


def test_validation_writes_failing_rows(raw, tmp_path):
    output = TableFolder(raw.spark, str(tmp_path))
    assert validate_exports(raw, output).count() == 18
    failing_df = raw.spark.read.parquet(output.path(FAILING_ROWS))
    (orphan,) = failing_df.filter("rule = 'unknown_customer'").collect()
    assert orphan.table_name == "market_orders" and '"order_id":"o9"' in orphan.record


def test_dashboard_pages(built, tmp_path):
    dashboard = ResultFolder(built.exports.spark, str(tmp_path / "pages"))
    assert publish_dashboard(built.warehouse, built.results, dashboard).count() == 16
    labels = {
        row["metric"]: row["label"] for row in read_csv_records(dashboard.path("cards"))
    }
    assert (labels["total_orders"], labels["repeat_rate"]) == ("10", "50.0%")
    assert (labels["latest_actual"], labels["model"]) == ("R$44", "LinearTrend")
    assert (labels["best_margin"], labels["worst_margin"]) == ("88%", "-1220%")
    assert (labels["avg_m0"], labels["avg_m3"]) == ("100%", "")
    heatmap = read_csv_records(dashboard.path("cohort_heat_map"))
    assert {row["label"] for row in heatmap} == {"100%", ""}

    published_stats = get_file_stats(dashboard.folder)
    Path(built.results.path("profitability_states"), "_SUCCESS").unlink()
    with pytest.raises(MissingDataError, match="profitability_states"):
        publish_dashboard(built.warehouse, built.results, dashboard)
    assert get_file_stats(dashboard.folder) == published_stats


def test_dashboard_card_values_match_reference_sql(spark, data_dir):
    cards = {row.metric: row for row in dashboard_publish(spark, data_dir).collect()}
    assert len(cards) == 16
    assert all((card.value is None) == (card.label is None) for card in cards.values())
    for sql in (
        revenue_sql.OVERVIEW_KPIS,
        profitability_sql.MARGIN_SUMMARY,
        customers_sql.RETENTION_SUMMARY,
    ):
        (expected,) = fetch_sql_rows(data_dir, sql)
        for metric in expected.keys() & cards.keys():
            assert cards[metric].value == pytest.approx(expected[metric])
