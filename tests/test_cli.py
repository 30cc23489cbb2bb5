"""End-to-end tests for CLI commands, including exit codes and error logging."""

from pathlib import Path

import pytest

from martwright.cli import main
from martwright.plans.dashboard import read_forecast_page
from martwright.queries.forecasts import forecast_changepoint
from martwright.queries.streams_sql import ORDER_STATUS
from martwright.sources.csv_files import write_csv
from martwright.sources.exports import Exports
from martwright.sources.folders import ResultFolder
from martwright.sources.warehouse import RFM_TABLE, Warehouse
from martwright.streaming.orders import order_status_table
from tests.support import assert_matches_sql, assert_same_rows, collect_by_key


def test_daily_workflow_runs_end_to_end(spark, shop_dir, tmp_path, capsys):
    exports = Exports(spark, shop_dir)
    raw_dir = exports.to_csv(f"{tmp_path}/raw").folder
    for table in ("order_updates", "holidays"):
        write_csv(exports.read(table), f"{raw_dir}/{table}.csv")
    dir_args = f"--warehouse {tmp_path}/tables --output {tmp_path}/out"
    model_args = f"--saved-model {tmp_path}/out/churn_model"

    for command in (
        f"validate --raw {raw_dir} --output {tmp_path}/out",
        f"refresh --raw {raw_dir} {dir_args}",
        f"resume --raw {raw_dir} {dir_args}",
        f"update --raw {raw_dir} {dir_args}",
        f"forecast {dir_args} --model changepoint --holidays {raw_dir}/holidays.csv",
        f"forecast {dir_args} --model best",
        f"forecast {dir_args} --by seller_id",
        f"reach {dir_args} --save {tmp_path}/out/reach",
        f"ingest --files {raw_dir}/market_orders.csv --output {tmp_path}/out",
        f"rescore {dir_args} {model_args} --snapshot 2018-12-31",
        f"explain {dir_args} {model_args}",
        f"targets {dir_args} {model_args}",
        f"dashboard {dir_args} --publication {tmp_path}/pages",
    ):
        assert main(command.split()) == 0, command
    for name in (
        "monthly_restatement",
        "forecast_by_seller_id",
        "reach",
        "quarantined_lines",
        "churn_rescored",
        "churn_explanations",
        "retention_targets",
    ):
        assert Path(tmp_path, "out", name, "_SUCCESS").exists()

    statement = "SELECT order_month FROM fact_orders WHERE order_id = 'o4'"
    assert main(["sql", statement, "--warehouse", f"{tmp_path}/tables"]) == 0
    assert "2018-07" in capsys.readouterr().out
    buyers = collect_by_key(
        Warehouse(spark, f"{tmp_path}/tables").read(RFM_TABLE), "customer_unique_id"
    )
    assert buyers["u3"].last_order.month == 7


def test_refresh_publishes_changepoint_forecast_with_mape(spark, shop_dir, tmp_path):
    dir_args = f"--warehouse {tmp_path}/tables --output {tmp_path}/out"
    raw_args = f"--raw {shop_dir} --format parquet"
    assert main(f"refresh {raw_args} {dir_args} --model changepoint".split()) == 0
    assert main(f"dashboard {dir_args} --publication {tmp_path}/pages".split()) == 0
    page = read_forecast_page(ResultFolder(spark, f"{tmp_path}/pages")).collect()
    assert_same_rows(
        [row[:8] for row in page], forecast_changepoint(spark, shop_dir).collect()
    )
    assert (page[0].latest_actual, page[0].model_label) == (44, "ChangepointTrend")
    assert float(page[0].mape_label.removesuffix("%")) == pytest.approx(
        page[0].mape, rel=1e-3
    )


def test_stream_command_processes_csv_files(spark, shop_dir, tmp_path):
    write_csv(Exports(spark, shop_dir).read("order_updates"), f"{tmp_path}/in")
    command = f"stream order-status --raw {shop_dir} --arrivals {tmp_path}/in --output {tmp_path}/t"
    assert main([*command.split(), "--state-partitions=3", "--batch-bytes=1000"]) == 0
    assert len(list(tmp_path.glob("t/_checkpoint/state/0/[0-9]*"))) == 3
    assert_matches_sql(
        order_status_table(spark, f"{tmp_path}/t").read(), shop_dir, ORDER_STATUS
    )


@pytest.mark.usefixtures("spark")
def test_query_command_runs_named_query(shop_dir, capsys):
    assert main(["query", "top_margin_categories", "--data", shop_dir]) == 0
    assert "giveaways" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_failure_logs_stage_and_cause(tmp_path, caplog):
    command = f"refresh --raw {tmp_path} --warehouse {tmp_path}/tables --output {tmp_path}/out"
    assert main(command.split()) == 1
    assert "warehouse_build" in caplog.text and "market_orders" in caplog.text
