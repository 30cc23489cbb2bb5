"""Warehouse ingestion, validation, build, update and publishing jobs."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import cast_decimals_to_double
from martwright.operators.revenue import build_monthly_revenue
from martwright.plans import intake, updates
from martwright.plans.dashboard import publish_dashboard, read_forecast_page
from martwright.plans.refresh import RefreshPipeline
from martwright.plans.warehouse import build_warehouse
from martwright.queries.inputs import (
    create_result_folder,
    create_table_folder,
    create_warehouse,
    load_order_fact,
    table,
)
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.exports import Exports
from martwright.sources.schemas import REVIEWS, WAREHOUSE_INPUTS
from martwright.sources.scratch import new_scratch_path
from martwright.sources.warehouse import FACT_TABLE, MONTHLY_REVENUE_TABLE

UPDATE_BATCHES = 2

_QUARTERLY_GMV = """
    SELECT *,
           try_divide(
               double(gmv), double(sum(gmv) OVER (PARTITION BY order_year, order_quarter))
           ) * 100 AS gmv_share
    FROM (
        SELECT order_year,
               order_quarter,
               coalesce(payment_type, 'unknown') AS payment_type,
               count(*) AS order_count,
               coalesce(sum(payment_value), 0) AS gmv,
               avg(installments) AS avg_installments
        FROM fact_orders
        WHERE is_delivered = 1
        GROUP BY ALL
    )
"""


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from a CSV copy of the tables and return row counts and control totals."""
    return build_warehouse(
        _convert_exports_to_csv(spark, data_dir), create_warehouse(spark)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs from a CSV copy of the tables and return the row count of each output."""
    return RefreshPipeline(
        _convert_exports_to_csv(spark, data_dir),
        create_warehouse(spark),
        create_result_folder(spark),
    ).run()


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, publish the five dashboard pages and return their KPI cards."""
    pipeline = RefreshPipeline(
        Exports(spark, data_dir), create_warehouse(spark), create_result_folder(spark)
    )
    pipeline.resume()
    return publish_dashboard(
        pipeline.warehouse, pipeline.results, create_result_folder(spark)
    )


def changepoint_refresh_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with the changepoint model and exported holidays; return the published forecast page."""
    table_names = [*WAREHOUSE_INPUTS, "holidays"]
    csv_exports = Exports(spark, data_dir).to_csv(
        new_scratch_path(spark, "raw"), table_names
    )
    pipeline = RefreshPipeline(
        csv_exports,
        create_warehouse(spark),
        create_result_folder(spark),
        forecast_model="changepoint",
    )
    pipeline.run()
    dashboard_folder = create_result_folder(spark)
    publish_dashboard(pipeline.warehouse, pipeline.results, dashboard_folder)
    return read_forecast_page(dashboard_folder)


def warehouse_sql_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and query quarterly GMV by payment type with Spark SQL."""
    warehouse = create_warehouse(spark)
    build_warehouse(Exports(spark, data_dir), warehouse)
    return cast_decimals_to_double(warehouse.sql(_QUARTERLY_GMV))


def fact_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact table, upsert order updates in batches and return the updated table."""
    exports = Exports(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.write(FACT_TABLE, load_order_fact(spark, data_dir))
    details = updates.get_or_prepare_details(warehouse, exports)
    for batch in updates.batch_by_received_date(
        exports.read("order_updates"), UPDATE_BATCHES
    ):
        updates.merge_updates(warehouse, batch, details)
    return cast_decimals_to_double(warehouse.read(FACT_TABLE))


def monthly_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly revenue table, apply order updates and return the restatement report."""
    exports = Exports(spark, data_dir)
    warehouse = create_warehouse(spark)
    warehouse.write(
        MONTHLY_REVENUE_TABLE,
        build_monthly_revenue(
            warehouse.store(FACT_TABLE, load_order_fact(spark, data_dir))
        ),
    )
    details = updates.get_or_prepare_details(warehouse, exports)
    report = updates.restate_monthly_revenue(
        warehouse, create_result_folder(spark), exports.read("order_updates"), details
    )
    return cast_decimals_to_double(report)


def order_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse other storefronts' order files into typed orders and quarantine invalid lines."""
    return intake.ingest_order_lines(
        table(spark, data_dir, "order_csv_lines"), create_table_folder(spark)
    )


def review_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews to CSV, including free-text columns, and read them back."""
    path = new_scratch_path(spark, "reviews")
    write_csv(table(spark, data_dir, "order_reviews"), path)
    return read_csv(spark, path, REVIEWS)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations, duplicates and invalid values in the raw tables."""
    return intake.validate_exports(Exports(spark, data_dir), create_table_folder(spark))


def _convert_exports_to_csv(spark: SparkSession, data_dir: str) -> Exports:
    return Exports(spark, data_dir).to_csv(new_scratch_path(spark, "raw"))
