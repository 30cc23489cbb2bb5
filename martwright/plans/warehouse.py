"""Rebuild the warehouse from the raw exports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from martwright.operators.categories import category_profitability
from martwright.operators.orders import build_order_fact, apply_order_updates
from martwright.operators.revenue import build_monthly_revenue
from martwright.operators.rfm import DEFAULT_SNAPSHOT, rfm_segments
from martwright.plans.reporting import log_summary, compute_control_totals
from martwright.session import run_concurrently
from martwright.sources import filesystem
from martwright.sources.exports import DETAIL_TABLES, Exports, OrderDetails
from martwright.sources.folders import TableFolder
from martwright.sources.scratch import ensure_checkpoint_dir
from martwright.sources.warehouse import (
    CATEGORY_PROFITABILITY_TABLE,
    FACT_TABLE,
    MONTHLY_REVENUE_TABLE,
    RFM_TABLE,
    Warehouse,
)

_DIMENSIONS = ("customers", "sellers", "products")
_CONTROL_COLUMNS = {
    FACT_TABLE: "payment_value",
    RFM_TABLE: "monetary",
    MONTHLY_REVENUE_TABLE: "gmv",
    CATEGORY_PROFITABILITY_TABLE: "total_revenue",
}


def build_warehouse(
    exports: Exports, warehouse: Warehouse, snapshot: date = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Overwrite all seven tables and return their row counts and control totals.

    All inputs, their columns and the target paths are validated before anything is written.
    Each CSV input is parsed once; reused inputs are read back from Parquet. Order updates
    previously merged into this warehouse take precedence over the exported rows.
    """
    spark = warehouse.spark
    tables = exports.warehouse_inputs()
    for name in warehouse.declared:
        warehouse.target(name)
    orders = tables["market_orders"]
    history = warehouse.history()
    if history.buckets():
        orders = apply_order_updates(orders, history.read())

    with filesystem.staging_folder(spark, ensure_checkpoint_dir(spark)) as staging_dir:
        writers = {
            name: partial(warehouse.store, f"dim_{name}") for name in _DIMENSIONS
        }
        if exports.file_format == "csv":
            writers["order_items"] = partial(
                TableFolder(spark, staging_dir).store, "order_items"
            )
        write_tasks = [
            partial(writer, tables[name]) for name, writer in writers.items()
        ]
        tables.update(zip(writers, run_concurrently(spark, write_tasks)))
        fact = build_order_fact(
            orders, OrderDetails(*(tables[name] for name in DETAIL_TABLES))
        )
        categories = category_profitability(tables["order_items"], tables["products"])
        warehouse.write_all(
            {FACT_TABLE: fact, CATEGORY_PROFITABILITY_TABLE: categories}
        )
    write_fact_marts(warehouse, snapshot)
    totals = compute_warehouse_totals(warehouse).withColumnRenamed(
        "dataset", "table_name"
    )
    return log_summary("stored table", totals)


def write_fact_marts(warehouse: Warehouse, snapshot: date = DEFAULT_SNAPSHOT) -> None:
    """Build and write the RFM and monthly revenue marts from the fact table."""
    run_concurrently(
        warehouse.spark,
        [
            lambda: write_rfm_mart(warehouse, snapshot),
            lambda: warehouse.write(
                MONTHLY_REVENUE_TABLE, build_monthly_revenue(warehouse.read(FACT_TABLE))
            ),
        ],
    )


def write_rfm_mart(warehouse: Warehouse, snapshot: date = DEFAULT_SNAPSHOT) -> None:
    """Rebuild the RFM mart for all buyers, since one changed order can shift every quintile."""
    warehouse.write(RFM_TABLE, rfm_segments(warehouse.read(FACT_TABLE), snapshot))


def compute_warehouse_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each warehouse table."""
    return compute_control_totals(
        warehouse, dict.fromkeys(warehouse.declared) | _CONTROL_COLUMNS
    )
