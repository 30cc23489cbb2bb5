"""Incrementally merge late-arriving orders, status changes and corrections into the warehouse."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    percentile_approx,
    unix_date,
)

from martwright.functions.dates import month_key
from martwright.operators.increments import PreparedDetails
from martwright.operators.lookups import fits_broadcast
from martwright.operators.orders import PURCHASED_AT_COLUMN, get_latest_orders
from martwright.operators.revenue import (
    build_monthly_revenue,
    refresh_months,
    build_restatement_report,
)
from martwright.plans.reporting import log
from martwright.sources import filesystem
from martwright.sources.exports import DETAIL_TABLES, Exports
from martwright.sources.folders import ResultFolder
from martwright.sources.scratch import materialise
from martwright.sources.warehouse import (
    FACT_TABLE,
    MONTHLY_REVENUE_TABLE,
    Warehouse,
    repartition_by_month,
)

RESTATEMENT = "monthly_restatement"

_ORDER_DETAILS_DIR = "_order_details"


def get_or_prepare_details(warehouse: Warehouse, exports: Exports) -> PreparedDetails:
    """Return order details prepared for key lookups, rebuilding only if the source files changed."""
    spark = warehouse.spark
    details_dir = warehouse.path(_ORDER_DETAILS_DIR)
    marker_path = filesystem.join(details_dir, "_SOURCES")
    fingerprint = exports.stamp(DETAIL_TABLES)
    if filesystem.read_marker(spark, marker_path) != fingerprint:
        filesystem.write_marker(spark, marker_path)
        PreparedDetails.prepare(exports.order_details(), details_dir)
        filesystem.write_marker(spark, marker_path, fingerprint)
    return PreparedDetails.at(spark, details_dir)


def merge_updates(
    warehouse: Warehouse, updates: DataFrame, details: PreparedDetails
) -> list[str]:
    """Merge a batch of order updates into the fact table and return the affected months.

    Updates are first appended to a history, and each order's row is then derived from its latest
    version. The merge is therefore idempotent: duplicates and replays have no effect, and a
    late-arriving version cannot overwrite a newer one or restore a deleted order. Only the old and
    new month partitions of updated orders are read and rewritten; everything else is looked up by
    key. To recover from an interruption at any point, rerun the batch.
    """
    warehouse.finish_pending()
    month_index = warehouse.month_index()
    history = warehouse.history()
    history.append(updates, month_index.buckets())
    latest_orders = materialise(get_latest_orders(history.look_up(updates)))
    # The index retains previous months, so a retry still finds the partitions orders moved out of.
    month_index.append(
        latest_orders.withColumn("order_month", month_key(PURCHASED_AT_COLUMN))
    )

    affected_months = sorted(
        month_index.look_up(latest_orders).agg(collect_set("order_month")).first()[0]
    )
    if affected_months:
        existing_rows = warehouse.read(FACT_TABLE).filter(
            col("order_month").isin(affected_months)
        )
        unchanged_rows = _exclude_orders(existing_rows, latest_orders)
        updated_rows = repartition_by_month(details.fact_rows(latest_orders))
        warehouse.replace_fact_months(
            unchanged_rows.unionByName(updated_rows), affected_months
        )
    log.info("order updates touched %d months", len(affected_months))
    return affected_months


def _exclude_orders(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Anti-join the fact rows against `orders`, keeping the result partitioned by month.

    A broadcast join preserves the stored partitioning; a shuffle join requires a repartition.
    """
    order_ids = orders.select("order_id")
    if fits_broadcast(order_ids):
        return fact.join(broadcast(order_ids), "order_id", "left_anti")
    return repartition_by_month(fact.join(order_ids, "order_id", "left_anti"))


def restate_monthly_revenue(
    warehouse: Warehouse,
    results: ResultFolder,
    updates: DataFrame,
    details: PreparedDetails,
) -> DataFrame:
    """Merge a batch of updates and refresh the affected months of the revenue mart.

    Writes and returns the restatement report. A mart left incomplete by an interrupted run is
    rebuilt from the fact table.
    """
    warehouse.finish_pending()
    if warehouse.is_complete(MONTHLY_REVENUE_TABLE):
        revenue_before = materialise(warehouse.read(MONTHLY_REVENUE_TABLE))
    else:
        revenue_before = materialise(build_monthly_revenue(warehouse.read(FACT_TABLE)))
    affected_months = merge_updates(warehouse, updates, details)
    revenue_after = materialise(
        refresh_months(revenue_before, warehouse.read(FACT_TABLE), affected_months)
    )
    report = results.store(
        RESTATEMENT, build_restatement_report(revenue_before, revenue_after)
    )
    warehouse.write(MONTHLY_REVENUE_TABLE, revenue_after)
    return report


def batch_by_received_date(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of updates by received date into consecutive batches of similar size."""
    received_day = unix_date(col("received_at").cast("date"))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        updates.agg(percentile_approx(received_day, quantiles)).first()[0] or []
    )
    remaining = updates
    for upper_bound in upper_bounds[:-1]:
        yield remaining.filter(received_day <= upper_bound)
        remaining = updates.filter(received_day > upper_bound)
    yield remaining
