"""Order-level streaming pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from martwright.operators.increments import PreparedDetails
from martwright.operators.orders import DELIVERED, latest_version
from martwright.sources import filesystem
from martwright.sources.exports import OrderDetails
from martwright.sources.schemas import ORDER_FACT, ORDER_UPDATES, ORDERS, TIME
from martwright.sources.scratch import ensure_checkpoint_dir
from martwright.streaming.feeds import Feed, HotKeyWatch
from martwright.streaming.skew import deduplicate_stream
from martwright.streaming.tables import StreamTable

_STATUS_COLUMNS = {
    **ORDERS,
    "update_id": "bigint",
    "updated_at": TIME,
    "versions": "bigint",
    "ever_delivered": "boolean",
}


def order_fact_table(spark: SparkSession, folder: str) -> StreamTable:
    """Return the sink table for `keep_order_fact`."""
    return StreamTable(spark, folder, ORDER_FACT)


def keep_order_fact(orders: Feed, details: OrderDetails, folder: str) -> StreamTable:
    """Enrich incoming orders and append them to the fact table with exactly-once semantics."""
    table = order_fact_table(orders.spark, folder)
    with filesystem.staging_folder(
        orders.spark, ensure_checkpoint_dir(orders.spark)
    ) as staging_dir:
        prepared_details = PreparedDetails.prepare(details, staging_dir)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.add(prepared_details.fact_rows(batch_df), batch_id)

        orders.run(orders.read(ORDERS), append_batch, table.checkpoint)
    return table


def order_status_table(spark: SparkSession, folder: str) -> StreamTable:
    """Return the sink table for `keep_order_status`."""
    return StreamTable(spark, folder, _STATUS_COLUMNS, key="order_id")


def keep_order_status(updates: Feed, folder: str) -> StreamTable:
    """Upsert the latest version of each order from a feed with duplicate and out-of-order rows.

    `versions` counts the order's distinct updates. `ever_delivered` is true if any of them had
    the delivered status.
    """
    table = order_status_table(updates.spark, folder)
    monitor = HotKeyWatch(updates, ORDER_UPDATES, table.checkpoint, "update_id")
    for (hot_updates,) in monitor:
        deduped_df = deduplicate_stream(
            updates.read(ORDER_UPDATES), ["update_id"], hot_updates
        )
        latest_df = deduped_df.groupBy("order_id").agg(
            latest_version().alias("version"),
            count("*").alias("versions"),
            bool_or(col("order_status") == DELIVERED).alias("ever_delivered"),
        )
        status_df = latest_df.select(
            "order_id", "version.*", "versions", "ever_delivered"
        )
        updates.run_stateful(status_df, table.add, table.checkpoint, "update", monitor)
    return table
