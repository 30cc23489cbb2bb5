"""Incremental cohort retention that handles out-of-order data.

A late order can move a buyer to an earlier cohort, which requires retracting counts. Streaming
aggregations can't do that, so the state store holds each buyer's active months, tagged with the
timestamp of the micro-batch that added them. Each micro-batch emits only buyers with a new month;
their previous contributions to the cohort counts are retracted and their new ones are added.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, current_timestamp, struct

from martwright.functions.dates import month_start
from martwright.operators.cohorts import explode_cohort_periods, with_retention_rate
from martwright.operators.orders import BUYER_KEY, PURCHASED_AT_COLUMN, filter_delivered
from martwright.sources.schemas import ORDERS
from martwright.streaming.feeds import Feed, HotKeyWatch
from martwright.streaming.skew import HotKeys, deduplicate_stream, prepared_lookup
from martwright.streaming.tables import StreamTable

_COHORT_KEY = ("cohort_month", "period")
_RETENTION_COLUMNS = {
    "cohort_month": "date",
    "period": "bigint",
    "customers": "bigint",
    "cohort_size": "bigint",
    "retention_rate": "double",
}


def cohort_retention_table(spark: SparkSession, folder: str) -> StreamTable:
    """Return the table maintained by `keep_cohort_retention`."""
    return StreamTable(spark, folder, _RETENTION_COLUMNS)


def keep_cohort_retention(
    orders: Feed, customers: DataFrame, folder: str
) -> StreamTable:
    """Maintain monthly retention rates for each first-purchase cohort."""
    table = cohort_retention_table(orders.spark, folder)

    def apply_batch(changed_buyers_df: DataFrame, batch_id: int) -> None:
        table.replace(
            with_retention_rate(
                _update_cohort_counts(table.read(batch_id), changed_buyers_df)
            ),
            batch_id,
        )

    buyer_keys_df = customers.select("customer_id", BUYER_KEY)
    watcher = HotKeyWatch(orders, ORDERS, table.checkpoint, "customer_id")
    for (hot_customer_keys,) in watcher:
        with prepared_lookup(
            buyer_keys_df, hot_customer_keys, orders.partitions
        ) as buyer_lookup:
            changes_df = _find_buyers_with_new_months(
                buyer_lookup.enrich(filter_delivered(orders.read(ORDERS))),
                hot_customer_keys,
            )
            orders.run_stateful(
                changes_df, apply_batch, table.checkpoint, "update", watcher
            )
    return table


def _find_buyers_with_new_months(
    orders: DataFrame, hot_customer_keys: HotKeys
) -> DataFrame:
    """For each buyer with a new month, return all `months` and those `known` before this batch."""
    order_months_df = orders.select(
        "customer_id", BUYER_KEY, month_start(PURCHASED_AT_COLUMN).alias("month")
    )
    deduplicated_df = deduplicate_stream(
        order_months_df, [BUYER_KEY, "month"], hot_customer_keys
    )
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    timestamped_df = deduplicated_df.withColumn("stamp", current_timestamp())
    buyer_months_df = timestamped_df.groupBy(BUYER_KEY).agg(
        collect_list(struct("month", "stamp")).alias("visits")
    )
    previous_visits = F.filter("visits", lambda visit: visit["stamp"] != col("now"))
    return buyer_months_df.withColumn("now", current_timestamp()).select(
        col("visits.month").alias("months"), previous_visits["month"].alias("known")
    )


def _update_cohort_counts(
    cohort_counts_df: DataFrame, changed_buyers_df: DataFrame
) -> DataFrame:
    """Update cohort counts by retracting each buyer's `known` months and adding their `months`."""
    deltas_df = explode_cohort_periods(
        changed_buyers_df.selectExpr(
            "stack(2, known, -1, months, 1) AS (months, customers)"
        )
    )
    return (
        cohort_counts_df.select(*_COHORT_KEY, "customers")
        .union(deltas_df.select(*_COHORT_KEY, "customers"))
        .groupBy(*_COHORT_KEY)
        .agg(F.sum("customers").alias("customers"))
        .filter(col("customers") > 0)
    )
