"""Streaming aggregations that maintain small tables of running totals.

Structured Streaming does not support exact distinct counts. Each query therefore aggregates the
union of all input rows and a deduplicated copy, whose keys stay in Spark's state indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from martwright.functions.dates import month_key
from martwright.functions.numeric import total
from martwright.operators.categories import CATEGORY, product_categories, with_margin
from martwright.operators.frames import union_all
from martwright.operators.orders import PURCHASED_AT_COLUMN, filter_delivered
from martwright.sources.schemas import (
    CATEGORY_PROFITABILITY,
    ITEMS,
    MONEY_TOTAL,
    PAYMENTS,
)
from martwright.streaming.feeds import Feed, HotKeyWatch
from martwright.streaming.skew import deduplicate_stream, prepared_lookup
from martwright.streaming.tables import StreamTable

_MONTHLY_COLUMNS = {
    "order_month": "string",
    "payment_rows": "bigint",
    "gmv": MONEY_TOTAL,
    "distinct_payments": "bigint",
    "distinct_gmv": MONEY_TOTAL,
}


def monthly_gmv_table(spark: SparkSession, folder: str) -> StreamTable:
    """Return the sink table for `keep_monthly_gmv`."""
    return StreamTable(spark, folder, _MONTHLY_COLUMNS)


def keep_monthly_gmv(
    payments: Feed, orders: DataFrame, customers: DataFrame, folder: str
) -> StreamTable:
    """Maintain delivered GMV per purchase month, both with and without duplicate payments."""
    table = monthly_gmv_table(payments.spark, folder)
    delivered_df = filter_delivered(orders).join(customers, "customer_id", "left_semi")
    months_df = delivered_df.select(
        "order_id", month_key(PURCHASED_AT_COLUMN).alias("order_month")
    )
    payments_df = payments.read(PAYMENTS).select(
        "order_id", "payment_sequential", "payment_value"
    )
    is_first = col("is_first")
    payment_value = col("payment_value")
    monitor = HotKeyWatch(payments, PAYMENTS, table.checkpoint, "order_id")
    for (hot_orders,) in monitor:
        deduped_df = deduplicate_stream(
            payments_df, ["order_id", "payment_sequential"], hot_orders
        )
        with prepared_lookup(
            months_df, hot_orders, payments.partitions
        ) as month_lookup:
            enriched_df = month_lookup.enrich(
                _union_with_first_flag(payments_df, deduped_df)
            )
            totals_df = enriched_df.groupBy("order_month").agg(
                count_if(~is_first).alias("payment_rows"),
                total(when(~is_first, payment_value)).alias("gmv"),
                count_if(is_first).alias("distinct_payments"),
                total(when(is_first, payment_value)).alias("distinct_gmv"),
            )
            payments.run_stateful(
                totals_df, table.replace, table.checkpoint, "complete", monitor
            )
    return table


def category_margin_table(spark: SparkSession, folder: str) -> StreamTable:
    """Return the sink table for `keep_category_margin`."""
    return StreamTable(spark, folder, CATEGORY_PROFITABILITY)


def keep_category_margin(items: Feed, products: DataFrame, folder: str) -> StreamTable:
    """Maintain revenue, freight, distinct order count and margin per category."""
    table = category_margin_table(items.spark, folder)
    categories_df = product_categories(products)
    dedup_columns = [CATEGORY, "order_id"]
    is_first = col("is_first")
    monitor = HotKeyWatch(items, ITEMS, table.checkpoint, "product_id", "order_id")
    for hot_products, hot_orders in monitor:
        with prepared_lookup(
            categories_df, hot_products, items.partitions
        ) as category_lookup:
            items_df = category_lookup.enrich(items.read(ITEMS))
            flagged_df = _union_with_first_flag(
                items_df,
                deduplicate_stream(
                    items_df.select(*dedup_columns), dedup_columns, hot_orders
                ),
            )
            totals_df = flagged_df.groupBy(CATEGORY).agg(
                total(when(~is_first, col("price"))).alias("total_revenue"),
                total(when(~is_first, col("freight_value"))).alias("total_freight"),
                count_if(is_first).alias("order_count"),
            )
            margins_df = with_margin(totals_df)
            items.run_stateful(
                margins_df, table.replace, table.checkpoint, "complete", monitor
            )
    return table


def _union_with_first_flag(df: DataFrame, deduped_df: DataFrame) -> DataFrame:
    """Union all rows with the deduplicated rows, setting `is_first` to true for the latter."""
    return union_all(
        [
            df.withColumn("is_first", lit(False)),
            deduped_df.withColumn("is_first", lit(True)),
        ]
    )
