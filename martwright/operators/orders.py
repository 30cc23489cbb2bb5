"""The order fact table: one row per delivered or shipped order, the source for most reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, quarter, struct, year

from martwright.functions.dates import elapsed_days, month_key
from martwright.functions.numeric import first_non_null, flag, ratio, total
from martwright.sources.exports import OrderDetails
from martwright.sources.schemas import ORDER_FACT, ORDERS

DELIVERED = "delivered"
FACT_STATUSES = (DELIVERED, "shipped")

BUYER_KEY = "customer_unique_id"
PURCHASED_AT_COLUMN = "order_purchase_timestamp"


def roll_up_items(items: DataFrame) -> DataFrame:
    """Aggregate items per order: item count, total price, total freight and first seller."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        total("price").alias("total_price"),
        total("freight_value").alias("total_freight"),
        first_non_null("seller_id", "order_item_id").alias("seller_id"),
    )


def roll_up_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: total paid, first payment type and maximum instalments."""
    return payments.groupBy("order_id").agg(
        total("payment_value").alias("payment_value"),
        first_non_null("payment_type", "payment_sequential").alias("payment_type"),
        F.max("payment_installments").alias("installments"),
    )


def roll_up_reviews(reviews: DataFrame) -> DataFrame:
    """Compute the mean review score per order."""
    return reviews.groupBy("order_id").agg(
        avg("review_score").alias("avg_review_score")
    )


def build_order_rollups(details: OrderDetails) -> list[DataFrame]:
    """Build the per-order rollups of items, payments and reviews."""
    _, items, payments, reviews = details
    return [roll_up_items(items), roll_up_payments(payments), roll_up_reviews(reviews)]


def build_order_fact(orders: DataFrame, details: OrderDetails) -> DataFrame:
    """Enrich delivered or shipped orders of known customers with rollups and calendar columns.

    Items, payments and reviews are pre-aggregated to one row per order, which prevents join
    fan-out and skew from very large orders. Customers are joined first so that the other three
    joins share one partitioning. Catalyst prunes the join and scan of any rollup that a report
    does not use.
    """
    return join_order_fact(orders, details.customers, *build_order_rollups(details))


def join_order_fact(
    orders: DataFrame, customers: DataFrame, *rollups: DataFrame
) -> DataFrame:
    """Join orders, customers and rollups into fact rows. Rollups must be unique on `order_id`."""
    fact = orders.filter(col("order_status").isin(*FACT_STATUSES)).join(
        customers, "customer_id"
    )
    for rollup in rollups:
        fact = fact.join(rollup, "order_id", "left")
    derived_columns = {
        "order_month": month_key(PURCHASED_AT_COLUMN),
        "order_year": year(PURCHASED_AT_COLUMN).cast("long"),
        "order_quarter": quarter(PURCHASED_AT_COLUMN).cast("long"),
        "delivery_days": elapsed_days(
            PURCHASED_AT_COLUMN, "order_delivered_customer_date"
        ),
        "freight_ratio": freight_ratio(),
        "is_delivered": flag(col("order_status") == DELIVERED),
    }
    return fact.withColumns(derived_columns).select(*ORDER_FACT)


def freight_ratio() -> Column:
    """Return an order's freight-to-price ratio, or null if it has no price."""
    return ratio("total_freight", "total_price")


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Filter orders or fact rows to those whose status is exactly 'delivered'."""
    return orders.filter(col("order_status") == DELIVERED)


def latest_version() -> Column:
    """Aggregate an order's updates to the latest full record by `updated_at`, then `update_id`."""
    fields = [name for name in ORDERS if name != "order_id"]
    return F.max(struct("updated_at", "update_id", *fields))


def get_latest_orders(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order, tolerating duplicate and out-of-order updates."""
    latest = updates.groupBy("order_id").agg(latest_version().alias("version"))
    return latest.select("order_id", "version.*").select(*ORDERS)


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the exported orders; updates always take precedence."""
    latest = get_latest_orders(updates)
    return orders.join(latest, "order_id", "left_anti").unionByName(latest)
