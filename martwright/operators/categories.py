"""Revenue and margin per product category. Margin is price minus freight, ignoring cost of goods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, floor, rank

from martwright.functions.numeric import percent, round_scaled, total
from martwright.operators.orders import BUYER_KEY, filter_delivered
from martwright.operators.ranking import get_top_n

CATEGORY = "product_category_name"


def product_categories(products: DataFrame) -> DataFrame:
    """Return the id and category of each product with a non-null category."""
    return products.filter(col(CATEGORY).isNotNull()).select("product_id", CATEGORY)


def join_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Join items to their product category, dropping uncategorised items."""
    return items.join(product_categories(products), "product_id")


def with_margin(totals: DataFrame) -> DataFrame:
    """Add revenue net of freight and the margin percentage, rounded to one decimal place."""
    net_revenue = col("total_revenue") - col("total_freight")
    margin_pct = round_scaled(percent(net_revenue, "total_revenue"), 1)
    return totals.withColumns({"net_revenue": net_revenue, "margin_pct": margin_pct})


def category_profitability(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue, freight, order count and margin by category, across all order statuses."""
    totals = (
        join_categories(items, products)
        .groupBy(CATEGORY)
        .agg(
            total("price").alias("total_revenue"),
            total("freight_value").alias("total_freight"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    return with_margin(totals).orderBy(desc("total_revenue"), CATEGORY)


def category_ranking(categories: DataFrame) -> DataFrame:
    """Add each category's revenue rank and share, and sort by margin descending.

    Ties receive their average rank, rounded down.
    """
    revenue_window = Window.orderBy(desc("total_revenue"))
    min_rank = rank().over(revenue_window)
    max_rank = count("*").over(revenue_window)
    grand_total = F.sum("total_revenue").over(Window.partitionBy())
    return categories.withColumns(
        {
            "rank": floor((min_rank + max_rank) / 2),
            "revenue_share": round_scaled(percent("total_revenue", grand_total), 1),
        }
    ).orderBy(desc("margin_pct"), CATEGORY)


def top_margin_categories(categories: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` categories by margin percentage."""
    metrics = categories.select(CATEGORY, "total_revenue", "margin_pct")
    return get_top_n(metrics, n, [desc("margin_pct"), CATEGORY])


def segment_category_margin(
    fact: DataFrame, segments: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales and margin by buyer segment and category for delivered orders.

    Items are aggregated by order, then buyer, then segment. Each level counts the rows of the
    previous one, which yields both distinct counts without row expansion and limits join inputs
    to one row per category for each order or buyer.
    """
    amount_aggs = [total(name).alias(name) for name in ("price", "freight_value")]
    by_order = (
        join_categories(items, products).groupBy("order_id", CATEGORY).agg(*amount_aggs)
    )
    by_buyer = (
        by_order.join(filter_delivered(fact).select("order_id", BUYER_KEY), "order_id")
        .groupBy(BUYER_KEY, CATEGORY)
        .agg(count("*").alias("order_count"), *amount_aggs)
    )
    by_segment = (
        by_buyer.join(segments.select(BUYER_KEY, "segment"), BUYER_KEY)
        .groupBy("segment", CATEGORY)
        .agg(
            count("*").alias("customers"),
            F.sum("order_count").alias("order_count"),
            F.sum("price").alias("total_revenue"),
            F.sum("freight_value").alias("total_freight"),
        )
    )
    revenue = col("total_revenue")
    return by_segment.withColumns(
        {
            "margin_pct": percent(revenue - col("total_freight"), revenue),
            "revenue_share": percent(
                revenue, F.sum(revenue).over(Window.partitionBy("segment"))
            ),
        }
    )
