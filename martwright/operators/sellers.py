"""Seller scorecards. Payments are attributed to an order's first seller, except in `allocate_gmv`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from martwright.functions.labels import money_label, percent_label, short_id_label
from martwright.functions.numeric import percent, ratio, round_scaled, total
from martwright.operators.orders import BUYER_KEY, filter_delivered
from martwright.operators.ranking import get_top_n
from martwright.sources.scratch import materialise

SCORECARD_SIZE = 50
# Fallback freight-to-price ratio for sellers whose orders have no price.
ASSUMED_FREIGHT_RATIO = 0.12
# Inclusive upper bounds, in percent, of the low and medium margin tiers.
LOW_TIER_LIMIT, MEDIUM_TIER_LIMIT = 20, 45

# Contiguous blocks of item positions share a salt; an order's salts fit in a 64-bit mask.
_SALTS, _RUN_BITS = 64, 10


def compute_seller_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate delivered GMV, orders, reviews and buyers per seller; add estimated margin and tier."""
    totals = (
        filter_delivered(fact)
        .filter(col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            total("payment_value").alias("gmv"),
            count("*").alias("orders"),
            avg("avg_review_score").alias("avg_review"),
            avg("freight_ratio").alias("avg_freight_ratio"),
            count_distinct(BUYER_KEY).alias("customers"),
        )
    )
    gmv = col("gmv").cast("double")
    freight = gmv * coalesce("avg_freight_ratio", lit(ASSUMED_FREIGHT_RATIO))
    margin = round_scaled(percent(gmv - freight, gmv), 1)
    return totals.withColumns(
        {
            "avg_order_value": ratio(gmv, "orders"),
            "freight_cost_est": freight,
            "net_revenue_est": gmv - freight,
            "margin_pct_est": margin,
            "tier": margin_tier(margin),
        }
    )


def margin_tier(margin_pct: Column) -> Column:
    """Bucket a margin as 'Low', 'Medium' or 'High' (upper bounds inclusive); nulls stay null."""
    return (
        when(margin_pct <= LOW_TIER_LIMIT, "Low")
        .when(margin_pct <= MEDIUM_TIER_LIMIT, "Medium")
        .when(margin_pct > MEDIUM_TIER_LIMIT, "High")
    )


def filter_top_seller_orders(fact: DataFrame, top_n: int = SCORECARD_SIZE) -> DataFrame:
    """Filter the fact table to the top sellers by GMV, the only rows their scorecard needs.

    Counting distinct buyers per seller shuffles nearly one row per order. Filtering first is faster
    when the fact table is already stored and therefore cheap to scan twice.
    """
    seller_orders = filter_delivered(fact).filter(col("seller_id").isNotNull())
    seller_gmv = seller_orders.groupBy("seller_id").agg(
        total("payment_value").alias("gmv")
    )
    top_seller_ids = [
        row.seller_id for row in seller_gmv.orderBy(*_gmv_desc_order()).take(top_n)
    ]
    return fact.filter(col("seller_id").isin(top_seller_ids))


def get_top_sellers(fact: DataFrame, top_n: int = SCORECARD_SIZE) -> DataFrame:
    """Return metrics for the top sellers by GMV."""
    return compute_seller_metrics(fact).orderBy(*_gmv_desc_order()).limit(top_n)


def build_seller_scorecard(
    fact: DataFrame, sellers: DataFrame, top_n: int = SCORECARD_SIZE
) -> DataFrame:
    """Return metrics and state for the top sellers by GMV; state is null for unknown sellers."""
    top_sellers = get_top_sellers(fact, top_n)
    columns = top_sellers.columns
    insert_at = columns.index("avg_order_value")
    return (
        _with_seller_state(top_sellers, sellers)
        .select(*columns[:insert_at], "seller_state", *columns[insert_at:])
        .orderBy(*_gmv_desc_order())
    )


def build_seller_leaderboard(scorecard: DataFrame, top_n: int = 20) -> DataFrame:
    """Format the top scorecard rows for display."""
    return get_top_n(scorecard, top_n, _gmv_desc_order()).select(
        "place",
        "seller_id",
        short_id_label("seller_id").alias("seller_label"),
        "seller_state",
        money_label("gmv").alias("gmv_label"),
        "orders",
        percent_label("margin_pct_est").alias("margin_label"),
        "tier",
    )


def summarise_seller_tiers_by_state(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each state's seller counts by tier, GMV, estimated net revenue and top seller."""
    tier = col("tier")
    return (
        _with_seller_state(compute_seller_metrics(fact), sellers)
        .groupBy(coalesce("seller_state", lit("unknown")).alias("seller_state"))
        .agg(
            count("*").alias("seller_count"),
            count_if(tier == "High").alias("high_tier"),
            count_if(tier == "Medium").alias("medium_tier"),
            count_if(tier == "Low").alias("low_tier"),
            count_if(tier.isNull()).alias("no_tier"),
            F.sum("gmv").alias("gmv"),
            F.sum("net_revenue_est").alias("net_revenue_est"),
            F.min(struct(-col("gmv"), "seller_id"))["seller_id"].alias("top_seller_id"),
        )
    )


def allocate_gmv(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each delivered order's payment to its sellers, weighted by price plus freight.

    The payment is split equally if no weight is positive. `first_seller_gmv` is the GMV under the
    scorecard's first-seller attribution.

    Order totals are joined back to each of the order's sellers. To avoid skew from orders with very
    many sellers, the join is salted by the position of the seller's first item. Each order row is
    replicated only for the salts it uses, so orders under a thousand items need just one.
    """
    zero = lit(0)
    item_block = shiftright("first_item", _RUN_BITS)
    seller_weights = materialise(
        items.filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(
            greatest(total("price") + total("freight_value"), zero).alias("weight"),
            F.min("order_item_id").alias("first_item"),
        )
        .withColumn("salt", item_block.bitwiseAND(_SALTS - 1).cast("int"))
    )
    order_totals = seller_weights.groupBy("order_id").agg(
        F.sum("weight").alias("order_weight"),
        count("*").alias("order_sellers"),
        F.min("first_item").alias("order_first_item"),
        bit_or(expr("shiftleft(1L, salt)")).alias("salts"),
    )
    used_salts = when(col("salts") == 1, array(zero)).otherwise(
        F.filter(
            sequence(zero, lit(_SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
        )
    )
    delivered_orders = order_totals.join(
        filter_delivered(fact).select("order_id", "payment_value"), "order_id"
    )
    salted_orders = delivered_orders.withColumn("salt", explode(used_salts))

    payment = col("payment_value")
    seller_share = coalesce(
        ratio("weight", "order_weight"), ratio(lit(1), "order_sellers")
    )
    is_first_seller = col("first_item") == col("order_first_item")
    return (
        seller_weights.join(salted_orders, ["order_id", "salt"])
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            count_if(col("order_sellers") > 1).alias("shared_orders"),
            total(payment.cast("double") * seller_share).alias("allocated_gmv"),
            total(when(is_first_seller, payment)).alias("first_seller_gmv"),
        )
    )


def _gmv_desc_order() -> list[Column]:
    return [desc("gmv"), asc("seller_id")]


def _with_seller_state(metrics: DataFrame, sellers: DataFrame) -> DataFrame:
    return metrics.join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
