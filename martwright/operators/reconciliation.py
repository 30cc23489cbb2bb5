"""Reconcile order items against payments.

Items and payments are unioned and aggregated per order together. This takes one fewer shuffle than
joining their totals and needs no outer join for orders that are missing either side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when, zeroifnull

from martwright.functions.numeric import total
from martwright.operators.categories import CATEGORY
from martwright.operators.frames import union_all
from martwright.operators.orders import DELIVERED

TOLERANCE = "0.01"


def reconcile_revenue(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build a revenue bridge from the category report to delivered GMV; steps 1-8 sum to step 9."""
    item_amounts = items.join(
        products.select("product_id", CATEGORY), "product_id", "left"
    ).select(
        "order_id",
        "price",
        "freight_value",
        when(col(CATEGORY).isNotNull(), col("price")).alias("categorised"),
    )
    amount_columns = ("price", "freight_value", "categorised", "payment_value")
    order_totals = (
        union_all([item_amounts, payments.select("order_id", "payment_value")])
        .groupBy("order_id")
        .agg(*[total(name).alias(name) for name in amount_columns])
    )
    known_customers = customers.select("customer_id", lit(True).alias("has_customer"))
    enriched_orders = orders.join(known_customers, "customer_id", "left")

    price, freight, categorised, paid = map(col, amount_columns)
    status = col("order_status")
    difference = paid - price - freight
    in_gmv = (status == DELIVERED) & col("has_customer")
    steps = {
        "category_revenue": categorised,
        "uncategorised": price - categorised,
        "unknown_order": when(status.isNull(), -price),
        "not_delivered": when(status != DELIVERED, -price),
        "unknown_customer": when(
            (status == DELIVERED) & col("has_customer").isNull(), -price
        ),
        "freight": when(in_gmv, freight),
        "overpaid": when(in_gmv & (difference > 0), difference),
        "underpaid": when(in_gmv & (difference < 0), difference),
        "delivered_gmv": when(in_gmv, paid),
    }
    step_totals = order_totals.join(enriched_orders, "order_id", "left").agg(
        *[total(amount).alias(step) for step, amount in steps.items()]
    )
    step_no = array_position(lit(list(steps)), col("step")).alias("step_no")
    return step_totals.unpivot([], list(steps), "step", "amount").select(
        step_no, "step", "amount"
    )


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Find orders whose payments differ from item prices plus freight by more than a cent.

    `explained_by_repeats` is true if deduplicating item and payment rows resolves the mismatch.
    """
    item_total = zeroifnull("price") + zeroifnull("freight_value")
    amount_dfs = [
        _count_row_occurrences(items, "order_item_id", "price", "freight_value").select(
            "order_id",
            (item_total * col("count")).alias("due"),
            (-item_total).alias("once"),
        ),
        _count_row_occurrences(payments, "payment_sequential", "payment_value").select(
            "order_id",
            (zeroifnull("payment_value") * col("count")).alias("paid"),
            col("payment_value").alias("once"),
        ),
    ]
    order_totals = (
        union_all(amount_dfs)
        .groupBy("order_id")
        .agg(
            F.sum("due").alias("due"),
            F.sum("paid").alias("paid"),
            total("once").alias("gap_without_repeats"),
        )
    )

    tolerance = lit(TOLERANCE).cast("decimal(3,2)")
    difference = zeroifnull("paid") - zeroifnull("due")
    mismatch_type = (
        when(col("due").isNull(), "no_items")
        .when(col("paid").isNull(), "no_payments")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        order_totals.filter(F.abs(difference) > tolerance)
        .join(orders, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            zeroifnull("due").alias("amount_due"),
            zeroifnull("paid").alias("amount_paid"),
            difference.alias("difference"),
            mismatch_type.alias("kind"),
            (F.abs("gap_without_repeats") <= tolerance).alias("explained_by_repeats"),
        )
    )


def _count_row_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy("order_id", *columns).count()
