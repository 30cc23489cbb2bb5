"""Data quality rules for referential integrity, duplicates and invalid values in the raw tables.

All rules for a table are evaluated in a single pass. Cross-table and duplicate checks rely on one
earlier pass that reads only key columns.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from martwright.operators.frames import union_all
from martwright.operators.orders import DELIVERED, PURCHASED_AT_COLUMN
from martwright.sources.scratch import materialise

DUPLICATE_FLAG = "repeated"

# Each table's row key within an order; rows with the same order ID and row key are duplicates.
_ROW_KEYS = {
    "market_orders": "order_id",
    "order_items": "order_item_id",
    "order_payments": "payment_sequential",
    "order_reviews": "review_id",
}


class TableChecks(NamedTuple):
    """A table's rows enriched with validation flags, and the failure condition for each rule."""

    rows: DataFrame
    rules: dict[str, Column]


def build_table_checks(tables: Mapping[str, DataFrame]) -> dict[str, TableChecks]:
    """Build validation checks from the seven raw tables, keyed by name. Rules are independent."""
    order_flags = materialise(_find_missing_or_duplicate_orders(tables))

    def with_order_flags(name: str) -> DataFrame:
        return tables[name].join(order_flags, "order_id", "left")

    def with_reference_flag(df: DataFrame, name: str, join_key: str) -> DataFrame:
        return df.join(
            tables[name].select(join_key, lit(True).alias(f"in_{name}")),
            join_key,
            "left",
        )

    delivered_at = col("order_delivered_customer_date")
    score = col("review_score")
    items = with_reference_flag(
        with_order_flags("order_items"), "products", "product_id"
    )
    return {
        "market_orders": TableChecks(
            with_reference_flag(
                with_order_flags("market_orders"), "customers", "customer_id"
            ),
            {
                "unknown_customer": isnull("in_customers"),
                "no_items": col("lacks_order_items"),
                "no_payments": col("lacks_order_payments"),
                "delivered_before_purchase": delivered_at < col(PURCHASED_AT_COLUMN),
                "delivered_without_date": (col("order_status") == DELIVERED)
                & delivered_at.isNull(),
            },
        ),
        "order_items": TableChecks(
            with_reference_flag(items, "sellers", "seller_id"),
            {
                "unknown_order": col("lacks_market_orders"),
                "unknown_product": isnull("in_products"),
                "unknown_seller": isnull("in_sellers"),
                "bad_amount": _is_invalid_amount("price")
                | _is_invalid_amount("freight_value"),
                DUPLICATE_FLAG: col("repeats_order_items"),
            },
        ),
        "order_payments": TableChecks(
            with_order_flags("order_payments"),
            {
                "unknown_order": col("lacks_market_orders"),
                "bad_amount": _is_invalid_amount("payment_value"),
                DUPLICATE_FLAG: col("repeats_order_payments"),
            },
        ),
        "order_reviews": TableChecks(
            with_order_flags("order_reviews"),
            {
                "unknown_order": col("lacks_market_orders"),
                "bad_score": score.isNull() | ~score.between(1, 5),
                DUPLICATE_FLAG: col("repeats_order_reviews"),
            },
        ),
        "products": TableChecks(
            tables["products"], {"no_category": isnull("product_category_name")}
        ),
        "customers": TableChecks(
            tables["customers"], {"no_state": isnull("customer_state")}
        ),
    }


def failing_rows(
    tables: Mapping[str, DataFrame], checks: Mapping[str, TableChecks]
) -> DataFrame:
    """Return each distinct failing row as JSON, with its table name and failed rule.

    `failures` counts the row's occurrences; the duplicate rule excludes the first occurrence.
    """

    def find_violations(
        table: str, df: DataFrame, rules: dict[str, Column]
    ) -> DataFrame:
        failed_rules = array_compact(
            array(*[when(condition, rule) for rule, condition in rules.items()])
        )
        record = to_json(struct(*tables[table].columns), {"ignoreNullFields": "false"})
        return df.filter(greatest(lit(False), *rules.values())).select(
            lit(table).alias("table_name"),
            explode(failed_rules).alias("rule"),
            record.alias("record"),
        )

    violations = union_all(
        find_violations(table, *table_checks) for table, table_checks in checks.items()
    )
    failure_count = (count("*") - (col("rule") == DUPLICATE_FLAG).cast("long")).alias(
        "failures"
    )
    return (
        violations.groupBy(*violations.columns)
        .agg(failure_count)
        .filter(col("failures") > 0)
    )


def validation_report(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, TableChecks],
    violations: DataFrame,
) -> DataFrame:
    """Count checked and failed rows per rule, including rules with no failures."""
    checked_counts = union_all(
        tables[table]
        .agg(count("*").alias("rows_checked"))
        .select(
            lit(table).alias("table_name"), explode(lit(list(rules))).alias("rule"), "*"
        )
        for table, (_, rules) in checks.items()
    )
    return (
        union_all([checked_counts, violations.drop("record")])
        .groupBy("table_name", "rule")
        .agg(
            F.max("rows_checked").alias("rows_checked"),
            zeroifnull(F.sum("failures")).alias("rows_failed"),
        )
    )


def _find_missing_or_duplicate_orders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flag order IDs that have duplicate row keys or are missing from a table other than reviews."""
    keys = union_all(
        tables[name].selectExpr(
            "order_id", f"{source_id} AS source", f"string({key}) AS row_key"
        )
        for source_id, (name, key) in enumerate(_ROW_KEYS.items())
    )
    flags = {}
    for source_id, name in enumerate(_ROW_KEYS):
        is_from_table = col("source") == source_id
        flags[f"repeats_{name}"] = bool_or(is_from_table & (col("count") > 1))
        if name != "order_reviews":
            flags[f"lacks_{name}"] = ~bool_or(is_from_table)
    by_order = keys.groupBy(*keys.columns).count().groupBy("order_id")
    order_flags = by_order.agg(*[flag.alias(name) for name, flag in flags.items()])
    return order_flags.filter(greatest(*flags))


def _is_invalid_amount(name: str) -> Column:
    return col(name).isNull() | (col(name) < 0)
