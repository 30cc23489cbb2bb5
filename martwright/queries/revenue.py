"""Order and revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import kpis, reconciliation, revenue
from martwright.operators.frames import cast_decimals_to_double
from martwright.operators.orders import filter_delivered
from martwright.operators.rfm import DEFAULT_SNAPSHOT, compute_buyer_value
from martwright.queries.inputs import load_order_fact, table


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered or shipped orders with customer details and item, payment and review metrics."""
    return cast_decimals_to_double(load_order_fact(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders, buyers and GMV per month, with growth and a moving average."""
    return cast_decimals_to_double(
        revenue.build_monthly_revenue(load_order_fact(spark, data_dir))
    )


def growth_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify month-over-month GMV growth as positive or negative."""
    return revenue.classify_growth_direction(
        revenue.build_monthly_revenue(load_order_fact(spark, data_dir))
    )


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year order and GMV growth, like-for-like growth and CAGR since the first year."""
    monthly_totals = revenue.compute_monthly_totals(load_order_fact(spark, data_dir))
    return cast_decimals_to_double(revenue.compute_annual_growth(monthly_totals))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total GMV, order count, buyer count and repeat purchase rate."""
    buyers = compute_buyer_value(
        filter_delivered(load_order_fact(spark, data_dir)), DEFAULT_SNAPSHOT
    )
    return cast_decimals_to_double(kpis.compute_overview_kpis(buyers))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the category report's revenue to delivered GMV, with one row per step."""
    table_names = (
        "market_orders",
        "customers",
        "order_items",
        "order_payments",
        "products",
    )
    tables = [table(spark, data_dir, name) for name in table_names]
    return cast_decimals_to_double(reconciliation.reconcile_revenue(*tables))


def payment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments differ from price plus freight; flag those explained by duplicates."""
    table_names = ("market_orders", "order_items", "order_payments")
    tables = [table(spark, data_dir, name) for name in table_names]
    return cast_decimals_to_double(reconciliation.find_payment_mismatches(*tables))
