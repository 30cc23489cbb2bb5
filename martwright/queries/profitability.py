"""Category, seller and freight profitability queries."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import categories, freight, kpis, revenue, sellers
from martwright.operators.frames import cast_decimals_to_double
from martwright.plans.profitability import write_profitability_reports
from martwright.queries.inputs import (
    create_result_folder,
    create_warehouse,
    load_order_fact,
    table,
)
from martwright.sources.warehouse import CATEGORY_PROFITABILITY_TABLE, FACT_TABLE


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item revenue, freight and margin per product category, across all order statuses."""
    return cast_decimals_to_double(_load_category_profitability(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue rank and share of total revenue."""
    return cast_decimals_to_double(
        categories.category_ranking(_load_category_profitability(spark, data_dir))
    )


def top_margin_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five categories with the highest margin after freight."""
    return cast_decimals_to_double(
        categories.top_margin_categories(_load_category_profitability(spark, data_dir))
    )


def margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max, mean and min category margin and the count of high-tier sellers in the top 50."""
    top_sellers = sellers.get_top_sellers(load_order_fact(spark, data_dir))
    return kpis.summarise_margins(
        _load_category_profitability(spark, data_dir), top_sellers
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 sellers by delivered GMV, with review score, estimated margin and tier."""
    return cast_decimals_to_double(_load_seller_scorecard(spark, data_dir))


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sellers by GMV, with truncated IDs and formatted metrics."""
    return sellers.build_seller_leaderboard(_load_seller_scorecard(spark, data_dir))


def seller_tiers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all sellers by state and margin tier."""
    fact = load_order_fact(spark, data_dir)
    sellers_df = table(spark, data_dir, "sellers")
    return cast_decimals_to_double(
        sellers.summarise_seller_tiers_by_state(fact, sellers_df)
    )


def seller_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GMV per seller, with growth, moving average and rank within the month."""
    return cast_decimals_to_double(
        revenue.compute_seller_monthly_trend(load_order_fact(spark, data_dir))
    )


def seller_gmv_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's GMV across its sellers and compare with first-seller attribution."""
    fact = load_order_fact(spark, data_dir)
    items = table(spark, data_dir, "order_items")
    return cast_decimals_to_double(sellers.allocate_gmv(fact, items))


def state_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight percentage, order value and delivery time per customer state."""
    return freight.compute_state_freight(load_order_fact(spark, data_dir))


def costliest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by freight as a percentage of order value."""
    return freight.get_top_freight_states(state_freight(spark, data_dir))


def freight_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight percentage and delivery time per lane (seller state to customer state)."""
    items = table(spark, data_dir, "order_items")
    sellers_df = table(spark, data_dir, "sellers")
    return cast_decimals_to_double(
        freight.compute_freight_lanes(
            load_order_fact(spark, data_dir), items, sellers_df
        )
    )


def approx_state_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of delivery time, freight ratio and order value by state."""
    return freight.compute_state_percentiles(load_order_fact(spark, data_dir))


def profitability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four profitability reports from warehouse tables and summarise the output files."""
    warehouse = create_warehouse(spark)
    warehouse.write_all(
        {
            FACT_TABLE: load_order_fact(spark, data_dir),
            CATEGORY_PROFITABILITY_TABLE: _load_category_profitability(spark, data_dir),
            "dim_sellers": table(spark, data_dir, "sellers"),
        }
    )
    return write_profitability_reports(warehouse, create_result_folder(spark))


def _load_category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    items = table(spark, data_dir, "order_items")
    products = table(spark, data_dir, "products")
    return categories.category_profitability(items, products)


def _load_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.build_seller_scorecard(
        load_order_fact(spark, data_dir), table(spark, data_dir, "sellers")
    )
