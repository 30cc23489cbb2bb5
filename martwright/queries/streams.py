"""Streaming jobs that backfill from a stored table and return the output table they maintain."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.churn.features import build_inactivity_features
from martwright.operators.churn.training import train_with_holdout
from martwright.operators.frames import cast_decimals_to_double
from martwright.plans.churn import MODEL
from martwright.queries.inputs import create_result_folder, load_order_fact, table
from martwright.sources.exports import Exports, OrderDetails
from martwright.sources.scratch import new_scratch_path
from martwright.streaming.buyers import keep_churn_scores, keep_customer_value
from martwright.streaming.cohorts import keep_cohort_retention
from martwright.streaming.feeds import Feed
from martwright.streaming.orders import keep_order_fact, keep_order_status
from martwright.streaming.totals import keep_category_margin, keep_monthly_gmv


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming orders to the order fact table."""
    orders = _feed(spark, data_dir, "market_orders")
    details = _load_order_details(spark, data_dir)
    return cast_decimals_to_double(
        keep_order_fact(orders, details, _create_stream_folder(spark)).read()
    )


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each order in the update stream."""
    return keep_order_status(
        _feed(spark, data_dir, "order_updates"), _create_stream_folder(spark)
    ).read()


def stream_monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly delivered GMV from the payment stream, before and after deduplication."""
    payments = _feed(spark, data_dir, "order_payments")
    orders = table(spark, data_dir, "market_orders")
    customers = table(spark, data_dir, "customers")
    return cast_decimals_to_double(
        keep_monthly_gmv(
            payments, orders, customers, _create_stream_folder(spark)
        ).read()
    )


def stream_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue, freight and margin per category from the order item stream."""
    items = _feed(spark, data_dir, "order_items")
    products = table(spark, data_dir, "products")
    return cast_decimals_to_double(
        keep_category_margin(items, products, _create_stream_folder(spark)).read()
    )


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each buyer's RFM metrics and churn label from the order stream."""
    orders = _feed(spark, data_dir, "market_orders")
    details = _load_order_details(spark, data_dir)
    customer_value = keep_customer_value(
        orders, details.customers, details.payments, _create_stream_folder(spark)
    )
    return cast_decimals_to_double(customer_value.read())


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cohort retention from the order stream; a late order can change its buyer's cohort."""
    orders = _feed(spark, data_dir, "market_orders")
    customers = table(spark, data_dir, "customers")
    return keep_cohort_retention(orders, customers, _create_stream_folder(spark)).read()


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default churn model, then rescore each buyer as their orders arrive."""
    model = train_with_holdout(
        build_inactivity_features(load_order_fact(spark, data_dir))
    ).model
    model_path = model.save(create_result_folder(spark), MODEL)
    orders = _feed(spark, data_dir, "market_orders")
    details = _load_order_details(spark, data_dir)
    scores = keep_churn_scores(
        orders,
        details.customers,
        details.items,
        details.payments,
        model_path,
        _create_stream_folder(spark),
    )
    return cast_decimals_to_double(scores.read())


def _feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    return Feed.replaying(
        table(spark, data_dir, name), new_scratch_path(spark, "arrivals")
    )


def _load_order_details(spark: SparkSession, data_dir: str) -> OrderDetails:
    return Exports(spark, data_dir).order_details()


def _create_stream_folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
