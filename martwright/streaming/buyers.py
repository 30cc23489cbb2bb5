"""Streaming jobs that maintain one row per buyer.

State is a fixed set of aggregates per buyer. Each micro-batch writes only buyers with new orders.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.churn.features import LABEL, model_features, with_churn_label
from martwright.operators.churn.model import PROBABILITY_COLUMN, RISK_COLUMN, ChurnModel
from martwright.operators.orders import (
    BUYER_KEY,
    filter_delivered,
    freight_ratio,
    roll_up_items,
    roll_up_payments,
)
from martwright.operators.rfm import DEFAULT_SNAPSHOT, compute_buyer_value
from martwright.sources.schemas import MONEY_TOTAL, ORDERS, TIME
from martwright.streaming.feeds import Feed, HotKeyWatch, Sink
from martwright.streaming.skew import HotKeys, prepared_lookup
from martwright.streaming.tables import StreamTable

_VALUE_COLUMNS = {
    BUYER_KEY: "string",
    "last_order": TIME,
    "frequency": "bigint",
    "monetary": MONEY_TOTAL,
    "recency_days": "bigint",
    "clv_proxy": "double",
    LABEL: "bigint",
}
_SCORE_COLUMNS = {
    BUYER_KEY: "string",
    "recency_days": "bigint",
    "frequency": "bigint",
    "monetary": MONEY_TOTAL,
    "avg_order_value": "double",
    "freight_ratio": "double",
    "clv_proxy": "double",
    PROBABILITY_COLUMN: "double",
    RISK_COLUMN: "string",
}


def customer_value_table(spark: SparkSession, folder: str) -> StreamTable:
    """Return the table maintained by `keep_customer_value`."""
    return StreamTable(spark, folder, _VALUE_COLUMNS, key=BUYER_KEY)


def keep_customer_value(
    orders: Feed,
    customers: DataFrame,
    payments: DataFrame,
    folder: str,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> StreamTable:
    """Maintain each buyer's RFM metrics and churn label as of the snapshot date."""
    table = customer_value_table(orders.spark, folder)

    def compute_value_metrics(orders_df: DataFrame) -> DataFrame:
        return with_churn_label(compute_buyer_value(orders_df, snapshot))

    _maintain_buyer_aggregates(
        orders,
        customers,
        _aggregate_order_payments(payments),
        compute_value_metrics,
        table.add,
        table.checkpoint,
    )
    return table


def churn_score_table(spark: SparkSession, folder: str) -> StreamTable:
    """Return the table maintained by `keep_churn_scores`."""
    return StreamTable(spark, folder, _SCORE_COLUMNS, key=BUYER_KEY)


def keep_churn_scores(
    orders: Feed,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    model_path: str,
    folder: str,
    snapshot: date = DEFAULT_SNAPSHOT,
) -> StreamTable:
    """Rescore buyers with a saved churn model as their orders arrive."""
    model = ChurnModel.load(orders.spark, model_path)
    table = churn_score_table(orders.spark, folder)

    def upsert_scores(changed_buyers_df: DataFrame, batch_id: int) -> None:
        table.add(model.score(changed_buyers_df), batch_id)

    freight_ratios_df = roll_up_items(items).select(
        "order_id", freight_ratio().alias("freight_ratio")
    )
    order_metrics_df = _aggregate_order_payments(payments).join(
        freight_ratios_df, "order_id", "full"
    )
    build_features = partial(model_features, snapshot=snapshot)
    _maintain_buyer_aggregates(
        orders,
        customers,
        order_metrics_df,
        build_features,
        upsert_scores,
        table.checkpoint,
    )
    return table


def _aggregate_order_payments(payments: DataFrame) -> DataFrame:
    return roll_up_payments(payments).select("order_id", "payment_value")


def _maintain_buyer_aggregates(
    orders: Feed,
    customers: DataFrame,
    order_metrics_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    sink: Sink,
    checkpoint_path: str,
) -> None:
    """Aggregate known customers' delivered orders, enriched with buyer keys and order metrics."""
    buyer_keys_df = customers.select("customer_id", BUYER_KEY)
    watcher = HotKeyWatch(orders, ORDERS, checkpoint_path, "customer_id")
    with prepared_lookup(
        order_metrics_df, HotKeys("order_id"), orders.partitions
    ) as metrics_lookup:
        for (hot_customer_keys,) in watcher:
            with prepared_lookup(
                buyer_keys_df, hot_customer_keys, orders.partitions
            ) as buyer_lookup:
                matched_orders_df = buyer_lookup.enrich(
                    filter_delivered(orders.read(ORDERS))
                )
                aggregates_df = aggregate(
                    metrics_lookup.enrich(matched_orders_df, "left")
                )
                orders.run_stateful(
                    aggregates_df, sink, checkpoint_path, "update", watcher
                )
