"""Build fact rows incrementally, at a cost that scales with the batch, not the full dataset."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.operators.orders import join_order_fact, build_order_rollups
from martwright.session import run_concurrently
from martwright.sources import filesystem
from martwright.sources.exports import OrderDetails
from martwright.sources.keyed_tables import KeyedTable, compute_bucket_count
from martwright.sources.schemas import ORDER_FACT

_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_unique_id",
    "customer_state",
    "customer_city",
)
_ROLLUP_COLUMNS = (
    "order_id",
    "item_count",
    "total_price",
    "total_freight",
    "seller_id",
    "payment_value",
    "payment_type",
    "installments",
    "avg_review_score",
)


@dataclass(frozen=True)
class PreparedDetails:
    """Precomputed lookup tables of customers and per-order rollups, bucketed by key."""

    customers: KeyedTable
    roll_ups: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "PreparedDetails":
        """Open the tables that `prepare` wrote to `folder`."""

        def open_table(columns: tuple[str, ...]) -> KeyedTable:
            key = columns[0]
            schema = {name: ORDER_FACT[name] for name in columns}
            return KeyedTable(spark, filesystem.join(folder, f"by_{key}"), key, schema)

        return cls(open_table(_CUSTOMER_COLUMNS), open_table(_ROLLUP_COLUMNS))

    @classmethod
    def prepare(cls, details: OrderDetails, folder: str) -> "PreparedDetails":
        """Write customers and per-order rollups to `folder`, overwriting any existing tables."""
        spark = details.customers.sparkSession
        prepared = cls.at(spark, folder)
        num_buckets = compute_bucket_count(details.payments.count())
        # A union preserves the rollups' co-partitioning, which chained full outer joins would lose.
        agg_exprs = [F.max(name).alias(name) for name in _ROLLUP_COLUMNS[1:]]
        rollups = (
            union_all(build_order_rollups(details)).groupBy("order_id").agg(*agg_exprs)
        )
        writes = [(prepared.customers, details.customers), (prepared.roll_ups, rollups)]
        run_concurrently(
            spark, [partial(table.replace, df, num_buckets) for table, df in writes]
        )
        return prepared

    def fact_rows(self, orders: DataFrame) -> DataFrame:
        """Build the fact rows for a batch of orders."""
        customers = self.customers.candidates(orders)
        rollups = self.roll_ups.candidates(orders)
        return join_order_fact(orders, customers, rollups)
