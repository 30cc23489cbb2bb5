"""The warehouse: an order fact table, three marts and three dimensions as plain Parquet tables."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from martwright.sources import filesystem
from martwright.sources.folders import (
    TableFolder,
    conform_to_schema,
    create_table_writer,
)
from martwright.sources.keyed_tables import KeyedTable, compute_bucket_count
from martwright.sources.schemas import ORDER_FACT, ORDER_UPDATES, WAREHOUSE_TABLES

FACT_TABLE = "fact_orders"
RFM_TABLE = "rfm_segments"
MONTHLY_REVENUE_TABLE = "fct_monthly_revenue"
CATEGORY_PROFITABILITY_TABLE = "fct_category_profitability"
HISTORY_TABLE = "order_history"
SUPERSEDED_MONTHS_TABLE = "superseded_months"

_MONTH_COLUMN = "order_month"
_MONTH_INDEX = "_order_months"
_PENDING_MARKER = "_PENDING"


class Warehouse(TableFolder):
    """Warehouse tables, with the fact partitioned by purchase month to prune reads and updates.

    Only one job may write to a warehouse at a time.
    """

    declared = WAREHOUSE_TABLES

    def is_complete(self, name: str) -> bool:
        """Return whether a table was fully written and has no pending partition overwrite."""
        return super().is_complete(name) and not (
            name == FACT_TABLE and self.has_pending()
        )

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name, df in self.read_all().items():
            df.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement against the warehouse tables."""
        self.register_views()
        return self.spark.sql(statement)

    def history(self) -> KeyedTable:
        """Return the history table of all merged order updates."""
        return KeyedTable(
            self.spark, self.path(HISTORY_TABLE), "order_id", ORDER_UPDATES
        )

    def month_index(self) -> KeyedTable:
        """Return the index mapping each order to its current and previous month partitions.

        It is built on first use and stored under the fact table, so a rebuild invalidates it.
        """
        index_path = filesystem.join(self.path(FACT_TABLE), _MONTH_INDEX)
        index = KeyedTable(
            self.spark,
            index_path,
            "order_id",
            {"order_id": "string", _MONTH_COLUMN: "string"},
        )
        if not index.buckets():
            fact_df = self.read(FACT_TABLE)
            index.replace(fact_df, compute_bucket_count(fact_df.count()))
        return index

    def replace_fact_months(self, rows: DataFrame, months: Sequence[str]) -> None:
        """Overwrite the given month partitions with `rows`, leaving other partitions untouched.

        Rows are written once to a staging directory, then moved into place partition by partition.
        A pending marker tracks the staged data so an interrupted overwrite can be resumed. Old
        files are archived in `superseded_months`, subject to the storage retention policy.

        This method does not shuffle. Use `repartition_by_month` if rows are not clustered by month.
        """
        with filesystem.staging_folder(self.spark, self.folder) as staging_dir:
            _write_by_month(
                conform_to_schema(rows, ORDER_FACT, FACT_TABLE), staging_dir
            )
            staged_names = filesystem.list_names(self.spark, staging_dir)
            partition_has_data = {
                name: name in staged_names
                for name in (f"{_MONTH_COLUMN}={month}" for month in months)
            }
            manifest = {
                "staged": staging_dir.rpartition("/")[2],
                "filled": partition_has_data,
            }
            filesystem.write_marker(self.spark, self._marker(), json.dumps(manifest))
            self.finish_pending()

    def has_pending(self) -> bool:
        """Return whether a partition overwrite is in progress or was interrupted."""
        return self._pending() is not None

    def finish_pending(self) -> None:
        """Complete a pending overwrite by moving the remaining staged partitions into place."""
        manifest = self._pending()
        if not manifest:
            return
        for partition, has_data in manifest["filled"].items():
            target_path = filesystem.join(self.path(FACT_TABLE), partition)
            staged_path = filesystem.join(self.path(manifest["staged"]), partition)
            if has_data and not filesystem.exists(self.spark, staged_path):
                continue
            if filesystem.exists(self.spark, target_path):
                archive_path = filesystem.join(
                    self.path(SUPERSEDED_MONTHS_TABLE), partition, uuid.uuid4().hex
                )
                filesystem.move(self.spark, target_path, archive_path)
            if has_data:
                filesystem.move(self.spark, staged_path, target_path)
        filesystem.write_marker(self.spark, self._marker())

    def _write(self, name: str, rows: DataFrame) -> None:
        if name == FACT_TABLE:
            _write_by_month(repartition_by_month(rows), self.target(name))
        else:
            super()._write(name, rows)

    def _marker(self) -> str:
        return filesystem.join(self.path(FACT_TABLE), _PENDING_MARKER)

    def _pending(self) -> dict | None:
        try:
            return json.loads(filesystem.read_marker(self.spark, self._marker()))
        except json.JSONDecodeError:
            # The marker is empty, or its write was interrupted before any partition was moved.
            return None


def repartition_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance fact rows by month for well-sized files, splitting skewed months across tasks."""
    return rows.hint("rebalance", _MONTH_COLUMN)


def _write_by_month(rows: DataFrame, path: str) -> None:
    writer = create_table_writer(rows).option("partitionOverwriteMode", "static")
    writer.partitionBy(_MONTH_COLUMN).parquet(path, mode="overwrite")
