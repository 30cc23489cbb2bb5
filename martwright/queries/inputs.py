"""Helpers for loading query inputs and creating scratch output folders."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.orders import build_order_fact
from martwright.sources.exports import Exports
from martwright.sources.folders import ResultFolder, TableFolder
from martwright.sources.scratch import new_scratch_path
from martwright.sources.warehouse import Warehouse


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table by name."""
    return Exports(spark, data_dir).read(name)


def load_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table as a lazy plan, so Spark can prune unused columns."""
    exports = Exports(spark, data_dir)
    return build_order_fact(exports.read("market_orders"), exports.order_details())


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new scratch path."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_result_folder(spark: SparkSession) -> ResultFolder:
    """Create an empty scratch folder for CSV results and models."""
    return ResultFolder(spark, new_scratch_path(spark, "results"))


def create_table_folder(spark: SparkSession) -> TableFolder:
    """Create an empty scratch folder for Parquet tables."""
    return TableFolder(spark, new_scratch_path(spark, "tables"))
