"""Raw marketplace exports: a directory with one Parquet or CSV dataset per table."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import MissingDataError, SchemaError, require_columns
from martwright.session import run_concurrently
from martwright.sources import filesystem
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.schemas import EXPORTS, WAREHOUSE_INPUTS, to_ddl

FORMATS = ("csv", "parquet")
DEFAULT_PATTERN = "{table}.{format}"
DETAIL_TABLES = ("customers", "order_items", "order_payments", "order_reviews")

# Other names under which a table is commonly exported.
_TABLE_ALIASES = {"market_orders": ("orders",)}


class OrderDetails(NamedTuple):
    """The tables joined to orders to build the order fact table."""

    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame


@dataclass(frozen=True)
class Exports:
    """Read-only access to a directory of raw tables, each with its declared schema.

    `pattern` is the template for a table's file or directory name.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    pattern: str = DEFAULT_PATTERN

    def has(self, table: str) -> bool:
        """Return whether an export exists for the table."""
        return any(
            filesystem.exists(self.spark, path) for path in self._candidates(table)
        )

    def path(self, table: str) -> str:
        """Return the table's path, or raise `MissingDataError` if it does not exist."""
        candidates = self._candidates(table)
        for candidate in candidates:
            if filesystem.exists(self.spark, candidate):
                return candidate
        raise MissingDataError(f"raw table {table} is missing: {candidates[0]}")

    def stamp(self, tables: Iterable[str]) -> str:
        """Hash the tables' file paths, sizes and modification times without reading any data."""
        paths = [self.path(table) for table in tables]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return str(
            files_df.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        path, columns = self.path(table), EXPORTS[table]
        if self.file_format == "csv":
            return read_csv(self.spark, path, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(path)

    def read_checked(self, table: str) -> DataFrame:
        """Read a table after validating its files against the declared columns and types."""
        if self.file_format == "parquet":
            actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
            require_columns(actual_types, EXPORTS[table], table)
            for name, expected_type in EXPORTS[table].items():
                if actual_types[name] != expected_type:
                    raise SchemaError(
                        f"{table}.{name} is {actual_types[name]}, not {expected_type}"
                    )
        return self.read(table)

    def warehouse_inputs(self) -> dict[str, DataFrame]:
        """Read and validate the seven warehouse input tables, and return them keyed by name."""
        read_tasks = [partial(self.read_checked, table) for table in WAREHOUSE_INPUTS]
        return dict(zip(WAREHOUSE_INPUTS, run_concurrently(self.spark, read_tasks)))

    def order_details(self) -> OrderDetails:
        """Read the customer, item, payment and review tables."""
        return OrderDetails(*map(self.read, DETAIL_TABLES))

    def to_csv(
        self,
        folder: str,
        tables: Iterable[str] = tuple(WAREHOUSE_INPUTS),
        compress: bool = True,
    ) -> "Exports":
        """Copy tables (the warehouse inputs by default) to CSV and return the new `Exports`.

        Files are gzipped by default because plain text is several times larger than the source.
        """

        def copy_table(table: str) -> None:
            write_csv(
                self.read(table),
                filesystem.join(folder, f"{table}.csv"),
                compress=compress,
            )

        run_concurrently(self.spark, [partial(copy_table, table) for table in tables])
        return Exports(self.spark, folder, "csv")

    def _candidates(self, table: str) -> list[str]:
        return [
            filesystem.join(
                self.folder, self.pattern.format(table=name, format=self.file_format)
            )
            for name in (table, *_TABLE_ALIASES.get(table, ()))
        ]
