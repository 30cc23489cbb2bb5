"""Directories of named datasets: Parquet tables, and CSV results for users and downstream tools."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from martwright.errors import ForeignFilesError, MissingDataError, require_columns
from martwright.session import run_concurrently
from martwright.sources import filesystem
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.schemas import RESULT_FILES, Columns, to_ddl

# Matches Spark output: markers, checksums, part files, partitions and saved model directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"[._].*|part-.*|\w+=.*|metadata|stages")


@dataclass(frozen=True)
class DatasetFolder(ABC):
    """A directory with one subdirectory per dataset. Writes never modify sibling paths.

    A dataset is readable only once it has a `_SUCCESS` marker. A write overwrites previous
    output with the same name, but refuses to overwrite unrelated files.
    """

    spark: SparkSession
    folder: str

    declared: ClassVar[Mapping[str, Columns]] = {}

    def path(self, name: str) -> str:
        """Return the path of a dataset."""
        return filesystem.join(self.folder, name)

    def target(self, name: str) -> str:
        """Return the output path for a dataset or model, raising if it holds non-Spark files."""
        path = self.path(name)
        for entry in filesystem.list_names(self.spark, path):
            if not _SPARK_OUTPUT_PATTERN.fullmatch(entry):
                raise ForeignFilesError(f"will not replace {path}, which holds {entry}")
        return path

    def is_complete(self, name: str) -> bool:
        """Return whether a dataset exists and was fully written."""
        return filesystem.is_complete(self.spark, self.path(name))

    def read(self, name: str, columns: Columns | None = None) -> DataFrame:
        """Read a dataset with the given or declared schema; raise if it or a column is missing."""
        if not self.is_complete(name):
            raise MissingDataError(
                f"{name} is missing or incomplete: {self.path(name)}"
            )
        return self._read(name, columns or self.declared[name])

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read datasets (all declared ones by default) and return them keyed by name."""
        names = list(self.declared if names is None else names)
        read_tasks = [partial(self.read, name) for name in names]
        return dict(zip(names, run_concurrently(self.spark, read_tasks)))

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a dataset, conforming it to its declared schema if it has one."""
        if name in self.declared:
            df = conform_to_schema(df, self.declared[name], name)
        self._write(name, df)
        filesystem.mark_complete(self.spark, self.path(name))

    def write_all(self, datasets: Mapping[str, DataFrame]) -> None:
        """Overwrite several datasets concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *dataset) for dataset in datasets.items()]
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and read it back from storage."""
        self.write(name, df)
        return self.read(name, self.declared.get(name) or dict(df.dtypes))

    @abstractmethod
    def _read(self, name: str, columns: Columns) -> DataFrame: ...

    @abstractmethod
    def _write(self, name: str, df: DataFrame) -> None: ...


class TableFolder(DatasetFolder):
    """A directory of Parquet tables."""

    def _read(self, name: str, columns: Columns) -> DataFrame:
        try:
            return conform_to_schema(
                self.spark.read.parquet(self.path(name)), columns, name
            )
        except AnalysisException as error:
            # An empty partitioned table has no data files to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.read.schema(to_ddl(columns)).parquet(self.path(name))

    def _write(self, name: str, df: DataFrame) -> None:
        create_table_writer(df).parquet(self.target(name), mode="overwrite")


class ResultFolder(DatasetFolder):
    """A directory of CSV results with headers, and their associated fitted models."""

    declared = RESULT_FILES

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return read_csv(self.spark, self.path(name), columns, keep_empty_text=True)

    def _write(self, name: str, df: DataFrame) -> None:
        write_csv(df, self.target(name), mode="overwrite")


def create_table_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that uses Zstandard unless the session configures a codec.

    These tables consist mostly of random string IDs, which Spark's default, Snappy, can't compress.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def conform_to_schema(df: DataFrame, columns: Columns, source: str) -> DataFrame:
    """Select the declared columns in order and cast them to their declared types."""
    require_columns(df.columns, columns, source)
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        ]
    )
