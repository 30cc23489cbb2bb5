"""Hash-partitioned Parquet tables that prune partitions when looking up a batch of keys."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, lit, pmod, xxhash64

from martwright.operators.frames import create_small_dataframe
from martwright.operators.lookups import bloom_filter_by_keys
from martwright.sources import filesystem
from martwright.sources.folders import conform_to_schema, create_table_writer
from martwright.sources.schemas import Columns, to_ddl

ROWS_PER_BUCKET = 1_000_000

_BUCKET_COLUMN = "key_bucket"
_BUCKETS_MARKER = "_BUCKETS"


def compute_bucket_count(row_count: int) -> int:
    """Return the number of buckets for a table with approximately `row_count` rows."""
    return max(1, math.ceil(row_count / ROWS_PER_BUCKET))


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one partition directory per hash bucket of `key`."""

    spark: SparkSession
    folder: str
    key: str
    columns: Columns

    def buckets(self) -> int:
        """Return the number of buckets, or 0 if the table does not exist."""
        return int(filesystem.read_marker(self.spark, self._marker()) or 0)

    def replace(self, df: DataFrame, num_buckets: int) -> None:
        """Overwrite the table. It is treated as missing until the write completes."""
        self._write(df, num_buckets, "overwrite")
        filesystem.write_marker(self.spark, self._marker(), str(num_buckets))

    def append(self, df: DataFrame, num_buckets: int = 1) -> None:
        """Append rows. `num_buckets` applies only when the table is first created."""
        if not self.buckets():
            filesystem.write_marker(self.spark, self._marker(), str(num_buckets))
        self._write(df, self.buckets(), "append")

    def read(self) -> DataFrame:
        """Read the entire table."""
        names = filesystem.list_names(self.spark, self.folder)
        return self._read([name for name in names if name.startswith(_BUCKET_COLUMN)])

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return rows whose key is in the batch, listing and scanning only the matching buckets."""
        return self.candidates(batch_df).join(
            batch_df.select(self.key).distinct(), self.key, "left_semi"
        )

    def candidates(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the `look_up` rows, for callers that join them to the batch."""
        row_count, bucket_ids = batch_df.agg(
            count("*"), collect_set(self._bucket(self.buckets()))
        ).first()
        pruned_df = self._read(
            [f"{_BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids]
        )
        return bloom_filter_by_keys(pruned_df, batch_df, self.key, row_count)

    def _marker(self) -> str:
        return filesystem.join(self.folder, _BUCKETS_MARKER)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(max(num_buckets, 1)))

    def _write(self, df: DataFrame, num_buckets: int, mode: str) -> None:
        bucketed_df = conform_to_schema(df, self.columns, self.folder).withColumn(
            _BUCKET_COLUMN, self._bucket(num_buckets)
        )
        writer = create_table_writer(
            bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        ).partitionBy(_BUCKET_COLUMN)
        writer.option("partitionOverwriteMode", "static").parquet(self.folder, mode)

    def _read(self, names: list[str]) -> DataFrame:
        requested_paths = [filesystem.join(self.folder, name) for name in names]
        paths = [
            path for path in requested_paths if filesystem.exists(self.spark, path)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], to_ddl(self.columns))
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)
