"""A streaming sink that writes Parquet directories named by micro-batch ID.

After a restart, Spark replays the last uncommitted batch with the same ID and input. The replay
overwrites its own directory, so writes are idempotent and take effect exactly once.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from martwright.operators.frames import create_small_dataframe
from martwright.sources import filesystem
from martwright.sources.folders import conform_to_schema
from martwright.sources.schemas import Columns, to_ddl

_CHANGES = "changes"
_SINCE = "since"
_WHOLE = "whole"
_PART_NAME_PATTERN = re.compile(rf"\d+-(?:{_CHANGES}|{_SINCE}-(?P<first>\d+)|{_WHOLE})")


@dataclass(frozen=True)
class StreamTable:
    """A table stored as its latest snapshot plus later deltas, applied as upserts if `key` is set.

    Each batch writes only its changes. To limit the directories that readers open, a keyed table
    is compacted into a snapshot every `compact_every` batches. An unkeyed table uses tiered
    compaction: that many batches are merged into one directory, that many merged directories into
    one, and so on. Superseded directories are no longer read, and their cleanup is left to the
    storage retention policy.
    """

    spark: SparkSession
    folder: str
    columns: Columns
    key: str | None = None
    compact_every: int = 50

    @property
    def checkpoint(self) -> str:
        """The checkpoint location, stored with the table because their batch IDs must match."""
        return filesystem.join(self.folder, "_checkpoint")

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows or, if the table has a key, upsert them."""
        self._write(df, batch_id, _CHANGES)
        tier_sizes = (
            self.compact_every**level for level in range(batch_id.bit_length() + 1)
        )
        start_id = (
            batch_id
            + 1
            - max(size for size in tier_sizes if (batch_id + 1) % size == 0)
        )
        if start_id == batch_id:
            return
        parts = self._parts(self._name(batch_id, _SINCE))
        if self.key:
            self.replace(self._merge(parts), batch_id)
        else:
            parts_to_compact = [
                part for part in parts if part >= self._name(start_id, _CHANGES)
            ]
            self._write(self._merge(parts_to_compact), batch_id, f"{_SINCE}-{start_id}")

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table's contents by writing the batch as a full snapshot."""
        self._write(df, batch_id, _WHOLE)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current table, or its state just before `before_batch` if given."""
        end = None if before_batch is None else self._name(before_batch, _CHANGES)
        return self._merge(self._parts(end))

    def _write(self, df: DataFrame, batch_id: int, part_type: str) -> None:
        output_df = conform_to_schema(df, self.columns, self.folder).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        path = self._path(self._name(batch_id, part_type))
        output_df.write.parquet(path, mode="overwrite")
        filesystem.mark_complete(self.spark, path)

    def _parts(self, end: str | None = None) -> list[str]:
        """List committed directories sorting before `end`, newest first, back to a snapshot."""
        parts = []
        for name in reversed(filesystem.list_names(self.spark, self.folder)):
            name_match = _PART_NAME_PATTERN.fullmatch(name)
            if not name_match or (end is not None and name >= end):
                continue
            if filesystem.is_complete(self.spark, self._path(name)):
                parts.append(name)
                if name.endswith(_WHOLE):
                    break
                if name_match["first"]:
                    end = self._name(int(name_match["first"]), _CHANGES)
        return parts

    def _merge(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], to_ddl(self.columns))
        reader = self.spark.read.schema(to_ddl({**self.columns, "batch_id": "bigint"}))
        df = reader.parquet(*map(self._path, parts))
        if self.key and len(parts) > 1:
            values = struct(*[name for name in self.columns if name != self.key])
            latest_df = df.groupBy(self.key).agg(
                max_by(values, "batch_id").alias("latest")
            )
            df = latest_df.select(self.key, "latest.*")
        return df.select(*self.columns)

    def _path(self, name: str) -> str:
        return filesystem.join(self.folder, name)

    @staticmethod
    def _name(batch_id: int, part_type: str) -> str:
        return f"{batch_id:012d}-{part_type}"
