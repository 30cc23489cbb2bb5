"""File-based streaming sources and helpers for running streaming queries on them."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from martwright.operators.ranking import index_in_partition
from martwright.session import SHUFFLE_PARTITIONS_KEY, compute_task_count
from martwright.sources import filesystem
from martwright.sources.csv_files import (
    READ_OPTIONS,
    cast_to_schema,
    build_parser_schema,
)
from martwright.sources.schemas import Columns, to_ddl
from martwright.streaming.skew import MAX_HOT_KEYS, HotKeys

Sink = Callable[[DataFrame, int], None]

# Polling interval for checking a running stream's new files for hot keys.
WATCH_SECONDS = 10

# Minimum and maximum input bytes per state partition.
_HISTORY_BYTES_PER_PARTITION = (2**20, 256 * 2**20)

# By default, Spark skips files more than a week older than the latest file.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Late rows are never dropped, so no watermark bounds the state and it must be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet or CSV files that arrive atomically in a directory tree.

    Without a trigger `interval`, such as '1 minute', the query processes the available files
    and stops; rerun it to pick up new ones. Each micro-batch reads all pending files unless
    limited by `batch_bytes`. Multiline CSV records are not supported.

    `state_partitions` sets the number of state store partitions. It defaults to a value based on
    the existing input size, or to the core count if there is no input. Each partition adds overhead
    to every micro-batch, and the count is fixed when the query first starts.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    batch_bytes: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    @classmethod
    def replaying(
        cls, history_df: DataFrame, folder: str, num_batches: int = 3
    ) -> "Feed":
        """Write history to a new directory as a backfill feed of about `num_batches` batches."""
        sliced_df = history_df.withColumn("slice", index_in_partition() % num_batches)
        sliced_df.write.partitionBy("slice").parquet(folder)
        spark = history_df.sparkSession
        total_bytes = filesystem.size_in_bytes(spark, folder)
        # Add 25% headroom so that uneven file sizes do not cause an extra batch.
        batch_bytes = total_bytes // num_batches * 5 // 4 + 1
        return cls(spark, folder, batch_bytes=batch_bytes)

    @cached_property
    def partitions(self) -> int:
        """The number of partitions for the state store and lookup tables.

        Always at least 2: with one, Spark 4.1 runs two stateful operators in one task and fails.
        """
        if self.state_partitions:
            return max(2, self.state_partitions)
        if total_bytes := filesystem.size_in_bytes(self.spark, self.folder):
            return max(
                2,
                compute_task_count(
                    self.spark, total_bytes, *_HISTORY_BYTES_PER_PARTITION
                ),
            )
        return max(2, self.spark.sparkContext.defaultParallelism)

    def read(self, columns: Columns) -> DataFrame:
        """Return a streaming DataFrame. CSV files must have exactly these columns, in order."""
        rate_limit_options = (
            {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        )
        return self._load(
            self.spark.readStream.options(
                **rate_limit_options, **_MAX_FILE_AGE_OPTIONS
            ),
            columns,
        )

    def stored(self, columns: Columns, files: list[str] | None = None) -> DataFrame:
        """Read the given files, or all existing files by default, as a batch DataFrame."""
        return self._load(self.spark.read, columns, files)

    def run(self, stream_df: DataFrame, sink: Sink, checkpoint_path: str) -> None:
        """Pass each micro-batch to `sink`, resuming from the checkpoint. Blocks until done."""
        _await_termination(self._start(stream_df, sink, checkpoint_path, "append"))

    def run_stateful(
        self,
        stream_df: DataFrame,
        sink: Sink,
        checkpoint_path: str,
        output_mode: str,
        watcher: "HotKeyWatch | None" = None,
    ) -> None:
        """Like `run`, but for stateful queries that aggregate or deduplicate across batches.

        A query with a trigger interval stops early if `watcher` detects an unsalted hot key.
        """
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_STORE_SETTINGS.items()
        }
        with _override_settings(
            self.spark, {**settings, SHUFFLE_PARTITIONS_KEY: str(self.partitions)}
        ):
            query = self._start(stream_df, sink, checkpoint_path, output_mode)
        _await_termination(query, watcher if self.interval else None)

    def _start(
        self, stream_df: DataFrame, sink: Sink, checkpoint_path: str, mode: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode).foreachBatch(sink).trigger(**trigger)
        )
        return writer.option("checkpointLocation", checkpoint_path).start()

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        columns: Columns,
        files: list[str] | None = None,
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        source = files or self.folder
        if self.file_format != "csv":
            return reader.load(source, self.file_format, to_ddl(columns))
        parsed_df = reader.options(**READ_OPTIONS).csv(
            source, build_parser_schema(columns)
        )
        return cast_to_schema(parsed_df, columns, self.folder)


class HotKeyWatch:
    """Tracks a stream's hot keys. Iterate over it and run the query in the loop body.

    Each file is profiled once, regardless of age. Hot keys are persisted next to the checkpoint,
    so they are still salted after a restart partway through a backlog. When a new hot key appears,
    the running query stops and the next iteration restarts it, retrying the interrupted batch.
    """

    def __init__(
        self, feed: Feed, columns: Columns, checkpoint_path: str, *key_columns: str
    ):
        self._feed = feed
        self._columns = columns
        self._notes = f"{checkpoint_path}_hot_keys"
        try:
            files, hashes = json.loads(filesystem.read_marker(feed.spark, self._notes))
        except json.JSONDecodeError:
            files, hashes = [], {}
        self._measured = set(files)
        self._hashes = {key: hashes.get(key, []) for key in key_columns}
        self._outdated = True

    def __iter__(self) -> Iterator[list[HotKeys]]:
        while self._outdated:
            self.finds_new_keys()
            self._outdated = False
            yield [HotKeys(key, hashes) for key, hashes in self._hashes.items()]

    def finds_new_keys(self) -> bool:
        """Scan newly arrived files for hot keys and return whether the query must restart."""
        current_files = set(self._feed.stored(self._columns).inputFiles())
        if new_files := sorted(
            map(filesystem.literal_path, current_files - self._measured)
        ):
            df = self._feed.stored(self._columns, new_files if self._measured else None)
            for key, known_hashes in self._hashes.items():
                detected_hashes = HotKeys.among(df, key).hashes
                self._outdated |= not set(detected_hashes) <= set(known_hashes)
                self._hashes[key] = list(
                    dict.fromkeys([*detected_hashes, *known_hashes])
                )[: 2 * MAX_HOT_KEYS]
            self._measured = current_files
            state_json = json.dumps([sorted(current_files), self._hashes])
            filesystem.write_marker(self._feed.spark, self._notes, state_json)
        return self._outdated


def _await_termination(
    query: StreamingQuery, watcher: HotKeyWatch | None = None
) -> None:
    try:
        while not query.awaitTermination(WATCH_SECONDS):
            if watcher and watcher.finds_new_keys():
                break
    finally:
        query.stop()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
