"""A file-based streaming source and helpers for running queries over the available data."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from milepost.sources.storage import Location
from milepost.sources.tables import POSITION_REPORTS_SCHEMA
from milepost.sources.text import LINES_SCHEMA, read_lines

BatchSink = Callable[[DataFrame, int], None]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_CHARS_PATTERN = r"[\\*?\[\]{}]"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """An input directory and the checkpoint that tracks one job's progress through it.

    Files are either all directly in ``folder`` or all in its ``delivery=<n>`` partitions. A
    checkpoint is tied to one run's settings and outputs; use a new checkpoint to start over.
    ``max_bytes_per_batch`` splits a backlog into micro-batches, for order-independent jobs.
    ``deliveries`` restricts a run to the given delivery partitions.
    """

    folder: str
    checkpoint: str
    max_bytes_per_batch: int | None = None
    deliveries: tuple[int, ...] = ()

    def files(self, spark: SparkSession) -> DataFrame:
        """Return a stream with one ``path`` row per text file; see :meth:`lines_of`."""
        return (
            self._reader(spark)
            .load(self._path(), "binaryFile", _BINARY_FILE_SCHEMA)
            .select("path")
        )

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Read the lines of one micro-batch of :meth:`files`, exactly as the batch jobs do."""
        spark = files.sparkSession
        paths = [
            re.sub(_GLOB_CHARS_PATTERN, r"\\\g<0>", row.path) for row in files.collect()
        ]
        if not paths:
            return spark.createDataFrame([], LINES_SCHEMA).limit(0)
        return read_lines(spark.read.option("basePath", self.folder), paths)

    def reports(self, spark: SparkSession) -> DataFrame:
        """Read the feed's Parquet files as a stream of typed reports."""
        return self._reader(spark).schema(POSITION_REPORTS_SCHEMA).parquet(self._path())

    def arrived(self, spark: SparkSession) -> list[int]:
        """Return the delivery IDs available to this run, in ascending order."""
        existing_ids = Location(spark, self.folder).numbered_folders("delivery")
        return [
            delivery
            for delivery in existing_ids
            if not self.deliveries or delivery in self.deliveries
        ]

    def in_one_batch(self) -> Feed:
        """Return a copy with no batch size limit, so no delivery is split across batches."""
        return replace(self, max_bytes_per_batch=None)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark ignores a file that is a week older than the newest one.
        reader = spark.readStream.options(basePath=self.folder, maxFileAge="36500d")
        if self.max_bytes_per_batch is not None:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader

    def _path(self) -> str:
        if not self.deliveries:
            return self.folder
        return f"{self.folder}/delivery={{{','.join(map(str, self.deliveries))}}}"


def run_available(
    stream: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    *,
    mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Write all data that has arrived since the last checkpoint to ``sink``, then stop.

    After a failure Spark retries with the same rows and batch ID, so the sink must be
    idempotent. ``settings`` apply to this query only.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    with _override_session_settings(spark, settings or {}):
        streaming_query = writer.option("checkpointLocation", checkpoint).start()
    try:
        streaming_query.awaitTermination()
    finally:
        streaming_query.stop()


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep state off-heap in RocksDB, unless the session sets a provider."""
    return {
        _STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    }


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings while a query starts and takes its own copy."""
    with _query_start_lock:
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
