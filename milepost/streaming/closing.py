"""Windowed aggregation that emits each window once and drops late reports.

Each run uses two streaming queries, regardless of the number of pending deliveries:

* The ingestion query reads new files. It processes their ``delivery=<n>`` partitions in ascending
  order and accepts a report unless an earlier delivery has closed its window. Lateness is computed
  from integer event times, so results depend only on the data and not on when the job runs.
* The aggregation query aggregates the accepted reports in Spark's state store and emits each window
  once the watermark passes it. At end of input, a marker file in the checkpoint directory advances
  the watermark past all remaining windows.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, timestamp_seconds, zeroifnull

from milepost.functions.stream_clock import (
    STREAM_CLOCK,
    StreamClock,
    max_clock_timestamp,
)
from milepost.road import require_integer
from milepost.sources.scratch import cached
from milepost.sources.storage import Location
from milepost.sources.stored import AppendTable, Transform
from milepost.streaming.feed import BatchSink, run_available, state_settings


class FeedEndedError(RuntimeError):
    """Raised when a file arrives after end of input, since all of its reports would be late."""


@dataclass(frozen=True)
class StreamSource:
    """A stream whose ``open`` yields a batch as filtered reports in ``schema``, safe to read twice."""

    stream: DataFrame
    schema: str
    open: Callable[[DataFrame, int], AbstractContextManager[DataFrame]]

    @classmethod
    def of_reports(cls, reports: DataFrame) -> StreamSource:
        """Wrap a stream of already filtered reports with ``delivery`` and ``time_s`` columns."""
        return cls(reports, reports.schema.toDDL(), lambda batch, _: cached(batch))


@dataclass(frozen=True)
class WindowedAggregation:
    """An aggregation whose windows close once event time is ``wait_seconds`` past their end."""

    aggregate: Transform
    seconds: int
    wait_seconds: int = 0

    def __post_init__(self) -> None:
        require_integer("wait_seconds", self.wait_seconds, minimum=0)


def run_windowed_aggregation(
    source: StreamSource,
    aggregation: WindowedAggregation,
    sink: BatchSink,
    checkpoint: str,
    *,
    end_of_input: bool = False,
) -> None:
    """Aggregate the available deliveries and write closed windows to ``sink``.

    All rows of a window reach the sink in one batch. Open windows stay in the checkpoint for the
    next run unless ``end_of_input`` flushes them, after which any new file is rejected.
    """
    spark = source.stream.sparkSession
    state = _CheckpointState(spark, checkpoint, source.schema, aggregation)
    has_ended = state.end_marker.exists()
    if not has_ended:
        run_available(
            source.stream,
            partial(_store_on_time_reports, source, state),
            f"{checkpoint}/intake",
        )
    if end_of_input:
        state.end_marker.write_once("ended")
    watermarked = state.stream().withWatermark(
        STREAM_CLOCK, f"{aggregation.wait_seconds} seconds"
    )
    settings = state_settings(spark) | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "true"
    }
    run_available(
        aggregation.aggregate(watermarked),
        sink,
        f"{checkpoint}/query",
        settings=settings,
    )
    if has_ended:
        _reject_new_files(source.stream, f"{checkpoint}/intake")


class _CheckpointState:
    """State stored alongside Spark's checkpoints: on-time reports, stream clocks and end marker."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        schema: str,
        aggregation: WindowedAggregation,
    ) -> None:
        self._spark = spark
        self._checkpoint = checkpoint
        self._windows = aggregation
        schema_with_clock = f"{schema}, {STREAM_CLOCK} bigint"
        self.admitted = AppendTable(spark, f"{checkpoint}/admitted", schema_with_clock)
        self.end_marker = Location(spark, f"{checkpoint}/end/marker")

    def clock_after(self, batch_id: int) -> StreamClock:
        if batch_id < 0:
            return StreamClock.before_any_report(
                self._windows.seconds, self._windows.wait_seconds
            )
        return StreamClock(**json.loads(self._clock_file(batch_id).read_text()))

    def note_clock(self, clock: StreamClock, batch_id: int) -> None:
        self._clock_file(batch_id).write_once(json.dumps(asdict(clock)))

    def stream(self) -> DataFrame:
        for folder in (self.admitted.path, f"{self._checkpoint}/end"):
            Location(self._spark, folder).make_folder()
        reader = self._spark.readStream.schema(self.admitted.schema)
        reports = reader.parquet(self.admitted.path, recursiveFileLookup=True)
        marker = self._spark.readStream.text(f"{self._checkpoint}/end")
        return reports.withColumn(
            STREAM_CLOCK, timestamp_seconds(STREAM_CLOCK)
        ).unionByName(
            marker.select(max_clock_timestamp().alias(STREAM_CLOCK)),
            allowMissingColumns=True,
        )

    def _clock_file(self, batch_id: int) -> Location:
        return Location(self._spark, f"{self._checkpoint}/clock/{batch_id}")


def _store_on_time_reports(
    source: StreamSource, state: _CheckpointState, batch: DataFrame, batch_id: int
) -> None:
    """Store the batch's on-time reports, each with its stream clock value."""
    clock = previous_clock = state.clock_after(batch_id - 1)
    delivery = zeroifnull("delivery")
    with source.open(batch, batch_id) as reports:
        cutoff_entries = []
        for delivery_id, max_time in sorted(
            reports.groupBy(delivery).agg(F.max("time_s")).collect()
        ):
            cutoff_entries += [lit(delivery_id), lit(clock.open_from).cast("bigint")]
            clock = previous_clock.advanced_to(max(max_time, clock.latest))
        if cutoff_entries:
            on_time_reports = reports.filter(
                col("time_s") >= create_map(*cutoff_entries)[delivery]
            )
            reports_with_clock = on_time_reports.withColumn(
                STREAM_CLOCK, previous_clock.readings_until(clock)
            )
            state.admitted.append(reports_with_clock, batch_id)
    state.note_clock(clock, batch_id)


def _reject_new_files(stream: DataFrame, checkpoint: str) -> None:
    error_message = "this checkpoint's input has ended; start over with a new one"

    def reject_batch(_batch: DataFrame, _batch_id: int) -> None:
        raise FeedEndedError(error_message)

    try:
        run_available(stream, reject_batch, checkpoint)
    except StreamingQueryException as exc:
        if error_message in str(exc):
            raise FeedEndedError(error_message) from None
        raise
