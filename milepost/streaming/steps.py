"""Queries that demonstrate the individual steps of the streaming jobs on recorded data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.catalog import query
from milepost.functions.predicates import (
    has_vehicle_speed,
    in_exit_lane,
    is_speed_check_reading,
    on_segment,
    present,
)
from milepost.functions.stream_clock import clock_window
from milepost.functions.times import HOUR, event_timestamp
from milepost.operators.windows import count_reports, fastest_vehicles, vehicle_averages
from milepost.road import CONTROLLED_ZONE, MONITORED_SEGMENT
from milepost.sources.stored import AppendTable
from milepost.streaming.closing import (
    WindowedAggregation,
    StreamSource,
    run_windowed_aggregation,
)
from milepost.streaming.feed import run_available
from milepost.streaming.recorded import feed_of_reports

_COUNTS_SCHEMA = "window_start bigint, xway bigint, first_time bigint, n_reports bigint"
_AVERAGES_SCHEMA = "window_start bigint, xway bigint, vid bigint, avg_speed int"


def _make_count_aggregation(
    seconds: int, keys: Sequence[str] = ("xway",)
) -> WindowedAggregation:
    return WindowedAggregation(
        partial(count_reports, seconds=seconds, keys=keys), seconds
    )


_count_by_hour = _make_count_aggregation(HOUR)
_count_by_check_window = _make_count_aggregation(CONTROLLED_ZONE.window_seconds)
_average_by_hour = WindowedAggregation(partial(vehicle_averages, seconds=HOUR), HOUR)


@query
def stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's event timestamp, which is independent of its delivery."""
    feed, output_path = feed_of_reports(spark, data_dir)
    event_times = feed.reports(spark).select(
        "report_id", "delivery", event_timestamp().alias("event_ts")
    )
    table = AppendTable(spark, output_path, event_times.schema.toDDL())
    run_available(event_times, table.append, feed.checkpoint)
    return table.read()


@query
def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit-lane counts for hours the watermark has passed; only exit reports advance it."""
    return _WindowedReplay(
        spark, data_dir, in_exit_lane(), _count_by_hour, _COUNTS_SCHEMA
    ).run()


@query
def stream_tumble_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time reports from all lanes per hourly tumbling window and expressway."""
    return _WindowedReplay(
        spark, data_dir, lit(True), _count_by_hour, _COUNTS_SCHEMA
    ).run(end_of_input=True)


@query
def stream_tumble_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time controlled-zone reports per speed-check window and expressway."""
    predicate = is_speed_check_reading(CONTROLLED_ZONE)
    return _WindowedReplay(
        spark, data_dir, predicate, _count_by_check_window, _COUNTS_SCHEMA
    ).run(end_of_input=True)


@query
def stream_chained_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest vehicle per hour and expressway by chaining two windowed aggregations."""

    def get_fastest_by_hour(reports: DataFrame) -> DataFrame:
        group_keys = [clock_window(HOUR, "window"), "window_start", "xway"]
        return fastest_vehicles(vehicle_averages(reports, HOUR), group_keys)

    aggregation = WindowedAggregation(get_fastest_by_hour, HOUR)
    replay = _WindowedReplay(
        spark, data_dir, _on_monitored_segment(), aggregation, _AVERAGES_SCHEMA
    )
    return replay.run(end_of_input=True)


@query
def stream_final_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each vehicle's final hourly average speed once, omitting windows that are still open."""
    return _WindowedReplay(
        spark, data_dir, _on_monitored_segment(), _average_by_hour, _AVERAGES_SCHEMA
    ).run()


@query
def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count controlled-zone reports per window and delivery, dropping those for closed windows."""
    count_by_delivery = _make_count_aggregation(
        CONTROLLED_ZONE.window_seconds, keys=["delivery"]
    )
    schema = "window_start bigint, delivery int, n_reports bigint"
    replay = _WindowedReplay(
        spark,
        data_dir,
        is_speed_check_reading(CONTROLLED_ZONE),
        count_by_delivery,
        schema,
    )
    return replay.run(end_of_input=True)


@query
def stream_end_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the hourly exit-lane counts emitted by the end-of-input flush."""
    replay = _WindowedReplay(
        spark, data_dir, in_exit_lane(), _count_by_hour, _COUNTS_SCHEMA
    )
    replay.run()
    return replay.run("flushed", end_of_input=True)


def _on_monitored_segment() -> Column:
    return on_segment(MONITORED_SEGMENT) & has_vehicle_speed()


class _WindowedReplay:
    """Replays recorded reports matching ``keep`` through a windowed aggregation, by delivery."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        keep: Column,
        aggregation: WindowedAggregation,
        schema: str,
    ) -> None:
        self._spark = spark
        self._windows = aggregation
        self._schema = schema
        self._feed, self._output = feed_of_reports(spark, data_dir)
        self._keep = keep & present("time_s", "xway")

    def run(
        self, table_name: str = "closed", *, end_of_input: bool = False
    ) -> DataFrame:
        """Process the pending deliveries and return the closed windows."""
        table = AppendTable(self._spark, f"{self._output}/{table_name}", self._schema)
        source = StreamSource.of_reports(
            self._feed.reports(self._spark).filter(self._keep)
        )
        run_windowed_aggregation(
            source,
            self._windows,
            table.append,
            self._feed.checkpoint,
            end_of_input=end_of_input,
        )
        return table.read()
