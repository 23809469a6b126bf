"""Late data handling: allow a grace period, or capture dropped reports in a separate table."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.catalog import query
from milepost.functions.predicates import in_exit_lane, is_speed_check_reading, present
from milepost.functions.times import HOUR, MINUTE, window_start
from milepost.operators.lateness import get_max_time_per_delivery, with_stream_time
from milepost.operators.windows import count_reports
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.scratch import cached
from milepost.sources.stored import AppendTable
from milepost.streaming.closing import (
    WindowedAggregation,
    StreamSource,
    run_windowed_aggregation,
)
from milepost.streaming.feed import Feed, run_available
from milepost.streaming.ownership import start_or_resume_run
from milepost.streaming.recorded import feed_of_reports, replay_with_restart

DEFAULT_WAIT_SECONDS = 10 * MINUTE

_CLOSED_HOURS_SCHEMA = (
    "hour_start bigint, xway bigint, first_time bigint, n_reports bigint"
)
_LATE_REPORTS_SCHEMA = (
    "report_id bigint, delivery int, xway bigint, vid bigint, time_s bigint, window_end bigint, "
    "stream_time bigint"
)


def keep_closed_hours(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    wait_seconds: int = DEFAULT_WAIT_SECONDS,
) -> DataFrame:
    """Append each hour's exit-lane counts once, after a grace period, and return the table.

    An hourly window closes with the first delivery containing an exit report ``wait_seconds`` past
    its end. Open windows are carried over to the next run.
    """

    def compute_hourly_counts(reports: DataFrame) -> DataFrame:
        return count_reports(reports, HOUR).withColumnRenamed(
            "window_start", "hour_start"
        )

    aggregation = WindowedAggregation(compute_hourly_counts, HOUR, wait_seconds)
    start_or_resume_run(
        spark, feed, {"job": "closed-hours", "wait_seconds": wait_seconds}, table_path
    )
    table = AppendTable(spark, table_path, _CLOSED_HOURS_SCHEMA)
    exits = (
        feed.in_one_batch()
        .reports(spark)
        .filter(in_exit_lane() & present("time_s", "xway"))
    )
    source = StreamSource.of_reports(exits.select("delivery", "time_s", "xway"))
    run_windowed_aggregation(source, aggregation, table.append, feed.checkpoint)
    return table.read()


def keep_late_reports(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    check: SpeedCheck = CONTROLLED_ZONE,
) -> DataFrame:
    """Append the reports that the streaming speeding job drops as late, and return the table.

    Each delivery's maximum event time is stored with the checkpoint. A report is late if a
    lower-numbered delivery has already reached the end of its window.
    """
    start_or_resume_run(
        spark, feed, {"job": "late-reports", **asdict(check)}, table_path
    )
    table = AppendTable(spark, table_path, _LATE_REPORTS_SCHEMA, "delivery")
    max_times_table = AppendTable(
        spark, f"{feed.checkpoint}/clock", "delivery int, latest_time bigint"
    )
    window_end = window_start(check.window_seconds) + check.window_seconds

    def append_late_reports(batch: DataFrame, batch_id: int) -> None:
        max_times_table.append(get_max_time_per_delivery(batch), batch_id)
        enriched = with_stream_time(batch, max_times_table.read()).withColumn(
            "window_end", window_end
        )
        with cached(
            enriched.filter(col("stream_time") >= col("window_end"))
        ) as late_reports:
            table.append_unseen(late_reports, batch_id)

    reports = feed.in_one_batch().reports(spark).filter(is_speed_check_reading(check))
    run_available(reports, append_late_reports, f"{feed.checkpoint}/query")
    return table.read()


@query
def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit-lane counts for closed hourly windows, with ten minutes of allowed lateness."""
    return keep_closed_hours(spark, *feed_of_reports(spark, data_dir))


@query
def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return controlled-zone reports that arrived after their window had closed."""
    return replay_with_restart(spark, data_dir, keep_late_reports)
