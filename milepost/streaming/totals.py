"""Running aggregates that are updated when late reports arrive.

These jobs aggregate in Spark's state store with no watermark and upsert the groups changed by each
batch. State is one small row per location and window, regardless of the number of vehicles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode

from milepost.catalog import query
from milepost.functions.numbers import truncated_mean
from milepost.functions.predicates import in_exit_lane, present
from milepost.functions.times import HOUR, MINUTE, hour_start, sliding_window_starts
from milepost.operators.digests import table_digest
from milepost.operators.settings import (
    distinct_segments,
    reports_in_zones,
    reports_on_watched_segments,
    get_valid_zones,
)
from milepost.operators.windows import count_reports
from milepost.sources.revisable import RevisableTable
from milepost.sources.tables import speed_zones, watched_segments
from milepost.streaming.feed import Feed, run_available, state_settings
from milepost.streaming.ownership import start_or_resume_run
from milepost.streaming.recorded import replay_with_restart


def keep_exit_counts(spark: SparkSession, feed: Feed, table_path: str) -> DataFrame:
    """Maintain and return a table of exit-lane report counts per expressway and hour."""
    start_or_resume_run(spark, feed, {"job": "exit-counts"}, table_path)
    exits = feed.reports(spark).filter(in_exit_lane() & present("time_s", "xway"))
    counts = count_reports(exits, HOUR).select(
        "xway", col("window_start").alias("hour_start"), "first_time", "n_reports"
    )
    return _upsert_changes(counts, ["xway", "hour_start"], feed, table_path)


def keep_sliding_speeds(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    watched: DataFrame,
    window_seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
) -> DataFrame:
    """Maintain and return a table of sliding-window average speeds on the watched segments.

    A run cannot be resumed with different segments, as their windows would miss earlier reports.
    """
    settings = {
        "job": "sliding-speeds",
        "window": window_seconds,
        "slide": slide_seconds,
    }
    settings["segments"] = table_digest(distinct_segments(watched))
    start_or_resume_run(spark, feed, settings, table_path)
    keys = ["xway", "dir", "seg", "window_start"]
    valid_reports = feed.reports(spark).filter(
        present("time_s", "speed", "xway", "dir")
    )
    speeds = (
        reports_on_watched_segments(valid_reports, watched)
        .withColumn(
            "window_start",
            explode(sliding_window_starts(window_seconds, slide_seconds)),
        )
        .groupBy(*keys)
        .agg(count("*").alias("n_reports"), truncated_mean().alias("avg_speed"))
        .withColumn("hour_start", hour_start("window_start"))
    )
    return _upsert_changes(speeds, keys, feed, table_path).drop("hour_start")


def keep_zone_compliance(
    spark: SparkSession, feed: Feed, table_path: str, zones: DataFrame
) -> DataFrame:
    """Maintain and return hourly counts of individual readings above each zone's speed limit.

    A run cannot be resumed with different zones, limits or ranges, as counts would be inconsistent.
    """
    limits = get_valid_zones(zones).select(
        "zone_id", "speed_limit", "start_segment", "end_segment"
    )
    start_or_resume_run(
        spark,
        feed,
        {"job": "zone-compliance", "zones": table_digest(limits)},
        table_path,
    )
    valid_reports = feed.reports(spark).filter(present("time_s", "speed", "xway"))
    totals = (
        reports_in_zones(valid_reports, zones)
        .groupBy("zone_id", "xway", hour_start())
        .agg(
            count("*").alias("n_reports"),
            count_if(col("speed") > col("speed_limit")).alias("n_over"),
            F.max("speed").alias("top_speed"),
        )
    )
    return _upsert_changes(totals, ["zone_id", "xway", "hour_start"], feed, table_path)


def _upsert_changes(
    totals: DataFrame, keys: Sequence[str], feed: Feed, path: str
) -> DataFrame:
    """Upsert changed groups. Rows are full totals rather than deltas, so retries are idempotent."""
    spark = totals.sparkSession
    table = RevisableTable(spark, path, totals.schema.toDDL(), "hour_start")
    run_available(
        totals,
        lambda updates, _: table.upsert(updates, keys),
        feed.checkpoint,
        mode="update",
        settings=state_settings(spark),
    )
    return table.read()


@query
def stream_exit_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming hourly exit-lane counts, updating past hours as late reports arrive."""
    return replay_with_restart(spark, data_dir, keep_exit_counts)


@query
def stream_sliding_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speed per watched segment over five-minute windows sliding every minute."""
    job = partial(keep_sliding_speeds, watched=watched_segments(spark, data_dir))
    return replay_with_restart(spark, data_dir, job)


@query
def stream_zone_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading count, over-limit count and top speed per zone, expressway and hour."""
    job = partial(keep_zone_compliance, zones=speed_zones(spark, data_dir))
    return replay_with_restart(spark, data_dir, job)
