"""Streaming per-vehicle tables: fastest vehicles, latest positions and sessions.

Reports are accepted however late they arrive, so a state store could never evict anything. The
stored tables hold the state instead: each micro-batch updates the vehicles it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from milepost.catalog import query
from milepost.functions.numbers import hash_bucket, mean_of_totals
from milepost.functions.predicates import (
    has_vehicle_speed,
    in_exit_lane,
    on_segment,
    present,
)
from milepost.functions.times import HOUR, hour_start
from milepost.operators.runs import merge_runs, is_near_hours
from milepost.operators.tracks import TRACK_ORDER, VEHICLE_KEYS
from milepost.operators.windows import fastest_vehicles, per_window
from milepost.road import MAX_GAP_SECONDS, MONITORED_SEGMENT, require_integer
from milepost.sources.revisable import RevisableTable
from milepost.sources.stored import AppendTable
from milepost.streaming.feed import Feed, run_available
from milepost.streaming.ownership import start_or_resume_run
from milepost.streaming.recorded import replay_with_restart

# Number of vehicle id hash buckets in the positions table. Must not change for an existing table.
POSITION_BUCKETS = 8

_SPEED_TOTALS_SCHEMA = (
    "xway bigint, vid bigint, speed_sum bigint, n_reports bigint, hour_start bigint"
)
_LEADERS_SCHEMA = (
    "xway bigint, hour_start bigint, vid bigint, avg_speed int, n_vehicles bigint"
)
_POSITIONS_SCHEMA = (
    "vid bigint, time_s bigint, xway bigint, dir int, seg int, lane int, speed int, "
    "exited boolean, report_id bigint, bucket int"
)
_SESSIONS_SCHEMA = (
    "xway bigint, vid bigint, start_time bigint, end_time bigint, n_reports bigint, "
    "top_speed int, end_hour bigint"
)


def keep_fastest_vehicles(
    spark: SparkSession, feed: Feed, table_path: str, segment: int = MONITORED_SEGMENT
) -> DataFrame:
    """Update and return the table of each hour's fastest vehicle on a segment.

    Later reports can lower a leader's average, so every vehicle's sum and count are stored next to
    the checkpoint, and the hours affected by a batch are recomputed.
    """
    require_integer("segment", segment)
    start_or_resume_run(
        spark, feed, {"job": "fastest-vehicles", "segment": segment}, table_path
    )
    totals = AppendTable(
        spark, f"{feed.checkpoint}/totals", _SPEED_TOTALS_SCHEMA, "hour_start"
    )
    leaders = RevisableTable(spark, table_path, _LEADERS_SCHEMA, "hour_start")

    def update_leaders(batch: DataFrame, batch_id: int) -> None:
        totals.append(_merge_speed_totals(batch), batch_id)
        hours = leaders.partitions_of(batch)
        averages = _merge_speed_totals(totals.read(hours)).withColumn(
            "avg_speed", mean_of_totals()
        )
        leaders.revise(
            hours, lambda *_: fastest_vehicles(averages, ["xway", "hour_start"])
        )

    reports = feed.reports(spark).filter(on_segment(segment) & has_vehicle_speed())
    speeds = reports.select(
        *VEHICLE_KEYS,
        hour_start(),
        col("speed").alias("speed_sum"),
        lit(1).alias("n_reports"),
    )
    run_available(speeds, update_leaders, f"{feed.checkpoint}/query")
    return leaders.read()


def keep_latest_positions(
    spark: SparkSession, feed: Feed, table_path: str
) -> DataFrame:
    """Upsert each vehicle's latest position and return the table.

    The latest report is chosen by event time, then by arrival order, so a late report never
    overwrites a newer one and replaying a batch is idempotent.
    """
    start_or_resume_run(spark, feed, {"job": "positions"}, table_path)
    table = RevisableTable(spark, table_path, _POSITIONS_SCHEMA, "bucket", keys=["vid"])
    reports = feed.reports(spark).filter(present("time_s", "vid", "xway", "seg"))
    positions = reports.withColumn("bucket", hash_bucket(POSITION_BUCKETS, "vid"))
    run_available(
        positions,
        lambda batch, _: table.merge(batch, _get_latest_positions),
        feed.checkpoint,
    )
    return table.read().drop("report_id", "bucket")


def keep_sessions(
    spark: SparkSession, feed: Feed, table_path: str, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Update and return the table of sessions per vehicle and expressway.

    Reports at most ``max_gap`` apart share a session, and a late report can merge two sessions.
    Sessions are partitioned by end hour. A batch updates its vehicles in the partitions for its own
    hours and in any partition with a session within ``max_gap`` of those hours.
    """
    require_integer("max_gap", max_gap, minimum=0)
    start_or_resume_run(
        spark, feed, {"job": "sessions", "max_gap": max_gap}, table_path
    )
    table = RevisableTable(
        spark, table_path, _SESSIONS_SCHEMA, "end_hour", keys=VEHICLE_KEYS
    )

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        hours = list(table.partitions_of(batch.select(hour_start().alias("end_hour"))))
        if not hours or f"batch-{batch_id}" in table.applied_inputs():
            return
        candidate_hours = [
            hour for hour in table.partitions() if hour + HOUR + max_gap > hours[0]
        ]
        affected_hours = table.partitions_with(
            is_near_hours(hours, max_gap), candidate_hours
        )
        incoming = _build_partial_sessions(batch, max_gap)
        table.revise(
            [*hours, *affected_hours],
            lambda stored, _: _merge_sessions(
                stored.drop("end_hour").unionByName(incoming), max_gap
            ),
            batch,
            inputs=[f"batch-{batch_id}"],
        )

    reports = feed.reports(spark).filter(present("time_s", *VEHICLE_KEYS))
    run_available(reports, upsert_sessions, feed.checkpoint)
    return table.read().drop("end_hour")


def _merge_speed_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*VEHICLE_KEYS, "hour_start").agg(
        F.sum("speed_sum").alias("speed_sum"), F.sum("n_reports").alias("n_reports")
    )


def _get_latest_positions(positions: DataFrame) -> DataFrame:
    latest_report = F.max(struct(*TRACK_ORDER, "xway", "dir", "seg", "lane", "speed"))
    return (
        positions.groupBy("vid", "bucket")
        .agg(latest_report.alias("newest"))
        .select("vid", "bucket", "newest.*")
        .withColumn("exited", coalesce(in_exit_lane(), lit(False)))
    )


def _build_partial_sessions(reports: DataFrame, max_gap: int) -> DataFrame:
    """Pre-aggregate each gap-sized window into a partial session to reduce hot keys early."""
    sessions = per_window(reports, max_gap + 1, *VEHICLE_KEYS).agg(
        F.min("time_s").alias("start_time"),
        F.max("time_s").alias("end_time"),
        count("*").alias("n_reports"),
        F.max("speed").alias("top_speed"),
    )
    return sessions.drop("window_start")


def _merge_sessions(sessions: DataFrame, max_gap: int) -> DataFrame:
    aggregates = (
        F.sum("n_reports").alias("n_reports"),
        F.max("top_speed").alias("top_speed"),
    )
    merged = merge_runs(sessions, VEHICLE_KEYS, *aggregates, max_gap=max_gap)
    return merged.withColumn("end_hour", hour_start("end_time"))


@query
def stream_fastest_vehicle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's fastest vehicle on the monitored segment from a stream."""
    return replay_with_restart(spark, data_dir, keep_fastest_vehicles)


@query
def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest position of every vehicle from a stream."""
    return replay_with_restart(spark, data_dir, keep_latest_positions)


@query
def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of reports by vehicle and expressway."""
    return replay_with_restart(spark, data_dir, keep_sessions)
