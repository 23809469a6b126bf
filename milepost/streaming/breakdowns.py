"""Breakdown alerts for vehicles that repeatedly report zero speed from the same location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from milepost.catalog import query
from milepost.functions.fields import REPORT_COLUMNS
from milepost.functions.predicates import present
from milepost.functions.times import HOUR, hour_start
from milepost.jobs.resends import READING_COLUMNS, REPORT_KEY_COLUMNS
from milepost.operators.joins import look_up, filter_by_candidates
from milepost.operators.runs import hours_spanned, is_near_hours
from milepost.operators.tracks import VEHICLE_KEYS
from milepost.road import MAX_GAP_SECONDS
from milepost.sources.revisable import RevisableTable
from milepost.sources.scratch import materialize
from milepost.sources.stored import AppendTable, Transform
from milepost.streaming.feed import Feed, run_available
from milepost.streaming.ownership import start_or_resume_run
from milepost.streaming.recorded import replay_with_restart

# Number of consecutive zero-speed reports that triggers an alert.
MIN_REPORTS_TO_ALERT = 4

_LOCATION_KEYS = ("dir", "seg", "lane")
_ALERTS_SCHEMA = (
    "xway bigint, vid bigint, start_time bigint, alert_time bigint, end_time bigint, dir int, "
    "seg int, lane int, n_reports bigint, end_hour bigint"
)


def find_stops(reports: DataFrame) -> DataFrame:
    """Return one row per run of at least four zero-speed reports by a vehicle at one location.

    Movement, a location change or a reporting gap ends a run. Resent reports are deduplicated to
    their latest version, which also limits a skewed vehicle ID to one row per second in the sort.
    """
    latest_reports = reports.groupBy(*REPORT_KEY_COLUMNS).agg(
        *(max_by(name, "report_id").alias(name) for name in READING_COLUMNS)
    )
    vehicle_window = Window.partitionBy(*VEHICLE_KEYS).orderBy("time_s")
    reading = struct(*READING_COLUMNS)
    continues_run = (lag(reading).over(vehicle_window) == reading) & (
        col("time_s") - lag("time_s").over(vehicle_window) <= MAX_GAP_SECONDS
    )
    stationary_reports = (
        latest_reports.withColumn("begins", ~coalesce(continues_run, lit(False)))
        .filter(col("speed") == 0)
        .withColumn("stop", count_if("begins").over(vehicle_window))
        .withColumn(
            "confirmed_at",
            lead("time_s", MIN_REPORTS_TO_ALERT - 1).over(vehicle_window),
        )
    )
    stops = stationary_reports.groupBy(*VEHICLE_KEYS, *_LOCATION_KEYS, "stop").agg(
        F.min("time_s").alias("start_time"),
        F.min("confirmed_at").alias("alert_time"),
        F.max("time_s").alias("end_time"),
        count("*").alias("n_reports"),
    )
    return stops.filter(col("n_reports") >= MIN_REPORTS_TO_ALERT).drop("stop")


def keep_breakdown_alerts(
    spark: SparkSession, feed: Feed, table_path: str
) -> DataFrame:
    """Maintain a table with one alert per stop and return its current rows.

    A late report can start, extend, split or cancel a stop, so report history is stored next to
    the checkpoint, partitioned by hour. Each batch recomputes its vehicles' alerts around the hours
    that it touches.
    """
    start_or_resume_run(spark, feed, {"job": "breakdowns"}, table_path)
    complete_reports = feed.reports(spark).filter(present(*REPORT_COLUMNS))
    reports = complete_reports.select("report_id", *REPORT_COLUMNS, hour_start())
    history = AppendTable(
        spark, f"{feed.checkpoint}/history", reports.schema.toDDL(), "hour_start"
    )
    alerts = RevisableTable(
        spark, table_path, _ALERTS_SCHEMA, "end_hour", keys=VEHICLE_KEYS
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stopped = bool_or(col("speed") == 0).alias("stood")
        activity = materialize(
            batch.groupBy(*VEHICLE_KEYS, "hour_start").agg(stopped), "sightings"
        )
        hours = list(history.partitions_of(activity))
        if hours:
            history.append(batch, batch_id)
            _recompute_alerts(alerts, history, activity, hours)

    run_available(reports, process_batch, f"{feed.checkpoint}/query")
    return alerts.read().drop("end_hour")


def _recompute_alerts(
    alerts: RevisableTable, history: AppendTable, activity: DataFrame, hours: list[int]
) -> None:
    """Recompute every stop of the batch's vehicles that reports in ``hours`` could have changed.

    Such a stop may extend beyond those hours, either as far as an existing alert does or by a run
    too short to have triggered one, which ends within an adjacent hour.

    ``activity`` has one row per vehicle and hour in the batch. A nonzero speed can only shorten a
    stop, so a vehicle is recomputed only if it reported zero speed in this batch (``stood``) or
    already has an alert.
    """
    alerts.recover()
    is_affected = is_near_hours(hours, MAX_GAP_SECONDS)
    existing = alerts.read().filter(is_affected)
    alert_hours = history.partitions_of(
        existing.select(explode(hours_spanned()).alias("hour_start"))
    )
    nearby_hours = [hour + offset for hour in hours for offset in (-HOUR, 0, HOUR)]
    partitions = {*nearby_hours, *alert_hours}

    relevant = activity.filter("stood")
    if alert_hours:
        relevant = relevant.unionByName(
            filter_by_candidates(activity, existing.select(*VEHICLE_KEYS))
        )
    vehicles = materialize(relevant.select(*VEHICLE_KEYS).distinct(), "vehicles")
    n_vehicles = vehicles.count()
    if not n_vehicles:
        return

    reports = look_up(
        history.read(partitions), vehicles, VEHICLE_KEYS, "left_semi", n_vehicles
    )
    stops = find_stops(reports).filter(is_affected)
    new_alerts = stops.withColumn("end_hour", hour_start("end_time"))

    def replace_alerts(stored: DataFrame, _: Transform) -> DataFrame:
        vehicle_flags = vehicles.withColumn("reported", lit(True))
        flagged = look_up(stored, vehicle_flags, VEHICLE_KEYS, "left", n_vehicles)
        unchanged = flagged.filter(~(is_affected & present("reported")))
        return unchanged.drop("reported").unionByName(new_alerts)

    alerts.revise(partitions, replace_alerts, vehicles, n_arrivals=n_vehicles)


@query
def stream_stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per breakdown, updated incrementally from a stream."""
    return replay_with_restart(spark, data_dir, keep_breakdown_alerts)
