"""Sessionize position reports into trips and aggregate them into origin-destination flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, max_by, min_by

from milepost.catalog import query
from milepost.functions.numbers import truncated_mean
from milepost.operators.ordering import sum_before
from milepost.operators.tracks import (
    VEHICLE_KEYS,
    changed,
    with_previous_report,
    seconds_since_previous,
)
from milepost.road import ENTRY_LANE, EXIT_LANE, MAX_GAP_SECONDS
from milepost.sources.tables import position_reports


def rebuild_trips(reports: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return one row per trip, numbered from 1 for each vehicle and expressway.

    A trip ends with a gap of more than ``max_gap`` seconds, a change of direction, or the last
    report from an exit ramp. ``entered`` and ``exited`` flag whether its ramps were observed.
    """
    left_exit_ramp = (col("previous_lane") == EXIT_LANE) & changed("lane")
    previous_trip_ended = (
        (seconds_since_previous() > max_gap) | changed("dir") | left_exit_ramp
    )
    trip_start_flag = coalesce(previous_trip_ended, lit(True)).cast("int")
    numbered_reports = (
        with_previous_report(reports, compare=["dir", "lane", "seg"])
        .scan(trips_before=sum_before(trip_start_flag), place=sum_before(lit(1)))
        .rows()
    )
    trip_no = (col("trips_before") + trip_start_flag).alias("trip_no")
    return numbered_reports.groupBy(*VEHICLE_KEYS, trip_no, "dir").agg(
        F.min("time_s").alias("start_time"),
        F.max("time_s").alias("end_time"),
        min_by("seg", "place").alias("first_seg"),
        max_by("seg", "place").alias("last_seg"),
        (min_by("lane", "place") == ENTRY_LANE).alias("entered"),
        (max_by("lane", "place") == EXIT_LANE).alias("exited"),
        count("*").alias("n_reports"),
        truncated_mean().alias("avg_speed"),
    )


def aggregate_trip_flows(trips: DataFrame) -> DataFrame:
    """Compute the count and duration statistics of complete trips per entry and exit segment."""
    duration = col("end_time") - col("start_time")
    ramp_cols = (col("first_seg").alias("entry_seg"), col("last_seg").alias("exit_seg"))
    return (
        trips.filter(col("entered") & col("exited"))
        .groupBy("xway", "dir", *ramp_cols)
        .agg(
            count("*").alias("n_trips"),
            F.min(duration).alias("min_seconds"),
            F.max(duration).alias("max_seconds"),
            avg(duration).alias("mean_seconds"),
        )
    )


@query
def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, from entry to exit."""
    return rebuild_trips(position_reports(spark, data_dir)).drop("entered")


@query
def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize complete trips and their durations per entry and exit segment."""
    return aggregate_trip_flows(rebuild_trips(position_reports(spark, data_dir)))
