"""Speeding offence detection, with derived analyses of offenders, limits and patrol placement.

An offence is a window in which a vehicle's truncated mean speed exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from milepost.catalog import query
from milepost.functions.predicates import in_exit_lane, is_speed_check_reading, present
from milepost.functions.times import MINUTE, hour_start
from milepost.operators.asof import with_next_exit
from milepost.operators.runs import merge_runs
from milepost.operators.tracks import VEHICLE_KEYS
from milepost.operators.windows import over_limit, vehicle_averages
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

CANDIDATE_LIMITS = range(30, 101, 5)
EXIT_SEARCH_SECONDS = 30 * MINUTE


def measure_vehicle_speeds(
    reports: DataFrame, check: SpeedCheck = CONTROLLED_ZONE
) -> DataFrame:
    """Compute each vehicle's average speed per speed check window, with an ``over_limit`` flag."""
    averages = vehicle_averages(
        reports.filter(is_speed_check_reading(check)), check.window_seconds
    )
    return averages.withColumn("over_limit", over_limit(check.speed_limit))


def find_offences(reports: DataFrame, check: SpeedCheck = CONTROLLED_ZONE) -> DataFrame:
    """Return the measurements that exceed the speed limit."""
    return (
        measure_vehicle_speeds(reports, check).filter("over_limit").drop("over_limit")
    )


def find_repeat_speeders(
    reports: DataFrame, check: SpeedCheck = CONTROLLED_ZONE
) -> DataFrame:
    """Aggregate offences for vehicles that speed in multiple hours or on multiple expressways."""
    offence_stats = (
        find_offences(reports, check)
        .groupBy("vid")
        .agg(
            count("*").alias("n_offences"),
            count_distinct(hour_start("window_start")).alias("n_hours"),
            count_distinct("xway").alias("n_xways"),
            F.max("avg_speed").alias("top_speed"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
    )
    return offence_stats.filter(greatest("n_hours", "n_xways") > 1)


def find_streaks(reports: DataFrame, check: SpeedCheck = CONTROLLED_ZONE) -> DataFrame:
    """Merge each vehicle's offences in consecutive windows into one row per streak."""
    offences = find_offences(reports, check).withColumns(
        {
            "start_time": col("window_start"),
            "end_time": col("window_start") + check.window_seconds,
        }
    )
    aggregates = (count("*").alias("n_windows"), F.max("avg_speed").alias("top_speed"))
    return merge_runs(offences, VEHICLE_KEYS, *aggregates)


def sweep_limits(
    reports: DataFrame,
    check: SpeedCheck = CONTROLLED_ZONE,
    limits: Sequence[int] = CANDIDATE_LIMITS,
) -> DataFrame:
    """Count the measurements and vehicles that exceed each candidate limit, per expressway.

    Counts are aggregated in wide format and exploded into rows only after the last shuffle.
    """
    per_vehicle = (
        measure_vehicle_speeds(reports, check)
        .groupBy(*VEHICLE_KEYS)
        .agg(
            count("*").alias("n_measurements"),
            array(*(count_if(over_limit(limit)) for limit in limits)).alias("n_over"),
        )
    )
    limit_stats = (
        struct(
            lit(limit).alias("speed_limit"),
            F.sum("n_measurements").alias("n_measurements"),
            F.sum(col("n_over")[index]).alias("n_over"),
            count_if(col("n_over")[index] > 0).alias("n_vehicles_over"),
        )
        for index, limit in enumerate(limits)
    )
    per_expressway = per_vehicle.groupBy("xway").agg(
        array(*limit_stats).alias("outcomes")
    )
    return per_expressway.select("xway", inline("outcomes"))


def match_offences_to_exits(
    reports: DataFrame,
    check: SpeedCheck = CONTROLLED_ZONE,
    max_seconds: int = EXIT_SEARCH_SECONDS,
) -> DataFrame:
    """As-of join each offence to the vehicle's next exit report within ``max_seconds``, if any."""
    offences = find_offences(reports, check).select(
        "window_start", *VEHICLE_KEYS, "avg_speed", "first_time"
    )
    return with_next_exit(
        materialize(offences, "offences"),
        reports.filter(in_exit_lane() & present("time_s", "seg", *VEHICLE_KEYS)),
        VEHICLE_KEYS,
        time="first_time",
        identity="window_start",
        seconds_later=(0, max_seconds),
    )


@query
def vehicle_window_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-vehicle average speeds that serve as evidence for the speeding report."""
    return measure_vehicle_speeds(position_reports(spark, data_dir))


@query
def repeat_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles caught speeding in more than one hour or on more than one expressway."""
    return find_repeat_speeders(position_reports(spark, data_dir))


@query
def speeding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per streak of consecutive speeding windows."""
    return find_streaks(position_reports(spark, data_dir))


@query
def speed_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles that exceed each candidate speed limit on each expressway."""
    return sweep_limits(position_reports(spark, data_dir))


@query
def speeder_next_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time of each speeder's next exit, for placing patrols at ramps."""
    return match_offences_to_exits(position_reports(spark, data_dir))
