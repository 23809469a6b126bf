"""Network-wide traffic summaries, each computed in a single pass over the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from milepost.catalog import query
from milepost.functions.numbers import mean_of_totals, truncated_mean
from milepost.functions.predicates import (
    has_vehicle_speed,
    in_exit_lane,
    is_speed_check_reading,
    on_segment,
    present,
)
from milepost.functions.times import hour_start, window_start
from milepost.operators.windows import fastest_vid
from milepost.road import CONTROLLED_ZONE, MONITORED_SEGMENT, SpeedCheck
from milepost.sources.tables import position_reports


def summarize_hours(
    reports: DataFrame,
    check: SpeedCheck = CONTROLLED_ZONE,
    segment: int = MONITORED_SEGMENT,
) -> DataFrame:
    """Summarize reports, exits, distinct speeders and the fastest vehicle per expressway and hour.

    The vehicle and window keys are set to null unless a speed metric needs them. The remaining
    reports aggregate to one row per expressway and hour before the first shuffle, with no join.
    """
    in_check = is_speed_check_reading(check)
    at_segment = on_segment(segment) & has_vehicle_speed()
    hour_keys = ("xway", "hour_start")
    count_aggs = [F.sum(name).alias(name) for name in ("n_reports", "n_exit_reports")]

    projected = reports.filter(present("time_s", "xway")).select(
        "xway",
        hour_start(),
        when(in_check | at_segment, col("vid")).alias("vid"),
        when(in_check, window_start(check.window_seconds)).alias("window_start"),
        when(in_check, col("speed")).alias("check_speed"),
        when(at_segment, col("speed")).alias("segment_speed"),
        lit(1).alias("n_reports"),
        when(in_exit_lane(), 1).otherwise(0).alias("n_exit_reports"),
    )
    per_window = projected.groupBy(*hour_keys, "vid", "window_start").agg(
        *count_aggs,
        truncated_mean("check_speed").alias("check_speed"),
        F.sum("segment_speed").alias("segment_sum"),
        count("segment_speed").alias("segment_count"),
    )
    per_vehicle = per_window.groupBy(*hour_keys, "vid").agg(
        *count_aggs,
        (F.max("check_speed") > check.speed_limit).alias("sped"),
        mean_of_totals(F.sum("segment_sum"), F.sum("segment_count")).alias("avg_speed"),
    )
    return per_vehicle.groupBy(*hour_keys).agg(
        *count_aggs,
        count_if("sped").alias("n_speeders"),
        fastest_vid().alias("fastest_vid"),
        F.max("avg_speed").alias("fastest_speed"),
    )


def roll_up_traffic(reports: DataFrame) -> DataFrame:
    """Roll up reports, exits, distinct vehicles and mean speed at four grains, hour to network.

    Reports are pre-aggregated to one row per vehicle and hour, and only those rows are rolled up.
    """
    per_vehicle = (
        reports.filter(present("time_s", "xway", "dir"))
        .groupBy("xway", "dir", hour_start(), "vid")
        .agg(
            count("*").alias("n_reports"),
            count_if(in_exit_lane()).alias("n_exit_reports"),
            F.sum("speed").alias("speed_sum"),
            count("speed").alias("n_speeds"),
        )
    )
    totals = per_vehicle.rollup("xway", "dir", "hour_start").agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("n_exit_reports").alias("n_exit_reports"),
        count_distinct("vid").alias("n_vehicles"),
        mean_of_totals(F.sum("speed_sum"), F.sum("n_speeds")).alias("avg_speed"),
    )
    grain = (
        when(present("hour_start"), "hour")
        .when(present("dir"), "direction")
        .when(present("xway"), "expressway")
        .otherwise("network")
    )
    return totals.select(grain.alias("grain"), "*")


@query
def hourly_expressway_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exit, speeding and fastest-vehicle metrics in one row per expressway and hour."""
    return summarize_hours(position_reports(spark, data_dir))


@query
def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volumes, vehicles, exits and speeds by hour, direction, expressway and network."""
    return roll_up_traffic(position_reports(spark, data_dir))
