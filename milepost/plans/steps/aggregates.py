"""The jobs' grouping and aggregation steps, run on typed reports with window columns included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from milepost.catalog import query
from milepost.functions.numbers import mean_of_totals
from milepost.functions.predicates import (
    has_vehicle_speed,
    in_exit_lane,
    on_segment,
    present,
)
from milepost.functions.times import HOUR
from milepost.operators.tracks import TRACK_ORDER, VEHICLE_KEYS
from milepost.operators.windows import (
    count_reports,
    fastest_vehicles,
    list_vehicles,
    per_window,
    vehicle_averages,
)
from milepost.plans.enforcement.offences import find_offences, measure_vehicle_speeds
from milepost.road import MONITORED_SEGMENT
from milepost.sources.tables import position_reports


@query
def group_by_xway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per hour and expressway."""
    return count_reports(
        position_reports(spark, data_dir).filter(present("time_s", "xway")), HOUR
    )


@query
def group_by_xway_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per hour, expressway and vehicle."""
    reports = position_reports(spark, data_dir).filter(present("time_s", *VEHICLE_KEYS))
    return count_reports(reports, HOUR, VEHICLE_KEYS)


@query
def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exit-lane reports per hour and expressway, including duplicates."""
    return count_reports(_exit_reports(spark, data_dir), HOUR).drop("first_time")


@query
def window_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest exit-lane report per hour and expressway."""
    earliest = F.min(struct(*TRACK_ORDER, "vid", "lane")).alias("earliest")
    first_reports = per_window(_exit_reports(spark, data_dir), HOUR, "xway").agg(
        earliest
    )
    return first_reports.select("window_start", "xway", "earliest.*")


@query
def window_avg_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's first report time and average speed per window in the controlled zone."""
    averages = measure_vehicle_speeds(position_reports(spark, data_dir))
    return averages.select("first_time", "vid", "xway", "avg_speed")


@query
def window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's hourly average speed on the monitored segment."""
    return _segment_averages(spark, data_dir).select(
        "window_start", *VEHICLE_KEYS, "avg_speed"
    )


@query
def integer_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly sum, count and truncated mean of each vehicle's speeds."""
    reports = position_reports(spark, data_dir).filter(has_vehicle_speed())
    totals = per_window(reports, HOUR, *VEHICLE_KEYS).agg(
        F.sum("speed").alias("speed_sum"), count("*").alias("n_reports")
    )
    return totals.withColumn("avg_speed", mean_of_totals())


@query
def window_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitored segment's fastest vehicle and vehicle count per hour and expressway."""
    return fastest_vehicles(_segment_averages(spark, data_dir))


@query
def window_min_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest report time of any speeding vehicle, per window and expressway."""
    return _speeder_lists(spark, data_dir).select("window_start", "xway", "first_time")


@query
def window_vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count speeding vehicles per window and expressway."""
    return _speeder_lists(spark, data_dir).select("window_start", "xway", "n_vehicles")


@query
def window_vehicle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids of speeding vehicles per window and expressway."""
    return _speeder_lists(spark, data_dir).select("window_start", "xway", "vids")


@query
def format_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the monitored segment's speeding vehicle ids as a string per window and expressway."""
    reports = position_reports(spark, data_dir).filter(on_segment(MONITORED_SEGMENT))
    return list_vehicles(find_offences(reports)).select("window_start", "xway", "vids")


def _exit_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return position_reports(spark, data_dir).filter(
        in_exit_lane() & present("time_s", "xway")
    )


def _segment_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    has_segment_speed = on_segment(MONITORED_SEGMENT) & has_vehicle_speed()
    return vehicle_averages(
        position_reports(spark, data_dir).filter(has_segment_speed), HOUR
    )


def _speeder_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_vehicles(find_offences(position_reports(spark, data_dir)))
