"""Detailed exit traffic metrics: ramp rankings, trends and peak hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    max_by,
    rank,
    struct,
    when,
)

from milepost.catalog import query
from milepost.functions.predicates import in_exit_lane, present
from milepost.functions.times import HOUR, MINUTE, hour_start, sliding_window_starts
from milepost.operators.joins import fill_grid
from milepost.operators.windows import count_reports, per_window
from milepost.road import ROAD_SEGMENT
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports


def rank_ramps(reports: DataFrame) -> DataFrame:
    """Count reports and distinct vehicles per exit ramp and hour, and rank ramps by vehicle count.

    Ramps are ranked within each expressway across both directions, and ties share a rank.
    """
    ramp_counts = (
        reports.filter(in_exit_lane() & present("time_s", "vid", *ROAD_SEGMENT))
        .groupBy("xway", hour_start(), "dir", "seg")
        .agg(count("*").alias("n_reports"), count_distinct("vid").alias("n_vehicles"))
    )
    rank_window = Window.partitionBy("xway", "hour_start").orderBy(desc("n_vehicles"))
    return ramp_counts.withColumn("place", rank().over(rank_window))


def compute_exit_count_trends(
    reports: DataFrame, step_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Count exit reports per expressway and window, with deltas and running totals.

    Each expressway gets a row for every window in which any expressway reported, zero-filled.
    """
    counts = per_window(
        reports.filter(present("time_s", "xway")), step_seconds, "xway"
    ).agg(count_if(in_exit_lane()).alias("n_exits"))
    grid = fill_grid(materialize(counts, "exit-counts"), ["xway"], ["n_exits"])
    xway_window = Window.partitionBy("xway").orderBy("window_start")
    previous_count = F.max("n_exits").over(
        xway_window.rangeBetween(-step_seconds, -step_seconds)
    )
    return grid.withColumns(
        {
            "delta": col("n_exits") - previous_count,
            "running_exits": F.sum("n_exits").over(xway_window),
        }
    )


def find_peak_exit_hours(reports: DataFrame) -> DataFrame:
    """Find each expressway's one-hour window with the most exit reports, the earliest on a tie.

    Windows slide by one minute. Pre-aggregating per minute avoids exploding individual reports.
    """
    minute_counts = count_reports(
        reports.filter(in_exit_lane() & present("time_s", "xway")), MINUTE
    )
    window_counts = (
        minute_counts.withColumn(
            "start", explode(sliding_window_starts(HOUR, MINUTE, "window_start"))
        )
        .groupBy("xway", "start")
        .agg(F.sum("n_reports").alias("n_reports"))
    )
    is_clock_hour = col("start") == hour_start("start")
    return window_counts.groupBy("xway").agg(
        max_by("start", struct("n_reports", -col("start"))).alias("peak_start"),
        F.max("n_reports").alias("peak_reports"),
        F.max(when(is_clock_hour, col("n_reports"))).alias("clock_hour_reports"),
    )


@query
def exit_ramp_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each expressway's exit ramps by the number of exiting vehicles per hour."""
    return rank_ramps(position_reports(spark, data_dir))


@query
def exit_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exit-lane reports in zero-filled five-minute windows, with deltas and running totals."""
    return compute_exit_count_trends(position_reports(spark, data_dir))


@query
def peak_exit_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each expressway's peak hour of exit traffic, which may span two clock hours."""
    return find_peak_exit_hours(position_reports(spark, data_dir))
