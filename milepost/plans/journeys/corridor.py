"""Estimate corridor travel times from time-varying segment speeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from milepost.catalog import query
from milepost.functions.numbers import divide_truncated, truncated_mean
from milepost.functions.predicates import (
    in_speed_check_zone,
    is_valid_flow_reading,
    present,
)
from milepost.functions.times import HOUR, MINUTE, window_start
from milepost.operators.windows import per_window
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.tables import position_reports

WINDOW_SECONDS = 5 * MINUTE

# Lower bound on speed, in segments per hour, since even queued traffic moves slowly.
MIN_SPEED = 5


def estimate_travel_times(
    reports: DataFrame, corridor: SpeedCheck = CONTROLLED_ZONE
) -> DataFrame:
    """Estimate the eastbound travel time in seconds for a departure at the start of each window.

    Each segment uses its mean speed in the window in which it is reached, falling back to the speed
    limit if it has no reports; ``n_assumed`` counts the fallbacks. Only one row per expressway and
    window is sorted, and the window frame is bounded by the maximum possible travel time.
    """
    segments = range(corridor.start_segment, corridor.end_segment + 1)
    readings = reports.filter(
        in_speed_check_zone(corridor)
        & is_valid_flow_reading()
        & present("time_s", "xway")
    )
    segment_speeds = (
        per_window(readings, WINDOW_SECONDS, "xway", "seg")
        .agg(greatest(truncated_mean(), lit(MIN_SPEED)).alias("pace"))
        .groupBy("xway", "window_start")
        .agg(map_from_entries(collect_list(struct("seg", "pace"))).alias("by_segment"))
    )
    max_seconds = len(segments) * HOUR // MIN_SPEED
    lookahead = (
        Window.partitionBy("xway").orderBy("window_start").rangeBetween(0, max_seconds)
    )
    future_speeds = collect_list(struct("window_start", "by_segment")).over(lookahead)
    departures = segment_speeds.select(
        "xway",
        col("window_start").alias("departure"),
        map_from_entries(future_speeds).alias("paces"),
    )
    estimate = _accumulate_travel_time(segments, assumed_pace=corridor.speed_limit)
    return departures.withColumn("drive", estimate).select(
        "xway", "departure", "drive.*"
    )


def _accumulate_travel_time(segments: range, assumed_pace: int) -> Column:
    def make_accumulator(seconds: Column, n_assumed: Column) -> Column:
        return struct(
            seconds.cast("bigint").alias("travel_seconds"), n_assumed.alias("n_assumed")
        )

    def add_segment(acc: Column, segment: Column) -> Column:
        arrival_window = window_start(
            WINDOW_SECONDS, col("departure") + acc["travel_seconds"]
        )
        speed = try_element_at(try_element_at("paces", arrival_window), segment)
        seconds = divide_truncated(lit(HOUR), coalesce(speed, lit(assumed_pace)))
        is_assumed = speed.isNull().cast("int")
        return make_accumulator(
            acc["travel_seconds"] + seconds, acc["n_assumed"] + is_assumed
        )

    return aggregate(lit(list(segments)), make_accumulator(lit(0), lit(0)), add_segment)


@query
def corridor_travel_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the travel time through the controlled zone for a departure every five minutes."""
    return estimate_travel_times(position_reports(spark, data_dir))
