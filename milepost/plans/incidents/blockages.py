"""Detect travel lanes blocked by stopped vehicles (likely accidents) and approaching traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    try_add,
    when,
)

from milepost.catalog import query
from milepost.functions.fields import REPORT_COLUMNS
from milepost.functions.predicates import (
    eastbound,
    in_travel_lane,
    in_valid_range,
    present,
)
from milepost.functions.times import MINUTE, window_start
from milepost.operators.joins import look_up, filter_by_candidates
from milepost.operators.runs import assign_run_ids
from milepost.road import ROAD_SEGMENT
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

MIN_BLOCKING_VEHICLES = 2
WARNING_SEGMENTS = 4

_LOCATION_KEYS = (*ROAD_SEGMENT, "lane")
_LOCATION_MINUTE_KEYS = (*_LOCATION_KEYS, "minute_start")


def find_blocked_lanes(reports: DataFrame) -> DataFrame:
    """Return one row per run of consecutive minutes in which a lane of a segment is blocked.

    A lane is blocked while at least two vehicles are stopped in it. A vehicle is stopped in a
    given minute if it reports from there at two or more distinct times, always with speed 0.
    """
    stopped = materialize(
        _find_stopped_vehicles(_filter_carriageway_reports(reports)), "standing"
    )
    blocked_minutes = _find_blocked_minutes(stopped).withColumns(
        {"start_time": col("minute_start"), "end_time": col("minute_start") + MINUTE}
    )
    by_run = Window.partitionBy(*_LOCATION_KEYS, "run")
    runs = assign_run_ids(blocked_minutes, _LOCATION_KEYS).select(
        *_LOCATION_MINUTE_KEYS,
        F.min("start_time").over(by_run).alias("start_time"),
        F.max("end_time").over(by_run).alias("end_time"),
    )
    return (
        look_up(stopped, materialize(runs, "runs"), _LOCATION_MINUTE_KEYS)
        .groupBy(*_LOCATION_KEYS, "start_time", "end_time")
        .agg(count_distinct("vid").alias("n_vehicles"))
    )


def find_blockage_approaches(
    reports: DataFrame, lookahead: int = WARNING_SEGMENTS
) -> DataFrame:
    """Find, per minute, segments up to ``lookahead`` upstream of the previous minute's blockages.

    ``segments_ahead`` and ``blocked_seg`` identify the nearest blockage. Each blockage is exploded
    across its upstream segments so that reports can be matched with an equi-join.
    """
    offset = col("segments_ahead")
    return (
        _find_blocked_minutes(
            _find_stopped_vehicles(_filter_carriageway_reports(reports))
        )
        .filter(in_valid_range("dir"))
        .withColumnRenamed("seg", "blocked_seg")
        .withColumn("segments_ahead", explode(sequence(lit(0), lit(lookahead))))
        .withColumn(
            "seg", try_add("blocked_seg", when(eastbound(), -offset).otherwise(offset))
        )
        .withColumn("minute_start", col("minute_start") + MINUTE)
        .groupBy(*ROAD_SEGMENT, "minute_start")
        .agg(*_nearest_blockage())
    )


def find_blockage_warnings(
    reports: DataFrame, lookahead: int = WARNING_SEGMENTS
) -> DataFrame:
    """Find the nearest blockage ahead per moving vehicle and minute, as of the previous minute."""
    approaches = materialize(find_blockage_approaches(reports, lookahead), "approaches")
    moving = _filter_carriageway_reports(reports).filter(col("speed") > 0)
    join_keys = [*ROAD_SEGMENT, "minute_start"]
    return (
        look_up(moving.select(*join_keys, "vid"), approaches, join_keys)
        .groupBy("xway", "dir", "vid", "minute_start")
        .agg(*_nearest_blockage())
    )


def _nearest_blockage() -> list[Column]:
    return [
        F.min("segments_ahead").alias("segments_ahead"),
        min_by("blocked_seg", struct("segments_ahead", "blocked_seg")).alias(
            "blocked_seg"
        ),
    ]


def _filter_carriageway_reports(reports: DataFrame) -> DataFrame:
    valid_reports = reports.filter(in_travel_lane() & present(*REPORT_COLUMNS))
    return valid_reports.withColumn("minute_start", window_start(MINUTE))


def _find_stopped_vehicles(carriageway_reports: DataFrame) -> DataFrame:
    """Find the stopped vehicles at each location and minute that could be blocked.

    A blockage requires two zero-speed reports from each of two vehicles. Few locations have that
    many, so nearly all reports are filtered out before the shuffle.
    """
    is_stopped = col("speed") == 0
    stop_counts = (
        carriageway_reports.filter(is_stopped).groupBy(*_LOCATION_MINUTE_KEYS).count()
    )
    candidates = stop_counts.filter(col("count") >= 2 * MIN_BLOCKING_VEHICLES).drop(
        "count"
    )
    return (
        filter_by_candidates(carriageway_reports, candidates)
        .groupBy(*_LOCATION_MINUTE_KEYS, "vid")
        .agg(
            (bool_and(is_stopped) & (F.min("time_s") < F.max("time_s"))).alias("stands")
        )
        .filter("stands")
        .drop("stands")
    )


def _find_blocked_minutes(stopped: DataFrame) -> DataFrame:
    vehicle_counts = stopped.groupBy(*_LOCATION_MINUTE_KEYS).count()
    return vehicle_counts.filter(col("count") >= MIN_BLOCKING_VEHICLES).drop("count")


@query
def blocked_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely accidents: intervals with multiple vehicles stopped in one segment and lane."""
    return find_blocked_lanes(position_reports(spark, data_dir))


@query
def blockage_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving vehicles that should be warned of a blocked lane just ahead."""
    return find_blockage_warnings(position_reports(spark, data_dir))
