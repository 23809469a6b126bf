"""Section control: derive speed from travel time between two segments, ignoring reported speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.catalog import query
from milepost.functions.numbers import divide_truncated
from milepost.functions.predicates import eastbound, on_segment
from milepost.functions.times import HOUR
from milepost.operators.tracks import (
    VEHICLE_KEYS,
    with_previous_report,
    seconds_since_previous,
)
from milepost.road import CONTROLLED_ZONE, SpeedCheck
from milepost.sources.tables import position_reports


def compute_passage_times(
    reports: DataFrame, check: SpeedCheck = CONTROLLED_ZONE, max_seconds: int = HOUR
) -> DataFrame:
    """Time each passage from its last report on the start segment to its first on the end segment.

    ``section_speed`` counts only the whole segments in between, so it never overstates the speed.
    """
    start = check.start_segment
    end = check.end_segment
    boundary_reports = reports.filter(eastbound() & col("seg").isin(start, end))
    seconds = seconds_since_previous()
    is_passage = (
        (col("previous_seg") == start)
        & on_segment(end)
        & seconds.between(1, max_seconds)
    )
    speed = divide_truncated(lit((end - start - 1) * HOUR), seconds)
    return (
        with_previous_report(boundary_reports, compare=["seg"])
        .rows()
        .filter(is_passage)
        .select(
            *VEHICLE_KEYS,
            col("previous_time_s").alias("start_time"),
            col("time_s").alias("end_time"),
            seconds.alias("travel_seconds"),
            speed.cast("int").alias("section_speed"),
        )
    )


@query
def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and implied speed of each eastbound passage through the controlled zone."""
    return compute_passage_times(position_reports(spark, data_dir))
