"""Apply the settings tables (speed zones and watched segments) to batch or streaming reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from milepost.functions.predicates import eastbound, present
from milepost.operators.joins import join_ranges, look_up

ZONE_SETTINGS = ("speed_limit", "window_seconds", "start_segment", "end_segment")

# Up to this many watched segments are pushed down to the scan as an IN filter.
MAX_LISTED_SEGMENTS = 1000


def zone_rejection_reason() -> Column:
    """Why a zone cannot be applied: ``missing_setting``, ``window_not_positive``, or null."""
    is_complete = present(*ZONE_SETTINGS)
    invalid_window = col("window_seconds") <= 0
    return when(~is_complete, "missing_setting").when(
        invalid_window, "window_not_positive"
    )


def get_invalid_zones(zones: DataFrame) -> DataFrame:
    """Return the zones that fail validation, with a rejection ``reason``."""
    return zones.withColumn("reason", zone_rejection_reason()).filter(present("reason"))


def get_valid_zones(zones: DataFrame) -> DataFrame:
    """Return the zones that pass validation."""
    return zones.filter(zone_rejection_reason().isNull())


def distinct_segments(watched: DataFrame) -> DataFrame:
    """Return the distinct non-null ``seg`` values of the watched segments."""
    return watched.select("seg").filter(present("seg")).distinct()


def reports_in_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Range-join each eastbound report to the settings of every valid zone that covers it."""
    valid_zones = get_valid_zones(zones)
    return join_ranges(
        reports.filter(eastbound()), valid_zones, "seg", "start_segment", "end_segment"
    )


def reports_on_watched_segments(reports: DataFrame, watched: DataFrame) -> DataFrame:
    """Filter reports to the watched segments, ignoring duplicates in ``watched``."""
    segments = distinct_segments(watched)
    segment_ids = [row.seg for row in segments.take(MAX_LISTED_SEGMENTS + 1)]
    if len(segment_ids) > MAX_LISTED_SEGMENTS:
        return look_up(reports, segments, ["seg"])
    return reports.filter(col("seg").isin(segment_ids))
