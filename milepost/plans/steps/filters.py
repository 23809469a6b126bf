"""Each job's filter step, applied to the typed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milepost.catalog import query
from milepost.functions.predicates import in_speed_check_zone, in_exit_lane, on_segment
from milepost.plans.enforcement.offences import find_offences
from milepost.road import CONTROLLED_ZONE, MONITORED_SEGMENT
from milepost.sources.tables import position_reports


@query
def filter_exit_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from exit ramps."""
    return position_reports(spark, data_dir).filter(in_exit_lane())


@query
def filter_eastbound_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eastbound reports from the controlled zone, including its first and last segment."""
    return position_reports(spark, data_dir).filter(
        in_speed_check_zone(CONTROLLED_ZONE)
    )


@query
def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports from the monitored segment."""
    return position_reports(spark, data_dir).filter(on_segment(MONITORED_SEGMENT))


@query
def having_over_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-vehicle average speeds in the controlled zone that exceed its speed limit."""
    return find_offences(position_reports(spark, data_dir))
