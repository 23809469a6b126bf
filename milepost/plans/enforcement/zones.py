"""Single-pass speeding and segment reports for all configured zones and watched segments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, row_number, when

from milepost.catalog import query
from milepost.functions.predicates import has_vehicle_speed
from milepost.functions.times import HOUR
from milepost.operators.settings import (
    ZONE_SETTINGS,
    zone_rejection_reason,
    get_invalid_zones,
    reports_in_zones,
    reports_on_watched_segments,
)
from milepost.operators.windows import list_vehicles, over_limit, vehicle_averages
from milepost.sources.tables import position_reports, speed_zones, watched_segments

_log = logging.getLogger(__name__)


def list_speeders_by_zone(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """List speeders per zone, expressway and window, using each zone's limit and window size.

    Zones may overlap. Invalid zones are skipped and logged as warnings.
    """
    for zone in get_invalid_zones(zones).toLocalIterator():
        _log.warning("Speed zone %s refused: %s", zone.zone_id, zone.reason)
    speeders = _averages_by_zone(reports, zones).filter(over_limit(col("speed_limit")))
    return list_vehicles(speeders, ["zone_id", "xway", "window_start"])


def audit_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each configured zone's measurements and offences, and assign it an audit status.

    ``status`` is the first match among ``missing_setting``, ``window_not_positive``,
    ``reversed_range``, ``duplicate``, ``no_traffic``, ``catches_nobody`` and ``active``.
    """
    averages = _averages_by_zone(reports, zones)
    counts = averages.groupBy("zone_id").agg(
        count("*").alias("n_measurements"),
        count_if(over_limit(col("speed_limit"))).alias("n_offences"),
    )
    canonical_zone_id = F.min("zone_id").over(Window.partitionBy(*ZONE_SETTINGS))
    audit_status = (
        when(col("start_segment") > col("end_segment"), "reversed_range")
        .when(col("zone_id") > canonical_zone_id, "duplicate")
        .when(col("n_measurements") == 0, "no_traffic")
        .when(col("n_offences") == 0, "catches_nobody")
        .otherwise("active")
    )
    return (
        zones.join(counts, "zone_id", "left")
        .fillna(0, ["n_measurements", "n_offences"])
        .withColumn("status", coalesce(zone_rejection_reason(), audit_status))
        .select("zone_id", "status", "n_measurements", "n_offences")
    )


def rank_fastest_vehicles(
    reports: DataFrame, watched: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the fastest vehicles per watched segment, expressway and hour; lower ids win ties.

    Spark also applies the limit on ``place`` before the shuffle, so each task shuffles only its
    local ``top_n`` rows of a large group.
    """
    watched_reports = reports_on_watched_segments(
        reports.filter(has_vehicle_speed()), watched
    )
    averages = vehicle_averages(watched_reports, HOUR, ["seg", "xway"])
    partition_keys = ("seg", "xway", "hour_start")
    by_speed_desc = Window.partitionBy(*partition_keys).orderBy(
        desc("avg_speed"), "vid"
    )
    return (
        averages.withColumnRenamed("window_start", "hour_start")
        .withColumn("place", row_number().over(by_speed_desc))
        .filter(col("place") <= top_n)
        .select(*partition_keys, "place", "vid", "avg_speed", "n_reports")
    )


def _averages_by_zone(reports: DataFrame, zones: DataFrame) -> DataFrame:
    zone_reports = reports_in_zones(reports.filter(has_vehicle_speed()), zones)
    return vehicle_averages(
        zone_reports, col("window_seconds"), ["zone_id", "speed_limit", "xway"]
    )


@query
def speeding_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeding report for all configured zones."""
    return list_speeders_by_zone(
        position_reports(spark, data_dir), speed_zones(spark, data_dir)
    )


@query
def speed_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which configured zones are active, invalid, duplicated or ineffective."""
    return audit_zones(position_reports(spark, data_dir), speed_zones(spark, data_dir))


@query
def watched_segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest vehicles per watched segment, expressway and hour."""
    reports = position_reports(spark, data_dir)
    return rank_fastest_vehicles(reports, watched_segments(spark, data_dir))
