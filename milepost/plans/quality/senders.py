"""Check on-board vehicle units for lost reports and inaccurate speed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct

from milepost.catalog import query
from milepost.functions.numbers import divide_truncated
from milepost.functions.predicates import in_valid_range
from milepost.functions.times import HOUR
from milepost.operators.joins import look_up
from milepost.operators.tracks import (
    VEHICLE_KEYS,
    with_previous_report,
    is_next_step,
    seconds_since_previous,
    segments_advanced,
)
from milepost.plans.quality.readings import find_shared_ids
from milepost.road import MAX_GAP_SECONDS, MAX_STEP_SEGMENTS
from milepost.sources.tables import position_reports


def estimate_losses(reports: DataFrame) -> DataFrame:
    """Estimate the number of individual reports lost per expressway.

    A vehicle's reporting interval is its most frequent gap, the longest on a tie. A gap of about
    three intervals implies two lost reports. Gaps over ``MAX_GAP_SECONDS`` are treated as absences
    rather than losses. Shared ids have no regular interval and are excluded.
    """
    gap = seconds_since_previous().alias("pause")
    gap_counts = (
        with_previous_report(_exclude_shared_ids(reports), compare=[])
        .rows()
        .filter(gap.between(1, MAX_GAP_SECONDS))
        .groupBy(*VEHICLE_KEYS, gap)
        .count()
    )
    reporting_interval = max_by("pause", struct("count", "pause")).over(
        Window.partitionBy(*VEHICLE_KEYS)
    )
    interval_count = divide_truncated(
        2 * col("pause") + col("rhythm"), 2 * col("rhythm")
    )
    totals = (
        gap_counts.withColumn("rhythm", reporting_interval)
        .groupBy("xway")
        .agg(
            F.sum("count").alias("n_received"),
            F.sum(col("count") * greatest(interval_count - 1, lit(0))).alias("n_lost"),
        )
    )
    return totals.withColumn(
        "loss_rate", col("n_lost") / (col("n_received") + col("n_lost"))
    )


def check_speedometers(
    reports: DataFrame, min_seconds: int = 900, tolerance: int = 15
) -> DataFrame:
    """Find vehicles whose reported and position-derived speeds differ by more than ``tolerance``.

    Positions are whole segments, so the check requires at least ``min_seconds`` of consecutive
    reports per vehicle. Position jumps are excluded because they are not speedometer errors.
    Shared ids are also excluded.
    """
    time_delta = seconds_since_previous()
    segment_delta = segments_advanced()
    step_speed = (col("speed").cast("bigint") + col("previous_speed")) / 2
    return (
        with_previous_report(
            _exclude_shared_ids(reports), compare=["dir", "seg", "speed"]
        )
        .rows()
        .filter(
            is_next_step()
            & in_valid_range("dir")
            & (F.abs(segment_delta) <= MAX_STEP_SEGMENTS)
        )
        .groupBy(*VEHICLE_KEYS)
        .agg(
            F.sum(time_delta).alias("n_seconds"),
            (F.sum(step_speed * time_delta) / F.sum(time_delta)).alias(
                "reported_speed"
            ),
            (F.sum(segment_delta) * HOUR / F.sum(time_delta)).alias("measured_speed"),
        )
        .filter(col("n_seconds") >= min_seconds)
        .filter(F.abs(col("reported_speed") - col("measured_speed")) > tolerance)
    )


def _exclude_shared_ids(reports: DataFrame) -> DataFrame:
    return look_up(reports, find_shared_ids(reports), ["vid"], "left_anti")


@query
def lost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reports lost in transit per expressway from each vehicle's reporting interval."""
    return estimate_losses(position_reports(spark, data_dir))


@query
def faulty_speedometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose reported speeds contradict their positions and are unusable as evidence."""
    return check_speedometers(position_reports(spark, data_dir))
