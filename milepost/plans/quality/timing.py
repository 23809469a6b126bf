"""Timeliness checks for the feed: out-of-order reports, late data and outages."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from milepost.catalog import query
from milepost.functions.predicates import present
from milepost.functions.times import window_start
from milepost.operators.lateness import with_stream_time
from milepost.operators.ordering import order_within_keys, max_before
from milepost.operators.windows import per_window
from milepost.road import MAX_GAP_SECONDS
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

# The window sizes and grace periods to compare, in seconds.
WINDOW_CHOICES = (30, 3600)
GRACE_CHOICES = (0, 30, 120, 600, 1800, 3600)


def audit_time_order(reports: DataFrame) -> DataFrame:
    """Count reports per expressway that lag behind the maximum event time of all earlier arrivals.

    The whole feed is treated as one ordered sequence and scanned in parallel chunks.
    """
    timestamped_reports = reports.filter(present("time_s")).select(
        "report_id", "xway", "time_s"
    )
    arrivals = order_within_keys(timestamped_reports, keys=[], order=["report_id"])
    with_running_max = arrivals.scan(latest=max_before(col("time_s"))).rows()
    lag = greatest("latest", "time_s") - col("time_s")
    return with_running_max.groupBy("xway").agg(
        count("*").alias("n_reports"),
        count_if(lag > 0).alias("n_out_of_order"),
        F.max(lag).alias("max_lag"),
        F.sum(lag).alias("total_lag"),
    )


def compare_grace_periods(
    reports: DataFrame,
    window_sizes: Sequence[int] = WINDOW_CHOICES,
    grace_periods: Sequence[int] = GRACE_CHOICES,
) -> DataFrame:
    """Count the dropped late reports and affected windows for each window size and grace period.

    A report is dropped if an earlier delivery reached its window's end plus the grace period. The
    reports are read once and pre-aggregated by delivery and time bucket for all configurations.
    """
    buckets = per_window(
        reports.filter(present("time_s")), math.gcd(*window_sizes), "delivery"
    ).agg(F.max("time_s").alias("latest_time"), count("*").alias("n_reports"))
    buckets = materialize(buckets, "slots")
    # Add a zero-count bucket so every configuration gets a row even if the feed is empty.
    empty_bucket = reports.sparkSession.range(1).select(lit(0).alias("n_reports"))
    timed_buckets = with_stream_time(buckets, buckets).unionByName(
        empty_bucket, allowMissingColumns=True
    )

    configs = (
        struct(
            lit(window_size).alias("window_seconds"),
            lit(grace_period).alias("grace_seconds"),
        )
        for window_size, grace_period in product(window_sizes, grace_periods)
    )
    window_end = window_start(col("window_seconds"), "latest_time") + col(
        "window_seconds"
    )
    is_late = col("stream_time") >= window_end + col("grace_seconds")
    return (
        timed_buckets.select("*", inline(array(*configs)))
        .groupBy("window_seconds", "grace_seconds")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.sum(when(is_late, col("n_reports")).otherwise(0)).alias("n_lost"),
            count_distinct(when(is_late, window_end)).alias("n_windows_hit"),
        )
    )


def find_outages(reports: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Find gaps of more than ``max_gap`` seconds between an expressway's reports.

    No such gap fits within a window of that length, so only the first and last time of each
    window are sorted, regardless of traffic volume.
    """
    time_bounds = per_window(
        reports.filter(present("xway", "time_s")), max_gap + 1, "xway"
    ).agg(F.min("time_s").alias("next_seen"), F.max("time_s").alias("until"))
    last_seen = F.lag("until").over(Window.partitionBy("xway").orderBy("window_start"))
    return (
        time_bounds.select("xway", last_seen.alias("last_seen"), "next_seen")
        .withColumn("gap_seconds", col("next_seen") - col("last_seen"))
        .filter(col("gap_seconds") > max_gap)
    )


@query
def time_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each expressway's reports arrive out of event-time order."""
    return audit_time_order(position_reports(spark, data_dir))


@query
def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late reports each grace period would drop, for short and hourly windows."""
    return compare_grace_periods(position_reports(spark, data_dir))


@query
def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no reports from an expressway, which silently lower its counts."""
    return find_outages(position_reports(spark, data_dir))
