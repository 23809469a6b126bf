"""Fit speed and volume baselines for each segment, and flag periods that deviate from them.

Baseline speed is the median, with spread estimated from the interquartile range, so it is robust to
congestion in the training period. Baseline volume is a share of total network traffic, so an
ordinary rush hour is not flagged, but a segment with no traffic during one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lag,
    lit,
    ln,
    percentile_approx,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from milepost.catalog import query
from milepost.functions.times import MINUTE
from milepost.operators.cells import aggregate_flow_cells
from milepost.operators.joins import look_up
from milepost.operators.ordering import order_within_keys, sum_before
from milepost.operators.runs import merge_runs
from milepost.road import ROAD_SEGMENT
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

WINDOW_SECONDS = 5 * MINUTE

# Minimum number of windows with traffic required to fit a segment's baseline.
MIN_WINDOWS = 8

# Minimum vehicles per window for mean speed to represent traffic rather than a single vehicle.
MIN_VEHICLES = 3

# Lower bound on speed spread, so that low-variance segments are not flagged for minor deviations.
MIN_SPEED_SPREAD = 5.0

# Minimum absolute deviation from the expected vehicle count; anything less may be a single convoy.
MIN_VOLUME_CHANGE = 8

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_PERIOD_TYPE = (
    "struct<start_time bigint, end_time bigint, network_volume bigint, n_vehicles bigint, "
    "mean_speed double>"
)


def aggregate_segment_traffic(reports: DataFrame) -> DataFrame:
    """Compute the mean speed and vehicle count for each cell with traffic."""
    return aggregate_flow_cells(
        reports, WINDOW_SECONDS, count_distinct("vid").alias("n_vehicles")
    )


def fit_baselines(cells: DataFrame) -> DataFrame:
    """Return each segment's baseline speed, spread and traffic share as a persistable table."""
    quartiles = percentile_approx("mean_speed", [0.25, 0.5, 0.75])
    baselines = cells.groupBy(*ROAD_SEGMENT).agg(
        count("*").alias("n_windows"),
        quartiles[1].alias("normal_speed"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("speed_spread"),
        F.sum("n_vehicles").alias("volume"),
    )
    share = try_divide("volume", cells.agg(F.sum("n_vehicles")).scalar())
    return baselines.filter(col("n_windows") >= MIN_WINDOWS).withColumn(
        "normal_share", share
    )


def detect_anomalies(
    cells: DataFrame, baselines: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return each contiguous period when a segment is ``slow``, ``fast``, ``busy`` or ``quiet``.

    ``score`` is the period's maximum deviation, in standard deviations. ``observed`` and
    ``expected`` are the speed or vehicle count at that point. The baselines may be fitted on the
    same cells or on historical data.
    """
    deviations = array(_speed_deviation(), _volume_deviation())
    flagged = (
        _build_periods(cells, baselines.select(*ROAD_SEGMENT))
        .join(baselines, list(ROAD_SEGMENT))
        .select(*ROAD_SEGMENT, "start_time", "end_time", inline(deviations))
        .filter(col("score") > threshold)
    )
    max_deviation = F.max(struct("score", "observed", "expected")).alias("worst")
    periods = merge_runs(flagged, [*ROAD_SEGMENT, "kind"], max_deviation)
    return periods.select(*ROAD_SEGMENT, "kind", "start_time", "end_time", "worst.*")


def _build_periods(cells: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each cell and each gap in a segment's traffic, with the network volume in that period.

    A gap is scored as a single period, so a long one is detectable even on a low-volume segment.
    It may start before the segment's first cell. An empty sentinel cell after the network's last
    window closes any trailing gaps.
    """
    network = cells.groupBy("window_start").agg(
        F.sum("n_vehicles").alias("network_volume")
    )
    network = materialize(network, "network")
    first_window, last_window = network.agg(
        F.min("window_start"), F.max("window_start")
    ).first()
    sentinels = segments.withColumn(
        "window_start", lit(last_window).cast("bigint") + WINDOW_SECONDS
    )
    windows = network.union(sentinels.select("window_start", lit(0)).limit(1))
    running_totals = order_within_keys(windows, keys=[], order=["window_start"]).scan(
        volume_before=sum_before(col("network_volume"))
    )
    segment_window = Window.partitionBy(*ROAD_SEGMENT).orderBy("window_start")
    start = col("window_start")
    volume_before = col("volume_before")
    volume = col("network_volume")
    end = start + WINDOW_SECONDS
    gap_volume = volume_before - lag(volume_before + volume, default=0).over(
        segment_window
    )
    traffic_period = struct(start, end, volume, "n_vehicles", "mean_speed")
    gap_start = lag(end, default=first_window).over(segment_window)
    gap_period = struct(gap_start, start, gap_volume, lit(0), lit(None))
    return (
        cells.unionByName(sentinels, allowMissingColumns=True)
        .transform(
            look_up, materialize(running_totals.rows(), "volumes"), ["window_start"]
        )
        .withColumn(
            "periods",
            array(traffic_period.cast(_PERIOD_TYPE), gap_period.cast(_PERIOD_TYPE)),
        )
        .select(*ROAD_SEGMENT, inline("periods"))
    )


def _speed_deviation() -> Column:
    observed = when(col("n_vehicles") >= MIN_VEHICLES, col("mean_speed"))
    expected = col("normal_speed")
    score = (observed - expected) / greatest("speed_spread", lit(MIN_SPEED_SPREAD))
    return _deviation_struct(score, observed, expected, below="slow", above="fast")


def _volume_deviation() -> Column:
    """Score a count by the signed root of its Poisson deviance, with a continuity correction."""
    observed = col("n_vehicles").cast("double")
    expected = col("normal_share") * col("network_volume")
    sign = signum(observed - expected)
    corrected = observed - sign / 2
    deviance = 2 * (
        corrected * ln(try_divide(corrected, expected)) - corrected + expected
    )
    score = when(
        F.abs(observed - expected) >= MIN_VOLUME_CHANGE, sign * sqrt(F.abs(deviance))
    )
    return _deviation_struct(score, observed, expected, below="quiet", above="busy")


def _deviation_struct(
    score: Column, observed: Column, expected: Column, below: str, above: str
) -> Column:
    return struct(
        when(score < 0, below).otherwise(above).alias("kind"),
        F.abs(score).alias("score"),
        observed.alias("observed"),
        expected.alias("expected"),
    )


@query
def detect_unusual_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a segment's speed or volume deviates from its baseline."""
    cells = materialize(
        aggregate_segment_traffic(position_reports(spark, data_dir)), "cells"
    )
    return detect_anomalies(cells, fit_baselines(cells))
