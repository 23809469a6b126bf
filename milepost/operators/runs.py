"""Merge overlapping or adjacent time intervals into maximal runs (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count_if, lit, sequence

from milepost.functions.times import HOUR, hour_start


def assign_run_ids(
    intervals: DataFrame, keys: Sequence[str], max_gap: int = 0
) -> DataFrame:
    """Add a per-key ``run`` id that increments after each gap longer than ``max_gap``.

    Intervals must have ``start_time`` and ``end_time``. Pre-aggregate reports to one interval per
    key and time window, so the work per key scales with its time range rather than its report
    count. For individual reports, see :mod:`milepost.operators.ordering`.
    """
    by_start = Window.partitionBy(*keys).orderBy("start_time")
    previous_max_end = F.max("end_time").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_after_gap", col("start_time") - previous_max_end > max_gap
    )
    return flagged.withColumn("run", count_if("_after_gap").over(by_start)).drop(
        "_after_gap"
    )


def merge_runs(
    intervals: DataFrame, keys: Sequence[str], *aggregates: Column, max_gap: int = 0
) -> DataFrame:
    """Return the keys, start, end and given aggregates of each run from :func:`assign_run_ids`."""
    bounds = (
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    )
    runs = assign_run_ids(intervals, keys, max_gap).groupBy(*keys, "run")
    return runs.agg(*bounds, *aggregates).drop("run")


def hours_spanned(margin: int = 0) -> Column:
    """Return an array of the start of each hour in an interval padded by ``margin`` seconds."""
    first = hour_start(col("start_time") - margin)
    last = hour_start(col("end_time") + margin)
    return sequence(first, last, lit(HOUR))


def is_near_hours(hours: Sequence[int], max_gap: int) -> Column:
    """Check whether an interval, padded by ``max_gap`` seconds, overlaps any of the given hours."""
    return arrays_overlap(hours_spanned(max_gap), lit(list(hours)))
