"""Tumbling event-time window aggregations for batch and streaming input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    max_by,
    shiftright,
    sort_array,
    struct,
    when,
)

from milepost.functions.id_lists import join_ids, render_ids
from milepost.functions.numbers import truncated_mean
from milepost.functions.stream_clock import STREAM_CLOCK, clock_window
from milepost.functions.times import window_start

# Id lists are sorted and formatted in range buckets of at most 2**16 consecutive ids.
_ID_RANGE_BITS = 16


def per_window(
    reports: DataFrame, seconds: int | Column, *keys: str | Column
) -> GroupedData:
    """Group reports by ``window_start`` and the given keys.

    On a stream with a watermark, Spark emits each group once, when its window closes.
    """
    stream_keys = [clock_window(seconds)] if STREAM_CLOCK in reports.columns else []
    return reports.groupBy(
        *stream_keys, window_start(seconds).alias("window_start"), *keys
    )


def count_reports(
    reports: DataFrame, seconds: int, keys: Sequence[str] = ("xway",)
) -> DataFrame:
    """Compute ``first_time`` and ``n_reports`` per window and key, including duplicate reports."""
    return per_window(reports, seconds, *keys).agg(
        F.min("time_s").alias("first_time"), count("*").alias("n_reports")
    )


def vehicle_averages(
    reports: DataFrame, seconds: int | Column, keys: Sequence[str] = ("xway",)
) -> DataFrame:
    """Compute ``first_time``, ``n_reports`` and truncated ``avg_speed`` per window, key and vid."""
    return per_window(reports, seconds, *keys, "vid").agg(
        F.min("time_s").alias("first_time"),
        count("*").alias("n_reports"),
        truncated_mean().alias("avg_speed"),
    )


def over_limit(speed_limit: int | Column) -> Column:
    """Check whether the truncated average exceeds the limit; a mean of 45.5 does not exceed 45."""
    return col("avg_speed") > speed_limit


def fastest_vid() -> Column:
    """Aggregate to the ``vid`` with the highest non-null ``avg_speed``; the lowest id wins ties."""
    # Bitwise NOT reverses the id order and, unlike negation, cannot overflow.
    sort_key = struct("avg_speed", bitwise_not("vid"))
    return max_by("vid", when(col("avg_speed").isNotNull(), sort_key))


def fastest_vehicles(
    averages: DataFrame, keys: Sequence[str] = ("window_start", "xway")
) -> DataFrame:
    """Return the fastest ``vid``, its ``avg_speed`` and the ``n_vehicles`` count per group.

    With partial aggregation, each task shuffles only one row per group.
    """
    return averages.groupBy(*keys).agg(
        fastest_vid().alias("vid"),
        F.max("avg_speed").alias("avg_speed"),
        count("*").alias("n_vehicles"),
    )


def list_vehicles(
    averages: DataFrame, keys: Sequence[str] = ("window_start", "xway")
) -> DataFrame:
    """Return each group's earliest ``first_time``, ``n_vehicles`` and ascending ``vids`` string.

    To limit skew, large groups are split into id range buckets that are sorted and formatted in
    parallel. The final aggregation only concatenates the formatted buckets.
    """
    buckets = averages.groupBy(
        *keys, shiftright("vid", _ID_RANGE_BITS).alias("stretch")
    ).agg(
        F.min("first_time").alias("first_time"),
        count("*").alias("n_vehicles"),
        join_ids(sort_array(collect_list("vid"))).alias("ids"),
    )
    sorted_buckets = sort_array(collect_list(struct("stretch", "ids")))
    return buckets.groupBy(*keys).agg(
        F.min("first_time").alias("first_time"),
        F.sum("n_vehicles").alias("n_vehicles"),
        render_ids(sorted_buckets["ids"]).alias("vids"),
    )
