"""Approximate distinct counts, quantiles and heavy hitters from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    call_function,
    col,
    collect_list,
    count,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from milepost.catalog import query
from milepost.functions.numbers import hash_bucket
from milepost.functions.predicates import in_valid_range, present
from milepost.functions.times import hour_start
from milepost.operators.tracks import VEHICLE_KEYS
from milepost.sources.scratch import create_scratch_folder
from milepost.sources.tables import position_reports

# 2**14 registers take 8 KB and have a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Ids are sharded across this many sketches so that merging runs in parallel.
FREQUENCY_SHARDS = 16

# Tracking this many ids keeps the count error below 0.05 percent of all reports.
MAX_TRACKED_IDS = 4096


def store_vehicle_sketches(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one HyperLogLog sketch of vehicle ids per expressway and hour."""
    sketches = (
        reports.filter(present("time_s", *VEHICLE_KEYS))
        .groupBy("xway", hour_start())
        .agg(
            count("*").alias("n_reports"),
            hll_sketch_agg("vid", DISTINCT_SKETCH_BITS).alias("vehicles"),
        )
    )
    sketches.write.mode("overwrite").parquet(path)
    return reports.sparkSession.read.schema(sketches.schema).parquet(path)


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of runs into distinct counts cubed by expressway and hour."""
    totals = sketches.cube("xway", "hour_start").agg(
        F.sum("n_reports").alias("n_reports"),
        hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
    )
    grain = (
        when(present("xway", "hour_start"), "expressway_hour")
        .when(present("xway"), "expressway")
        .when(present("hour_start"), "hour")
        .otherwise("network")
    )
    return totals.select(grain.alias("grain"), "*")


def estimate_speed_quantiles(
    reports: DataFrame, percentiles: Sequence[int] = (15, 50, 85, 99)
) -> DataFrame:
    """Estimate vehicles' hourly mean speed quantiles per expressway and overall (null ``xway``)."""
    hourly_speeds = (
        reports.filter(in_valid_range("speed") & present("time_s", *VEHICLE_KEYS))
        .groupBy(*VEHICLE_KEYS, hour_start())
        .agg(avg("speed").alias("speed"))
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    rollup = hourly_speeds.rollup("xway").agg(
        lit(list(percentiles)).alias("pct"),
        count("*").alias("n_values"),
        percentile_approx("speed", probabilities, QUANTILE_ACCURACY).alias(
            "approx_speed"
        ),
    )
    quantiles = rollup.select(
        "xway", "n_values", inline(arrays_zip("pct", "approx_speed"))
    )
    return quantiles.select("xway", "pct", "n_values", "approx_speed")


def find_heavy_hitters(reports: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find ids whose estimated share of all reports is at least ``min_share``, in a single pass.

    The error bound of frequent-item sketches is independent of row order. With the default
    threshold, every id with at least 0.5 percent of the reports is returned, and none with under
    0.4 percent.
    """
    top_k = lit(math.ceil(1 / min_share))
    frequent_items = call_function(
        "approx_top_k", col("vid"), top_k, lit(MAX_TRACKED_IDS)
    )
    shards = (
        reports.filter(present("vid"))
        .groupBy(hash_bucket(FREQUENCY_SHARDS, "vid"))
        .agg(frequent_items.alias("frequent"), count("*").alias("n_reports"))
    )
    merged = shards.agg(
        flatten(collect_list("frequent")).alias("frequent"),
        F.sum("n_reports").alias("total"),
    )
    return (
        merged.select(inline("frequent"), "total")
        .toDF("vid", "approx_reports", "total_reports")
        .filter(col("approx_reports") >= col("total_reports") * min_share)
    )


@query
def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per hour, expressway and network from stored sketches."""
    path = f"{create_scratch_folder(spark, 'sketches')}/vehicles"
    return estimate_distinct_vehicles(
        store_vehicle_sketches(position_reports(spark, data_dir), path)
    )


@query
def approx_vehicle_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of vehicles' hourly mean speeds, per expressway and overall."""
    return estimate_speed_quantiles(position_reports(spark, data_dir))


@query
def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle ids with unusually high report volumes, such as default or cloned ids."""
    return find_heavy_hitters(position_reports(spark, data_dir))
