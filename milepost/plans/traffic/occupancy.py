"""Road occupancy metrics: per-minute segment statistics, lane usage and peak occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from milepost.catalog import query
from milepost.functions.numbers import truncated_mean
from milepost.functions.predicates import in_valid_range, present
from milepost.functions.times import MINUTE, hour_start, window_start
from milepost.operators.tracks import (
    VEHICLE_KEYS,
    changed,
    with_previous_report,
    is_next_step,
)
from milepost.operators.windows import per_window
from milepost.road import ROAD_SEGMENT
from milepost.sources.tables import position_reports


def summarize_segment_minutes(reports: DataFrame) -> DataFrame:
    """Aggregate counts and mean speed per segment and minute, weighting vehicles equally."""
    valid_reports = reports.filter(
        in_valid_range("speed") & present("time_s", "vid", *ROAD_SEGMENT)
    )
    per_vehicle = per_window(valid_reports, MINUTE, *ROAD_SEGMENT, "vid").agg(
        count("*").alias("n_reports"), avg("speed").alias("own_speed")
    )
    return per_vehicle.groupBy(
        *ROAD_SEGMENT, col("window_start").alias("minute_start")
    ).agg(
        F.sum("n_reports").alias("n_reports"),
        count("*").alias("n_vehicles"),
        avg("own_speed").alias("mean_speed"),
    )


def compare_lanes(reports: DataFrame) -> DataFrame:
    """Aggregate reports, inbound lane changes, share and speed per carriageway, hour and lane."""
    lane_stats = (
        with_previous_report(reports, compare=["dir", "lane"])
        .rows()
        .groupBy("xway", "dir", hour_start(), "lane")
        .agg(
            count("*").alias("n_reports"),
            count_if(is_next_step() & changed("lane")).alias("n_changes_in"),
            truncated_mean().alias("avg_speed"),
        )
    )
    hour_keys = ("xway", "dir", "hour_start")
    share = col("n_reports") / F.sum("n_reports").over(Window.partitionBy(*hour_keys))
    return lane_stats.select(
        *hour_keys,
        "lane",
        "n_reports",
        "n_changes_in",
        share.alias("share"),
        "avg_speed",
    )


def find_peak_occupancy(
    reports: DataFrame, presence_seconds: int = MINUTE
) -> DataFrame:
    """Return peak occupancy, its earliest time and total vehicle-seconds per expressway.

    A vehicle counts as present for ``presence_seconds`` after each report. Time is bucketed into
    slots of that length and the count restarts in each, so no running total spans multiple slots.
    """
    deltas = (
        _presence_by_slot(reports, presence_seconds)
        .select("xway", "slot", inline(_occupancy_change_events()))
        .filter(present("second"))
        .groupBy("xway", "slot", "second")
        .agg(F.sum("change").alias("change"))
    )
    slot_window = Window.partitionBy("xway", "slot").orderBy("second")
    occupancy = deltas.select(
        "xway",
        (col("slot") + col("second")).alias("since"),
        F.sum("change").over(slot_window).alias("vehicles"),
        (lead("second", 1, presence_seconds).over(slot_window) - col("second")).alias(
            "lasts"
        ),
    )
    return occupancy.groupBy("xway").agg(
        F.max("vehicles").alias("peak_vehicles"),
        max_by("since", struct("vehicles", -col("since"))).alias("peak_time"),
        F.sum(col("vehicles") * col("lasts")).alias("vehicle_seconds"),
    )


def _presence_by_slot(reports: DataFrame, seconds: int) -> DataFrame:
    """Return each vehicle's presence per slot: before offset ``leaves`` and from ``arrives`` on.

    A report covers the rest of its own slot, and the next slot up to the same offset.
    """
    report_slot = window_start(seconds)
    offset = col("time_s") - report_slot
    return (
        reports.filter(present("time_s", *VEHICLE_KEYS))
        .withColumn("slot", explode(array(report_slot, report_slot + seconds)))
        .groupBy(*VEHICLE_KEYS, "slot")
        .agg(
            F.max(when(col("slot") != report_slot, offset).otherwise(0)).alias(
                "leaves"
            ),
            F.min(when(col("slot") == report_slot, offset)).alias("arrives"),
        )
    )


def _occupancy_change_events() -> Column:
    events = ((lit(0), 1), (least("leaves", "arrives"), -1), (col("arrives"), 1))
    return array(
        *(struct(sec.alias("second"), lit(n).alias("change")) for sec, n in events)
    )


@query
def segment_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle count and mean speed per segment and minute, weighting vehicles equally."""
    return summarize_segment_minutes(position_reports(spark, data_dir))


@query
def lane_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lanes by traffic share, mean speed and number of inbound lane changes."""
    return compare_lanes(position_reports(spark, data_dir))


@query
def peak_vehicles_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent vehicle count and total vehicle-seconds per expressway."""
    return find_peak_occupancy(position_reports(spark, data_dir))
