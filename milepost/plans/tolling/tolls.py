"""Congestion-based tolls that discourage traffic from entering slow, crowded segments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    struct,
    when,
)

from milepost.catalog import query
from milepost.functions.predicates import in_exit_lane, in_valid_range, present
from milepost.functions.times import MINUTE, window_start
from milepost.operators.cells import aggregate_flow_cells
from milepost.operators.joins import look_up
from milepost.operators.ordering import last_before
from milepost.operators.tracks import (
    VEHICLE_KEYS,
    with_previous_report,
    seconds_since_previous,
    segments_advanced,
)
from milepost.plans.incidents.blockages import find_blockage_approaches
from milepost.plans.quality.readings import find_shared_ids
from milepost.road import (
    MAX_GAP_SECONDS,
    MAX_STEP_SECONDS,
    MAX_STEP_SEGMENTS,
    ROAD_SEGMENT,
)
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

_SEGMENT_MINUTE_KEYS = [*ROAD_SEGMENT, "minute_start"]


@dataclass(frozen=True)
class Tariff:
    """Toll parameters: a congested segment costs ``rate * (n_vehicles - free_vehicles) ** 2``."""

    slow_below: int = 40
    averaging_minutes: int = 5
    free_vehicles: int = 3
    rate: int = 2


STANDARD_TARIFF = Tariff()


def price_segments(reports: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute the ``toll`` per congested segment and minute, as of the start of that minute.

    The toll is based on the previous minute's ``n_vehicles`` and the ``recent_speed`` of all
    reports in the averaging period. Queues behind a blocked lane are exempt.
    """
    minute_stats = aggregate_flow_cells(
        reports,
        MINUTE,
        count_distinct("vid").alias("n_vehicles"),
        F.sum("speed").alias("speed_sum"),
    )
    segment_window = Window.partitionBy(*ROAD_SEGMENT).orderBy("window_start")
    rolling_window = segment_window.rangeBetween(
        -(tariff.averaging_minutes - 1) * MINUTE, 0
    )
    excess_vehicles = col("n_vehicles") - tariff.free_vehicles
    priced = minute_stats.select(
        *ROAD_SEGMENT,
        (col("window_start") + MINUTE).alias("minute_start"),
        "n_vehicles",
        (
            F.sum("speed_sum").over(rolling_window)
            / F.sum("n_reports").over(rolling_window)
        ).alias("recent_speed"),
        (excess_vehicles * excess_vehicles * tariff.rate).alias("toll"),
    )
    congested = priced.filter(
        (excess_vehicles > 0) & (col("recent_speed") < tariff.slow_below)
    )
    return congested.join(
        find_blockage_approaches(reports), _SEGMENT_MINUTE_KEYS, "left_anti"
    )


def bill_vehicles(reports: DataFrame, tolls: DataFrame) -> DataFrame:
    """Sum the tolls from :func:`price_segments` per vehicle and expressway.

    A vehicle pays once per segment, at the price of the minute in which it first reports from
    there, unless it is already on the exit ramp. Reports with implausible position jumps are
    ignored as unreliable. A bill flagged ``shared_id`` covers multiple vehicles and must not be
    sent to any one of them.
    """
    time_delta = seconds_since_previous()
    location = struct("dir", "seg")
    is_session_start = coalesce(time_delta > MAX_GAP_SECONDS, lit(True))
    max_segments = MAX_STEP_SEGMENTS * (floor(time_delta / MAX_STEP_SECONDS) + 1)
    is_plausible = is_session_start | (F.abs(segments_advanced()) <= max_segments)
    segment_entries = (
        with_previous_report(
            reports.filter(in_valid_range("dir")), compare=["seg", "lane"]
        )
        .scan(last_place=last_before(when(is_plausible, location)))
        .rows()
        .filter(
            is_plausible
            & (is_session_start | (location != col("last_place")))
            & ~in_exit_lane()
        )
        .select(*ROAD_SEGMENT, window_start(MINUTE).alias("minute_start"), "vid")
    )
    prices = materialize(tolls.select(*_SEGMENT_MINUTE_KEYS, "toll"), "tolls")
    bills = (
        look_up(segment_entries, prices, _SEGMENT_MINUTE_KEYS)
        .groupBy(*VEHICLE_KEYS)
        .agg(count("*").alias("n_charges"), F.sum("toll").alias("total_toll"))
    )
    shared_ids = find_shared_ids(reports).withColumn("shared", lit(True))
    flagged_bills = look_up(bills, shared_ids, ["vid"], "left")
    return flagged_bills.select(*bills.columns, present("shared").alias("shared_id"))


@query
def congestion_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute toll for each congested segment."""
    return price_segments(position_reports(spark, data_dir))


@query
def vehicle_toll_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's total toll per expressway for the congested segments it entered."""
    reports = position_reports(spark, data_dir)
    return bill_vehicles(reports, price_segments(reports))
