"""Per-segment speed distributions and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from milepost.catalog import query
from milepost.functions.predicates import in_valid_range, is_valid_flow_reading, present
from milepost.functions.times import MINUTE, hour_start
from milepost.operators.joins import look_up
from milepost.operators.windows import vehicle_averages
from milepost.road import ROAD_SEGMENT
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

MIN_PEERS = 2


def speed_percentiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Compute exact nearest-rank speed percentiles per segment and hour.

    Valid speeds take only 101 values, so a histogram represents a group of any size exactly.
    """
    group_keys = (*ROAD_SEGMENT, "hour_start")
    histogram = (
        reports.filter(in_valid_range("speed") & present("time_s", *ROAD_SEGMENT))
        .groupBy(*ROAD_SEGMENT, hour_start(), "speed")
        .count()
    )
    by_speed = Window.partitionBy(*group_keys).orderBy("speed")
    full_frame = by_speed.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "n_up_to": F.sum("count").over(by_speed),
            "n_reports": F.sum("count").over(full_frame),
        }
    )
    conditions = {p: col("n_up_to") * 100 >= col("n_reports") * p for p in percentiles}
    return cumulative.groupBy(*group_keys, "n_reports").agg(
        *(
            F.min(when(cond, col("speed"))).alias(f"p{p}")
            for p, cond in conditions.items()
        )
    )


def find_speed_outliers(
    reports: DataFrame, margin: int = 20, window_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Find vehicles whose average speed differs from their peers' mean by more than ``margin``.

    Peers are the other vehicles in the same cell (segment and window). The leave-one-out mean is
    derived from cell totals, so there is no self-join and no task needs a whole cell. Only cells
    whose slowest or fastest vehicle is an outlier are joined back.
    """
    cell_keys = (*ROAD_SEGMENT, "window_start")
    readings = reports.filter(
        is_valid_flow_reading() & present("time_s", "vid", *ROAD_SEGMENT)
    )
    averages = vehicle_averages(readings, window_seconds, ROAD_SEGMENT)
    vehicles = materialize(
        averages.select(*cell_keys, "vid", "avg_speed"), "cell-speeds"
    )

    def peer_speed(speed_col: str) -> Column:
        return try_divide(col("speed_sum") - col(speed_col), "n_peers")

    def is_outlier(speed_col: str) -> Column:
        return F.abs(col(speed_col) - peer_speed(speed_col)) > margin

    totals = vehicles.groupBy(*cell_keys).agg(
        (count("*") - 1).alias("n_peers"),
        F.sum("avg_speed").alias("speed_sum"),
        F.min("avg_speed").alias("slowest"),
        F.max("avg_speed").alias("fastest"),
    )
    has_outlier = (col("n_peers") >= MIN_PEERS) & (
        is_outlier("slowest") | is_outlier("fastest")
    )
    outlier_cells = materialize(
        totals.filter(has_outlier).drop("slowest", "fastest"), "cell-totals"
    )
    return (
        look_up(vehicles, outlier_cells, cell_keys)
        .filter(is_outlier("avg_speed"))
        .select(
            *vehicles.columns, "n_peers", peer_speed("avg_speed").alias("peer_speed")
        )
    )


@query
def segment_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p85 and p95 speeds per segment and hour, for setting speed limits."""
    return speed_percentiles(position_reports(spark, data_dir))


@query
def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles much faster or slower than nearby traffic, regardless of the speed limit."""
    return find_speed_outliers(position_reports(spark, data_dir))
