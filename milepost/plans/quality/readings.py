"""Validate and impute a vehicle's readings using its preceding and following reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nvl,
    struct,
    try_divide,
    when,
)

from milepost.catalog import query
from milepost.functions.predicates import in_valid_range, present
from milepost.operators.ordering import first_after, order_within_keys, last_before
from milepost.operators.tracks import (
    TRACK_ORDER,
    VEHICLE_KEYS,
    changed,
    with_previous_report,
    seconds_since_previous,
    segments_advanced,
)
from milepost.road import MAX_GAP_SECONDS, MAX_STEP_SECONDS, MAX_STEP_SEGMENTS
from milepost.sources.scratch import materialize
from milepost.sources.tables import position_reports

# An id is considered shared if its impossible moves reach both this count and this one-in-N rate.
# A single outlier reading produces two impossible moves.
MIN_IMPOSSIBLE_MOVES = 5
MOVES_PER_IMPOSSIBLE_MOVE = 10


def find_implausible_moves(reports: DataFrame) -> DataFrame:
    """Count each id's moves that switch expressway, jump segments or go the wrong way.

    A move is two consecutive reports of an id, on any expressways, and is counted under the first
    matching anomaly type. Ids with no anomalies are excluded.
    """
    moves = with_previous_report(
        reports, compare=["xway", "dir", "seg"], vehicle=["vid"]
    ).rows()
    segment_delta = segments_advanced()
    anomaly_type = (
        when(changed("xway"), "n_road_switches")
        .when(F.abs(segment_delta) > MAX_STEP_SEGMENTS, "n_jumps")
        .when(
            in_valid_range("dir") & ~changed("dir") & (segment_delta < 0), "n_wrong_way"
        )
    )
    anomaly_cols = ("n_road_switches", "n_jumps", "n_wrong_way")
    return (
        moves.filter(seconds_since_previous() <= MAX_STEP_SECONDS)
        .groupBy("vid")
        .agg(
            count("*").alias("n_moves"),
            *(count_if(anomaly_type == name).alias(name) for name in anomaly_cols),
        )
        .filter(greatest(*anomaly_cols) > 0)
    )


def find_shared_ids(reports: DataFrame) -> DataFrame:
    """Return each ``vid`` with enough impossible moves to indicate use by multiple vehicles."""
    impossible_count = col("n_road_switches") + col("n_jumps")
    is_frequent = impossible_count * MOVES_PER_IMPOSSIBLE_MOVE >= col("n_moves")
    shared_ids = find_implausible_moves(reports).filter(
        (impossible_count >= MIN_IMPOSSIBLE_MOVES) & is_frequent
    )
    return materialize(shared_ids.select("vid"), "shared-ids")


def interpolate_speeds(reports: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Impute each missing speed from the vehicle's nearest readings within ``max_gap`` seconds.

    Interpolate linearly when there is a reading on both sides, and forward- or backward-fill when
    there is only one. With no reading in range, the speed stays null.
    """
    speed = col("speed").cast("double").alias("speed")
    reading = when(present("speed"), struct("time_s", speed))
    tracks = order_within_keys(
        reports.filter(present("time_s", *VEHICLE_KEYS)), VEHICLE_KEYS, TRACK_ORDER
    )
    with_neighbours = tracks.scan(
        before=last_before(reading), after=first_after(reading)
    ).rows()

    def reading_within_gap(side: str) -> Column:
        return when(F.abs(col(side)["time_s"] - col("time_s")) <= max_gap, col(side))

    before, after = col("before"), col("after")
    weight = try_divide(
        col("time_s") - before["time_s"], after["time_s"] - before["time_s"]
    )
    interpolated_speed = before["speed"] + (after["speed"] - before["speed"]) * nvl(
        weight, lit(0.5)
    )
    return (
        with_neighbours.filter(~present("speed"))
        .withColumns(
            {
                "before": reading_within_gap("before"),
                "after": reading_within_gap("after"),
            }
        )
        .select(
            "report_id",
            *VEHICLE_KEYS,
            "time_s",
            (present("before").cast("int") + present("after").cast("int")).alias(
                "n_neighbours"
            ),
            coalesce(interpolated_speed, before["speed"], after["speed"]).alias(
                "filled_speed"
            ),
        )
    )


@query
def implausible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle ids whose reports imply impossible or wrong-way moves."""
    return find_implausible_moves(position_reports(spark, data_dir))


@query
def fill_missing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds from the same vehicle's neighbouring readings."""
    return interpolate_speeds(position_reports(spark, data_dir))
