"""Vehicle tracks: reports ordered by event time, then arrival, deduplicated on ``report_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from milepost.functions.predicates import eastbound, present
from milepost.operators.ordering import OrderedRows, order_within_keys, previous
from milepost.road import MAX_STEP_SECONDS

VEHICLE_KEYS = ("xway", "vid")
TRACK_ORDER = ("time_s", "report_id")


def with_previous_report(
    reports: DataFrame, compare: Sequence[str], vehicle: Sequence[str] = VEHICLE_KEYS
) -> OrderedRows:
    """Add lag columns: ``previous_time_s`` and a ``previous_<column>`` per column in ``compare``.

    Reports with a null time, vehicle key or compared column are dropped.
    """
    valid_reports = reports.filter(present("time_s", *vehicle, *compare))
    lag_columns = {
        f"previous_{name}": previous(col(name)) for name in ("time_s", *compare)
    }
    return order_within_keys(valid_reports, vehicle, TRACK_ORDER).scan(**lag_columns)


def seconds_since_previous() -> Column:
    """Return the seconds since the previous report; null for a track's first report."""
    return col("time_s") - col("previous_time_s")


def segments_advanced() -> Column:
    """Return the segments moved since the previous report; negative if moving the wrong way."""
    segment_delta = col("seg").cast("bigint") - col("previous_seg")
    return when(eastbound(), segment_delta).otherwise(-segment_delta)


def changed(column: str) -> Column:
    """Check whether a column differs from the previous report; null for a track's first report."""
    return col(column) != col(f"previous_{column}")


def is_next_step() -> Column:
    """Check for an unchanged direction 1 to ``MAX_STEP_SECONDS`` after the previous report."""
    return seconds_since_previous().between(1, MAX_STEP_SECONDS) & ~changed("dir")
