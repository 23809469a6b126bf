"""Report filters, written as simple comparisons to allow Parquet predicate pushdown."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from milepost.road import (
    EASTBOUND,
    EXIT_LANE,
    FAST_LANE,
    SLOW_LANE,
    VALID_RANGES,
    SpeedCheck,
)


def present(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def in_valid_range(column: str) -> Column:
    """Match rows where the given speed, lane, direction or segment column is in its valid range."""
    return col(column).between(*VALID_RANGES[column])


def in_exit_lane() -> Column:
    """Match reports from an exit ramp, in either direction."""
    return col("lane") == EXIT_LANE


def in_travel_lane() -> Column:
    """Match reports from a travel lane, excluding ramps."""
    return col("lane").between(FAST_LANE, SLOW_LANE)


def is_valid_flow_reading() -> Column:
    """Match travel-lane reports with a valid speed, for use in traffic flow metrics."""
    return in_travel_lane() & in_valid_range("speed")


def eastbound() -> Column:
    """Match eastbound reports (the direction of increasing segment numbers)."""
    return col("dir") == EASTBOUND


def on_segment(segment: int) -> Column:
    """Match reports on the given segment, in any lane and direction."""
    return col("seg") == segment


def in_speed_check_zone(check: SpeedCheck) -> Column:
    """Match eastbound reports within the speed check's segment range."""
    return eastbound() & col("seg").between(check.start_segment, check.end_segment)


def has_vehicle_speed() -> Column:
    """Match reports with all the fields required to average a vehicle's speed per expressway."""
    return present("time_s", "vid", "speed", "xway")


def is_speed_check_reading(check: SpeedCheck) -> Column:
    """Match reports that count toward a vehicle's average speed in a speed check."""
    return in_speed_check_zone(check) & has_vehicle_speed()
