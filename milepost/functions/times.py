"""Time arithmetic on integer Unix epoch seconds.

Windows are computed directly on the integers, so they work for all 64-bit times, including
negative values, and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_subtract,
    when,
)

MINUTE = 60
HOUR = 3600

# Inclusive range of epoch seconds from the start of year 1 to the end of year 9999.
CALENDAR_RANGE = (-62_135_596_800, 253_402_300_799)


def window_start(seconds: int | Column, time: str | Column = "time_s") -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``time``."""
    return try_subtract(time, pmod(time, lit(seconds)))


def hour_start(time: str | Column = "time_s") -> Column:
    """Round ``time`` down to the hour and alias it as ``hour_start``."""
    return window_start(HOUR, time).alias("hour_start")


def sliding_window_starts(seconds: int, slide: int, time: str = "time_s") -> Column:
    """Return an array of the starts of all sliding windows containing ``time``, ``slide`` apart."""
    if not 0 < slide <= seconds:
        raise ValueError(
            f"the slide must be between 1 and {seconds} seconds, not {slide}"
        )
    first_start = window_start(slide, col(time) - seconds) + slide
    return sequence(first_start, window_start(slide, time), lit(slide))


def event_timestamp(time: str = "time_s") -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(col(time).between(*CALENDAR_RANGE), timestamp_seconds(time))
