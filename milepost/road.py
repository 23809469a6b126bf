"""Shared road model constants and speed check configuration."""

from __future__ import annotations

from dataclasses import dataclass, fields

# Lane and direction codes in a position report.
ENTRY_LANE = 0
FAST_LANE = 1
SLOW_LANE = 3
EXIT_LANE = 4
EASTBOUND = 0
WESTBOUND = 1

# Key columns that identify one segment of one carriageway.
ROAD_SEGMENT = ("xway", "dir", "seg")

# Inclusive (min, max) bounds for a valid reading.
VALID_RANGES = {
    "speed": (0, 100),
    "lane": (ENTRY_LANE, EXIT_LANE),
    "dir": (EASTBOUND, WESTBOUND),
    "seg": (0, 99),
}

# Vehicles report at least every 30 seconds, so reports at most this far apart are consecutive.
MAX_STEP_SECONDS = 45

# Maximum number of segments a vehicle can travel between consecutive reports.
MAX_STEP_SEGMENTS = 2

# A vehicle or expressway with no reports for longer than this is considered offline.
MAX_GAP_SECONDS = 120

# Default segment for the segment reports.
MONITORED_SEGMENT = 47


def require_integer(name: str, value: object, minimum: int = -(2**31)) -> None:
    """Validate that a job parameter is a 32-bit integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"{name} must be an integer, not {value!r}")
    if not minimum <= value < 2**31:
        raise ValueError(
            f"{name} must be between {minimum} and {2**31 - 1}, not {value}"
        )


@dataclass(frozen=True)
class SpeedCheck:
    """A limit on the mean speed of eastbound vehicles, per window, over a range of segments.

    The range is inclusive at both ends. A reversed range is allowed and matches no segments.
    """

    speed_limit: int
    window_seconds: int
    start_segment: int
    end_segment: int

    def __post_init__(self) -> None:
        for field in fields(self):
            require_integer(field.name, getattr(self, field.name))
        require_integer("window_seconds", self.window_seconds, minimum=1)


# Default speed check for the speeding reports.
CONTROLLED_ZONE = SpeedCheck(
    speed_limit=45, window_seconds=30, start_segment=45, end_segment=60
)
