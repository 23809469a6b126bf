"""Map event time to a synthetic timestamp for Spark watermarking.

Timestamps cannot represent all 64-bit epoch seconds, and the watermark would drop events before
1970. Since the watermark only needs to distinguish open windows from closed ones, the clock tracks
small advances in event time exactly and compresses large gaps: when event time jumps past all open
windows, the clock advances just enough to close them. Each window therefore closes on the same
report as it would in event time. Clock values never appear in the output.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, timestamp_seconds, window

STREAM_CLOCK = "stream_clock"

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_MAX_CLOCK_SECONDS = 9 * 10**12


@dataclass(frozen=True)
class StreamClock:
    """Tracks the ``latest`` event time seen and the offset (``shift``) from event to clock time.

    The offset is a multiple of the window duration, so window boundaries stay aligned.
    """

    window_seconds: int
    wait_seconds: int
    latest: int
    shift: int

    @classmethod
    def before_any_report(cls, window_seconds: int, wait_seconds: int) -> StreamClock:
        """Create the initial clock, which treats no event time as late."""
        shift = (1 - _EARLIEST // window_seconds) * window_seconds
        return cls(window_seconds, wait_seconds, _EARLIEST, shift)

    @property
    def open_from(self) -> int:
        """The earliest event time whose window is still open."""
        watermark = self.latest - self.wait_seconds
        return max(watermark - watermark % self.window_seconds, _EARLIEST)

    def advanced_to(self, event_time: int) -> StreamClock:
        """Return the updated clock after observing a report at ``event_time``."""
        excess_gap = max(
            0, event_time - self.latest - self.wait_seconds - 2 * self.window_seconds
        )
        skip_seconds = excess_gap - excess_gap % self.window_seconds
        return replace(
            self, latest=max(event_time, self.latest), shift=self.shift - skip_seconds
        )

    def readings_until(self, end_clock: StreamClock, time: str = "time_s") -> Column:
        """Map on-time reports to clock seconds for a batch that ends at ``end_clock``.

        Windows that are open before or after the batch keep their clock positions. Windows in a
        skipped gap open and close within the batch, and all map to the position just after the
        previously open windows.
        """
        next_window_start = (
            self.latest - self.latest % self.window_seconds + self.window_seconds
        )
        before_gap = least(time, _time_literal(next_window_start))
        after_gap = greatest(
            time, _time_literal(self.open_from + self.shift - end_clock.shift)
        )
        return greatest(self._read(before_gap), end_clock._read(after_gap))

    def _read(self, time: Column) -> Column:
        return time - _time_literal(self.latest) + (self.latest + self.shift)


def max_clock_timestamp() -> Column:
    """Return a timestamp late enough to close every window, regardless of the watermark delay."""
    return timestamp_seconds(lit(_MAX_CLOCK_SECONDS))


def clock_window(seconds: int, clock_col: str = STREAM_CLOCK) -> Column:
    """Build a Spark tumbling window over the stream clock.

    To chain windowed aggregations, pass the upstream ``window`` column as ``clock_col``.
    """
    return window(clock_col, f"{seconds} seconds")


def _time_literal(event_time: int) -> Column:
    return lit(min(event_time, _LATEST)).cast("bigint")
