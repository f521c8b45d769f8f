"""The time range that a job processes."""

from __future__ import annotations

from dataclasses import dataclass

NANOS_PER_SECOND = 1_000_000_000
HOUR = 3600
DAY = 86400


@dataclass(frozen=True)
class TimeRange:
    """A time interval in epoch nanoseconds, exclusive at both ends.

    The bounds are always integers because a double lacks nanosecond precision at this magnitude.
    """

    start_ns: int
    end_ns: int

    def __post_init__(self) -> None:
        if not (isinstance(self.start_ns, int) and isinstance(self.end_ns, int)):
            raise TypeError("the bounds of a time range are whole epoch nanoseconds")

    @classmethod
    def between_seconds(cls, start: int, end: int) -> TimeRange:
        """Create a range from exclusive bounds in epoch seconds."""
        return cls(start * NANOS_PER_SECOND, end * NANOS_PER_SECOND)

    @property
    def first_second(self) -> int:
        """The earliest whole second inside the range."""
        return self.start_ns // NANOS_PER_SECOND + 1

    @property
    def last_second(self) -> int:
        """The latest whole second inside the range."""
        return (self.end_ns - 1) // NANOS_PER_SECOND

    def holds(self, time_column: str = "time") -> str:
        """Return a SQL filter on an epoch-seconds column, simple enough for predicate pushdown."""
        return f"({time_column} >= {self.first_second} AND {time_column} <= {self.last_second})"

    def touches(self, date_column: str) -> str:
        """Return a SQL filter on a UTC date column that enables partition pruning."""
        first_day = self.first_second // DAY
        last_day = self.last_second // DAY
        return f"({date_column} >= date_from_unix_date({first_day}) AND {date_column} <= date_from_unix_date({last_day}))"

    def widened(self, seconds: int) -> TimeRange:
        """Return the range extended by `seconds` at both ends."""
        return TimeRange(
            self.start_ns - seconds * NANOS_PER_SECOND,
            self.end_ns + seconds * NANOS_PER_SECOND,
        )

    def split_at(self, epoch_second: int) -> tuple[TimeRange, TimeRange]:
        """Split the range at `epoch_second`, which belongs to the later part."""
        boundary_ns = epoch_second * NANOS_PER_SECOND
        earlier = TimeRange(self.start_ns, min(self.end_ns, boundary_ns))
        return earlier, TimeRange(max(self.start_ns, boundary_ns - 1), self.end_ns)

    def slices(self, seconds: int) -> list[TimeRange]:
        """Split the range at every multiple of `seconds`, with no gaps or overlaps."""
        if self.end_ns - self.start_ns < 2:
            return []
        step_ns = seconds * NANOS_PER_SECOND
        first_boundary_ns = (self.start_ns + 1) // step_ns * step_ns
        return [
            TimeRange(
                max(self.start_ns, boundary_ns - 1),
                min(self.end_ns, boundary_ns + step_ns),
            )
            for boundary_ns in range(first_boundary_ns, self.end_ns, step_ns)
        ]


# 3 August 2017 11:01:45 to 8 August 2017 12:42:48 UTC.
DEFAULT_RANGE = TimeRange(1501758105000000000, 1502196168000000000)

# 6 August 2017 00:00 UTC: time-based splits train on data before this cutoff and evaluate on the rest.
DEFAULT_CUTOFF = 1501977600
