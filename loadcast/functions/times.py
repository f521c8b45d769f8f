"""Time arithmetic on epoch seconds. Results are in UTC regardless of the session time zone."""

from __future__ import annotations

from loadcast.time_range import DAY

MICROS_PER_SECOND = 1_000_000


def period_start(seconds: str, period_seconds: int) -> str:
    """Round epoch seconds down to a multiple of `period_seconds`."""
    return f"({seconds} - pmod({seconds}, {period_seconds}))"


def epoch_day(seconds: str = "time") -> str:
    """Convert epoch seconds to days since the epoch."""
    return f"({period_start(seconds, DAY)} div {DAY})"


def arrived_before(cutoff_seconds: int) -> str:
    """Build a pushdown-friendly predicate for rows received before the given epoch second."""
    return f"(received_at < timestamp_seconds({cutoff_seconds}))"


def arrived_between(start: int, end: int) -> str:
    """Build a pushdown-friendly `received_at` range predicate, in inclusive epoch microseconds."""
    return f"(received_at >= timestamp_micros({start}) AND received_at <= timestamp_micros({end}))"


def arrived_within(tolerance_seconds: int) -> str:
    """Build a predicate for points received within the tolerance before or after event time."""
    delay = f"unix_micros(received_at) - CAST(time AS DOUBLE) * {MICROS_PER_SECOND}"
    return f"(abs({delay}) <= {tolerance_seconds * MICROS_PER_SECOND})"
