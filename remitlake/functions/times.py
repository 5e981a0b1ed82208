"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``unix_micros`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    substring_index,
    trunc,
    unix_micros,
    weekday,
)

from remitlake.schemas import DATE, TEXT, TIME

MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1)


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def time_literal(timestamp: datetime | None) -> Column:
    """Build a timezone-naive timestamp literal; ``F.lit`` would apply the system time zone."""
    return lit(None if timestamp is None else timestamp.isoformat(sep=" ")).cast(TIME)


def day_literal(day: date) -> Column:
    """Build a date literal; ``F.lit`` cannot handle the earliest years."""
    return lit(day.isoformat()).cast(DATE)


def interval(duration: str) -> Column:
    """Build an interval literal, such as ``interval("30 minutes")``."""
    return expr(f"INTERVAL {duration}")


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _column(timestamp).cast(DATE)


def week_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def weekday_of(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day_of(timestamp)) + 1


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end`` as an integer."""
    return call_function(
        "div", _column(end) - _column(start), interval("1 microsecond")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(time_literal(_EPOCH), timestamp)


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a timezone-naive timestamp in UTC."""
    return time_literal(_EPOCH) + interval("1 microsecond") * unix_micros(instant)


def format_seconds(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, truncated to seconds. Use for display, not comparison."""
    return substring_index(_column(timestamp).cast(TEXT), ".", 1)
