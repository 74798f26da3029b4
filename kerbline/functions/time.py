"""Arithmetic on timezone-naive (wall-clock) `timestamp_ntz` values.

`date_trunc`, `timestampdiff` and casts all convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions use only interval arithmetic, so
their results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.values import to_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Sentinel `valid_to` value for rows that are still current.
OPEN_END = datetime(2100, 1, 1)

_EPOCH = datetime(1970, 1, 1)
# Midnight on a Monday before any real timestamp, so that integer division always rounds down.
_FIRST_MONDAY = datetime(1, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def count_whole_intervals(duration: Column, interval: timedelta) -> Column:
    """Count the whole intervals in a duration, rounding towards zero."""
    return F.call_function("div", duration, F.lit(interval))


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round `ts` down to the start of its interval. Weeks start on Monday."""
    origin = timestamp_literal(_FIRST_MONDAY)
    return origin + F.lit(interval) * count_whole_intervals(
        to_column(ts) - origin, interval
    )


def to_seconds(duration: Column) -> Column:
    """Convert a duration to fractional seconds."""
    return count_whole_intervals(duration, MICROSECOND) / 1e6


def epoch_micros(ts: Column | str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return count_whole_intervals(to_column(ts) - timestamp_literal(_EPOCH), MICROSECOND)


def to_utc_instant(ts: Column | str) -> Column:
    """Interpret a `timestamp_ntz` as UTC for watermarks, which require timezone-aware timestamps."""
    return F.timestamp_micros(epoch_micros(ts))


def to_wall_clock(instant: Column | str) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC. Inverse of `to_utc_instant`."""
    return timestamp_literal(_EPOCH) + F.lit(MICROSECOND) * F.unix_micros(
        to_column(instant)
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def month_number(ts: Column | str) -> Column:
    """Return the month as a yyyyMM integer such as 202602, or 0 if `ts` is null."""
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def day_number(ts: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer such as 20260216, or 0 if `ts` is null."""
    return F.coalesce(
        F.year(ts) * 10_000 + F.month(ts) * 100 + F.dayofmonth(ts), F.lit(0)
    )
