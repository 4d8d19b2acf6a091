"""Event time helpers that convert epoch milliseconds to second-precision timestamps and calendar fields.

Timestamps are ``timestamp_ntz``. The expressions avoid ``date_format`` and ``date_trunc``, which convert through
the session time zone and would shift a timestamp that falls in that zone's daylight-saving gap.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this large (the year 5138) indicate epoch microseconds rather than milliseconds.
EPOCH_MILLIS_LIMIT = 10**14
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def is_epoch_millis(millis: Column) -> Column:
    return (millis >= 0) & (millis < EPOCH_MILLIS_LIMIT)


def round_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding half to even."""
    return F.rint(millis / 1000).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return _epoch() + seconds.cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def event_time(millis: Column) -> Column:
    """Convert `millis` to a UTC timestamp rounded to the nearest second, or null if out of range."""
    return F.when(
        is_epoch_millis(millis), from_epoch_seconds(round_epoch_millis(millis))
    )


def event_date(millis: Column) -> Column:
    """Convert `millis` to a UTC date without rounding, or null if out of range."""
    days = F.floor(millis / MILLIS_PER_DAY).try_cast("int")
    return F.when(is_epoch_millis(millis), F.date_from_unix_date(days))


def utc_to_local(utc_time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return (
        utc_time
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned interval of length `seconds`."""
    return from_epoch_seconds(F.floor(epoch_seconds(timestamp) / seconds) * seconds)


def format_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before `timestamp`."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def is_between(day: Column, start_date: date | None, end_date: date | None) -> Column:
    """Check whether `day` is within an inclusive date range. A bound of None leaves that side unbounded."""
    in_range = F.lit(True)
    if start_date:
        in_range &= day >= F.lit(start_date.isoformat()).cast("date")
    if end_date:
        in_range &= day <= F.lit(end_date.isoformat()).cast("date")
    return in_range


def is_weekday(timestamp: Column) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(timestamp) < 5


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return the columns of the time dimension.

    The week is the ISO week but the year is the calendar year, so 30 December can be week 1 of the old year.
    """
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": is_weekday(timestamp),
    }
