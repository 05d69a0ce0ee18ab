"""Convert epoch milliseconds to UTC timestamps, dates and calendar parts.

Everything here is integer or ``timestamp_ntz`` arithmetic. Spark's ``timestamp_millis`` and ``date_trunc``
use the session time zone, which would shift events across days and lose the hour skipped by daylight saving time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    month,
    weekday,
    weekofyear,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MILLIS_PER_HOUR = 1_000 * SECONDS_PER_HOUR
MILLIS_PER_DAY = 1_000 * SECONDS_PER_DAY

# Valid timestamp range: 0001-01-01 (inclusive) to 10000-01-01 (exclusive).
CALENDAR_START_MILLIS = -62_135_596_800_000
CALENDAR_END_MILLIS = 253_402_300_800_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def valid_millis(column: str) -> Column:
    """Return the named epoch-millisecond column, with values outside the years 1 to 9999 set to null."""
    in_range = (
        f"`{column}` >= {CALENDAR_START_MILLIS} AND `{column}` < {CALENDAR_END_MILLIS}"
    )
    return expr(f"IF({in_range}, `{column}`, NULL)")


def millis_to_seconds(millis: Column | str) -> Column:
    """Convert epoch milliseconds to seconds, truncating toward zero: -1500 becomes -1."""
    return call_function("div", millis, lit(1_000))


def period_index(millis: Column | str, period_seconds: int) -> Column:
    """Truncate to whole seconds and return the index of the enclosing fixed-length period since the epoch."""
    return floor(millis_to_seconds(millis) / period_seconds)


def time_from_seconds(seconds: Column) -> Column:
    return expr(_EPOCH) + seconds * expr("INTERVAL '1' SECOND")


def time_from_millis(millis: Column) -> Column:
    return expr(_EPOCH) + millis * expr("INTERVAL '0.001' SECOND")


def start_time(column: str) -> Column:
    """Convert the named epoch-millisecond column to the warehouse's time key: UTC, with second precision."""
    return time_from_seconds(millis_to_seconds(valid_millis(column)))


def utc_day(millis: Column | str) -> Column:
    return date_from_unix_date(period_index(millis, SECONDS_PER_DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(day, weekday(day))


def day_no(day: date) -> int:
    """Return the number of days from the Unix epoch to the date."""
    return (day - date(1970, 1, 1)).days


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns. Uses the ISO week but the calendar year; weekday 0 is Sunday."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": dayofweek(timestamp) - 1,
    }
