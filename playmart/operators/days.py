"""Date partition helpers that let incremental jobs read and write only the days affected by a batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, unix_date, when, year

from playmart.functions.epoch import day_no

# Timestamps outside these years come from faulty clocks. Like nulls, they map to a null day and month 0, so they
# share one partition however scattered they are, and no list of days spans more than a century.
PLAUSIBLE_YEARS = range(2000, 2100)
_FIRST_DAY = date(PLAUSIBLE_YEARS[0], 1, 1)
_LAST_DAY = date(PLAUSIBLE_YEARS[-1], 12, 31)

# Partition days, as returned by ``partition_day``.
Days = Collection[date | None]


def partition_day(day: Column | str) -> Column:
    """Return a date's partition day: the date itself, or null if it is outside ``PLAUSIBLE_YEARS``."""
    day = col(day) if isinstance(day, str) else day
    return when(day.between(_FIRST_DAY, _LAST_DAY), day)


def count_rows_by_day(df: DataFrame, day: Column | str) -> Counter[date | None]:
    """Return the row count for each partition day."""
    return Counter(dict(df.groupBy(partition_day(day)).count().collect()))


def with_adjacent_days(days: Days) -> set[date | None]:
    """Expand the days to include the partition days of each one's previous and next day."""
    expanded = {day + timedelta(offset) for day in days if day for offset in (-1, 0, 1)}
    partition_days = {day if day.year in PLAUSIBLE_YEARS else None for day in expanded}
    return (
        partition_days | {None, _FIRST_DAY, _LAST_DAY}
        if None in days
        else partition_days
    )


def on_days(day: Column, days: Days) -> Column:
    """Build a predicate that matches rows whose partition day is in ``days``."""
    in_days = unix_date(day).isin(sorted(map(day_no, filter(None, days))))
    return in_days | partition_day(day).isNull() if None in days else in_days


def month_key(timestamp: Column | str) -> Column:
    """Return a timestamp's month partition key as the integer yyyymm, or 0 if it is null or out of range."""
    in_range = year(timestamp).between(PLAUSIBLE_YEARS[0], PLAUSIBLE_YEARS[-1])
    return when(in_range, year(timestamp) * 100 + month(timestamp)).otherwise(0)


def month_keys(days: Days) -> set[int]:
    """Return the ``month_key`` values for the given days."""
    return {day.year * 100 + day.month if day else 0 for day in days}
