"""Listening activity reports by time period.

The time dimension's columns are derived from its key, so these reports apply the same expressions to the fact
table's ``start_time``. This avoids shuffling every play for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    count,
    count_distinct,
    dayofmonth,
    explode,
    expr,
    isnotnull,
    lit,
    month,
    to_date,
    when,
    year,
)

from playmart.functions.epoch import calendar_parts
from playmart.functions.numbers import sum_if
from playmart.plans.star import Star
from playmart.reports import measures


def plays_by_weekday_hour(star: Star) -> DataFrame:
    """Count plays, listeners and active days per weekday and hour."""
    plays = star.plays_with("start_time", "user_id", "level")
    enriched = plays.filter("start_time IS NOT NULL").withColumns(
        calendar_parts("start_time")
    )
    return enriched.groupBy("weekday", "hour").agg(
        measures.plays(),
        measures.count_paid_plays(),
        measures.count_listeners(),
        count_distinct(to_date("start_time")).alias("active_days"),
    )


def plays_calendar_rollup(star: Star) -> DataFrame:
    """Roll up plays and exact distinct listener and song counts by day, month, year and grand total.

    Plays are pre-aggregated to one row per user, per song and per day in each month, with a bitmask of active
    days. Task memory therefore scales with the number of users and songs, not with their active days.
    """
    period_cols = ["year", "month", "day"]
    entity_cols = ["user_id", "song_id", "played_on"]
    plays = star.plays_with("start_time", "user_id", "song_id").filter(
        "start_time IS NOT NULL"
    )
    date_parts = {"year": year, "month": month, "played_on": dayofmonth}
    enriched = plays.withColumns(
        {name: extract("start_time") for name, extract in date_parts.items()}
    )
    monthly = (
        enriched.withColumn("days", expr("shiftleft(1L, played_on)"))
        .groupingSets(
            [["year", "month", name] for name in entity_cols],
            "year",
            "month",
            *entity_cols,
        )
        .agg(bit_or("days").alias("days"), measures.plays())
    )
    grouping_sets = [
        [*period_cols[:depth], *entity_cols] for depth in range(len(period_cols))
    ]
    entity_rollup = monthly.groupingSets(
        grouping_sets, "year", "month", *entity_cols
    ).agg(bit_or("days").alias("days"), F.sum("plays").alias("plays"))
    # Every row counts towards its period total (null day). Monthly rows also count towards each day in their bitmask.
    exploded = entity_rollup.withColumn("day", explode(lit([None, *range(1, 32)])))
    totals = (
        exploded.filter("day IS NULL OR month IS NOT NULL AND getbit(days, day) = 1")
        .groupBy(period_cols)
        .agg(
            sum_if(isnotnull("played_on"), "plays").alias("plays"),
            count("user_id").alias("listeners"),
            count("song_id").alias("songs"),
        )
    )
    grain = coalesce(
        *(when(isnotnull(name), name) for name in reversed(period_cols)), lit("all")
    )
    return totals.select(grain.alias("grain"), "*")
