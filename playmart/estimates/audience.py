"""Listener counts from HyperLogLog sketches. Tasks shuffle one sketch per group instead of its user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    stack,
    trunc,
)

from playmart.behaviour.events import filter_valid_events, is_song_start
from playmart.functions.epoch import utc_day, week_start
from playmart.schema import Table, fields
from playmart.storage.warehouse import Warehouse

# 2 ** 13 registers: about 1.2% standard error and 4 KB per sketch; low-cardinality sketches are smaller and exact.
SKETCH_BITS = 13

DAILY_AUDIENCE = Table(
    "daily_audience", fields(day="date", sketch="binary"), primary_key="day"
)


def artist_listeners(events: DataFrame) -> DataFrame:
    """Return the exact song-start count and approximate distinct listener count for each artist in the log."""
    return (
        filter_valid_events(events, "artist", "userid")
        .filter(is_song_start())
        .groupBy("artist")
        .agg(
            count("*").alias("event_rows"),
            hll_sketch_estimate(hll_sketch_agg("userid", SKETCH_BITS)).alias(
                "listeners"
            ),
        )
    )


def add_daily_audience(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> None:
    """Merge the events' listeners into the stored daily sketches. Safe for late and duplicate events."""
    table = warehouse.snapshot(DAILY_AUDIENCE)
    song_starts = filter_valid_events(events, "userid", "ts").filter(is_song_start())
    new_sketches = song_starts.groupBy(utc_day("ts").alias("day")).agg(
        hll_sketch_agg("userid", SKETCH_BITS).alias("sketch")
    )
    merged = (
        table.read()
        .unionByName(new_sketches)
        .groupBy("day")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    table.replace(merged, load_id)


def estimate_period_listeners(warehouse: Warehouse) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time distinct listeners using only the stored sketches."""
    starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": trunc("day", "month"),
        "all": lit(None),
    }
    periods = stack(
        lit(len(starts)),
        *(expr for grain, start in starts.items() for expr in (lit(grain), start)),
    )
    sketches = (
        warehouse.snapshot(DAILY_AUDIENCE)
        .read()
        .select("*", periods.alias("grain", "period"))
    )
    merged = sketches.groupBy("grain", "period").agg(
        coalesce("period", F.min("day")).alias("period_start"),
        count("*").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
    )
    return merged.drop("period")
