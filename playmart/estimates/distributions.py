"""Approximate session duration quantiles and heavy-hitter songs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from playmart.behaviour.events import SESSION, filter_valid_events
from playmart.schema import TRACK_COLUMNS

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Pre-aggregate sketches into this many buckets, so that no single task merges those of every input split.
_MERGE_BUCKETS = 256


def session_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate session duration percentiles by tier. A session is paid if it has any paid event."""
    sessions = (
        filter_valid_events(events, *SESSION, "ts")
        .groupBy(SESSION)
        .agg(
            (F.max("ts") - F.min("ts")).alias("duration"),
            when(bool_or(col("level") == "paid"), "paid")
            .otherwise("free")
            .alias("tier"),
        )
    )
    fractions = [percentile / 100 for percentile in percentiles]
    tier_stats = sessions.groupBy("tier").agg(
        count("*").alias("sessions"),
        percentile_approx("duration", fractions, QUANTILE_ACCURACY).alias("found"),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "found"))
    quantiles = tier_stats.select("*", by_percentile.alias("percentile", "duration_ms"))
    return quantiles.select("tier", "percentile", "sessions", "duration_ms")


def heavy_songs(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find tracks in more than ``share`` of the rows with a non-null track, in one pass with a bounded sketch.

    The frequent-items sketch is sized to keep the count error under a quarter of ``share``. A threshold of three
    quarters of ``share`` therefore misses no heavy hitter and reports no track below half of ``share``.
    """
    max_items_tracked = math.ceil(16 / share)
    track_events = events.dropna(subset=TRACK_COLUMNS).selectExpr(
        "concat(length(artist), ':', artist, song) AS track",
        f"spark_partition_id() % {_MERGE_BUCKETS} AS lane",
    )
    partial_sketches = track_events.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(track, {max_items_tracked}) AS sketch"),
        count("*").alias("rows"),
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = merged.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"
    )
    heavy_hitters = estimates.filter(
        col("count") >= 0.75 * share * col("total_rows")
    ).selectExpr(
        "*",
        "int(substring_index(item, ':', 1)) AS artist_length",
        "substring(item, instr(item, ':') + 1) AS names",
    )
    return heavy_hitters.selectExpr(
        "left(names, artist_length) AS artist",
        "substring(names, artist_length + 1) AS song",
        "count AS estimated_rows",
        "total_rows",
    )
