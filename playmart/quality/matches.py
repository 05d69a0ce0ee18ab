"""Checks for unmatched rows, fan-out and false matches in the fact table's join on artist and title.

Both sides are aggregated per track before joining, so fan-out is measured without materializing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from playmart.functions.epoch import utc_day, valid_millis
from playmart.functions.numbers import sum_if, sum_or_zero
from playmart.functions.text import truncate_utf8
from playmart.operators.joins import lookup_join
from playmart.plans.star import Star, prepare_song_lookup
from playmart.schema import STAGING_EVENTS, TRACK_COLUMNS

# Truncation never splits a UTF-8 character, so the result can be up to this many bytes below the column width.
_MAX_SHORTFALL = 3


def join_fanout(star: Star) -> DataFrame:
    """Return the played tracks that match multiple song records, with the joined row count for each."""
    song_counts = (
        prepare_song_lookup(star.records, "song_id")
        .groupBy(TRACK_COLUMNS)
        .agg(count("*").alias("song_rows"), count_distinct("song_id").alias("song_ids"))
    )
    event_counts = star.events.groupBy(TRACK_COLUMNS).agg(
        count("*").alias("event_rows")
    )
    return event_counts.join(
        song_counts.filter("song_rows > 1"), TRACK_COLUMNS
    ).selectExpr(
        "song AS title",
        "artist AS artist_name",
        "event_rows",
        "song_rows",
        "song_ids",
        "event_rows * song_rows AS joined_rows",
    )


def unmatched_songs(star: Star) -> DataFrame:
    """Return played songs with no catalogue match and the reason: missing name, unknown song or unknown artist."""
    play_counts = (
        star.events.filter("page = 'NextSong'")
        .groupBy(TRACK_COLUMNS)
        .agg(
            count("*").alias("event_rows"), count_distinct("userid").alias("listeners")
        )
    )
    tracks = prepare_song_lookup(star.records).distinct()
    artists = tracks.select("artist").distinct().withColumn("known", lit(True))
    reason = (
        when(isnull("artist") | isnull("song"), "missing_name")
        .when(col("known"), "unknown_song")
        .otherwise("unknown_artist")
    )
    unmatched = lookup_join(
        play_counts.join(tracks, TRACK_COLUMNS, "left_anti"), artists, "artist"
    )
    return unmatched.select(
        *TRACK_COLUMNS, "event_rows", "listeners", reason.alias("reason")
    )


def daily_reconciliation(star: Star) -> DataFrame:
    """Reconcile daily row counts from staging to the fact table. Events without a valid timestamp get a null date."""
    event_date = utc_day(valid_millis("ts")).alias("event_date")
    event_counts = star.events.groupBy(event_date, *TRACK_COLUMNS).agg(
        count("*").alias("events"), count_if(col("page") == "NextSong").alias("starts")
    )
    song_counts = (
        prepare_song_lookup(star.records)
        .groupBy(TRACK_COLUMNS)
        .agg(count("*").alias("records"))
    )
    plays = star.plays_with("start_time").selectExpr(
        "to_date(start_time) AS event_date", "1 AS plays"
    )
    combined = event_counts.join(song_counts, TRACK_COLUMNS, "left").unionByName(
        plays, allowMissingColumns=True
    )
    return combined.groupBy("event_date").agg(
        sum_or_zero("events").alias("event_rows"),
        sum_or_zero("starts").alias("song_rows"),
        sum_if(isnotnull("records"), "events").alias("matched_rows"),
        sum_if(isnull("records"), "starts").alias("lost_song_rows"),
        sum_or_zero(col("events") * col("records")).alias("joined_rows"),
        sum_or_zero("plays").alias("fact_rows"),
    )


def truncation_collisions(events: DataFrame, records: DataFrame) -> DataFrame:
    """Find event and catalogue join keys that match only after truncation. Inputs must be untruncated."""
    event_counts = _long_tracks(events, "event_rows")
    song_counts = _long_tracks(prepare_song_lookup(records), "song_rows")
    pairs = event_counts.join(
        song_counts.withColumnsRenamed({"artist": "artist_name", "song": "title"}),
        "cut_track",
    )
    return pairs.filter("artist != artist_name OR song != title").select(
        *TRACK_COLUMNS, "artist_name", "title", "event_rows", "song_rows"
    )


def _long_tracks(df: DataFrame, count_alias: str) -> DataFrame:
    """Count rows per track whose artist or title is long enough to be truncated or to match a truncated value."""
    widths = {name: STAGING_EVENTS.widths[name] for name in TRACK_COLUMNS}
    is_long = " OR ".join(
        f"octet_length({name}) >= {width - _MAX_SHORTFALL}"
        for name, width in widths.items()
    )
    truncated_key = struct(
        *(truncate_utf8(name, width).alias(name) for name, width in widths.items())
    )
    counts = (
        df.dropna(subset=TRACK_COLUMNS)
        .filter(is_long)
        .groupBy(TRACK_COLUMNS)
        .agg(count("*").alias(count_alias))
    )
    return counts.withColumn("cut_track", truncated_key)
