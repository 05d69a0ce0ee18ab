"""Event-to-song matching that improves on the fact table's exact join on artist and title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from playmart.functions.epoch import time_from_millis, valid_millis
from playmart.functions.numbers import finite_or_null
from playmart.functions.text import normalize_text
from playmart.operators.edit_distance import fuzzy_join
from playmart.operators.joins import lookup_join
from playmart.plans.star import Star, prepare_song_lookup
from playmart.schema import TRACK_COLUMNS
from playmart.storage.scratch import materialize


def resolve_plays(star: Star) -> DataFrame:
    """Return one row per song start, at millisecond precision, with the best-matching song id, if any.

    When several songs share an artist and title, choose the one whose duration is closest to the length
    reported by the player. The match is computed once per track and length rather than once per event.
    """
    plays = materialize(
        star.events.filter("page = 'NextSong'").groupBy(
            valid_millis("ts").alias("ts"), "userid", "sessionid", *TRACK_COLUMNS
        )
        # Use NaN for an unknown length because, unlike null, it matches as a join key.
        .agg(
            coalesce(F.max(finite_or_null("length")), lit(float("nan"))).alias("length")
        )
    )
    song_lookup = (
        prepare_song_lookup(star.records, "song_id", "artist_id", "duration")
        .filter("song_id IS NOT NULL")
        .distinct()
    )
    duration_diff = F.abs(finite_or_null("duration") - finite_or_null("length"))
    sort_key = struct(
        duration_diff.isNull(),
        duration_diff,
        "song_id",
        isnull("artist_id"),
        "artist_id",
    )
    best_matches = (
        lookup_join(
            plays.select(*TRACK_COLUMNS, "length").distinct(),
            song_lookup,
            TRACK_COLUMNS,
            "inner",
        )
        .groupBy(*TRACK_COLUMNS, "length")
        .agg(
            F.min(sort_key).alias("best"), count_distinct("song_id").alias("candidates")
        )
    )
    return lookup_join(plays, best_matches, [*TRACK_COLUMNS, "length"]).select(
        time_from_millis(col("ts")).alias("start_time"),
        col("userid").alias("user_id"),
        col("sessionid").alias("session_id"),
        *TRACK_COLUMNS,
        "best.song_id",
        "best.artist_id",
        coalesce("candidates", lit(0)).alias("candidates"),
    )


def find_fuzzy_matches(
    events: DataFrame, records: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find the closest song for each logged artist and title with no exact match in the catalogue.

    Case, whitespace and Unicode form are normalized. The artist must then match exactly and the title must be
    within ``max_distance`` edits. The closest title is chosen, with ties broken by the smallest song id.
    """
    event_tracks = events.select(
        *TRACK_COLUMNS, lit(None).cast("string").alias("song_id"), lit(1).alias("event")
    )
    catalogue_tracks = prepare_song_lookup(records, "song_id", "0 AS event")
    track_counts = (
        event_tracks.unionByName(catalogue_tracks)
        .dropna(subset=TRACK_COLUMNS)
        .groupBy(*TRACK_COLUMNS, "song_id", "event")
        .count()
    )
    tracks = track_counts.groupBy(TRACK_COLUMNS).agg(
        F.min("song_id").alias("song_id"),
        when(F.min("event") == 1, F.sum("count")).alias("event_rows"),
    )
    # Normalize each spelling once. ``event_rows`` is set for unmatched tracks, ``song_id`` for catalogue candidates.
    tracks = materialize(
        tracks.withColumns(
            {"performer": normalize_text("artist"), "text": normalize_text("song")}
        )
    )
    unmatched = tracks.filter("event_rows IS NOT NULL").drop("song_id")
    candidates = (
        tracks.filter("song_id IS NOT NULL")
        .groupBy("performer", "text")
        .agg(F.min("song_id").alias("song_id"))
    )
    best_matches = (
        fuzzy_join(
            unmatched.select("performer", "text").distinct(),
            candidates,
            ["performer"],
            "text",
            max_distance,
        )
        .groupBy("performer", "text")
        .agg(F.min(struct("distance", "song_id")).alias("best"))
    )
    matched = lookup_join(unmatched, best_matches, ["performer", "text"], "inner")
    return matched.select(*TRACK_COLUMNS, "best.song_id", "best.distance", "event_rows")
