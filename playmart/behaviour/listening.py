"""Listening metrics: track transitions, skip rates, artist co-occurrence and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
    struct,
)

from playmart.behaviour.events import (
    SESSION,
    get_listens,
    get_listens_with_next,
    filter_song_starts,
)
from playmart.functions.epoch import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_from_seconds,
    millis_to_seconds,
)
from playmart.operators.graphs import page_rank
from playmart.operators.joins import lookup_join
from playmart.operators.overlap import find_co_occurring_pairs
from playmart.operators.ranking import top_with_share
from playmart.schema import TRACK_COLUMNS
from playmart.storage.scratch import materialize

NEXT_TRACK = ["next_artist", "next_song"]


def count_track_transitions(events: DataFrame) -> DataFrame:
    """Count how often each track is directly followed by each other track within a session."""
    track_changes = get_listens_with_next(events, TRACK_COLUMNS).filter(
        "artist != next.artist OR song != next.song"
    )
    transitions = track_changes.selectExpr(
        *TRACK_COLUMNS, "next.artist AS next_artist", "next.song AS next_song"
    )
    return transitions.groupBy(*TRACK_COLUMNS, *NEXT_TRACK).agg(
        F.count("*").alias("transitions")
    )


def likely_followers(events: DataFrame, count: int = 3) -> DataFrame:
    """Return the most frequent next tracks for each track, as a basis for autoplay."""
    top_transitions = top_with_share(
        count_track_transitions(events), TRACK_COLUMNS, "transitions", NEXT_TRACK, count
    )
    return top_transitions.select(
        *TRACK_COLUMNS, "position", *NEXT_TRACK, "transitions", "share"
    )


def flow_rank(
    events: DataFrame, iterations: int = 15, damping: float = 0.85
) -> DataFrame:
    """Compute each track's PageRank in the weighted graph of track transitions."""
    # The iterations shuffle integer ids instead of names. Materializing the tracks keeps those ids stable.
    tracks = materialize(
        filter_song_starts(events)
        .select(TRACK_COLUMNS)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    edges = lookup_join(
        count_track_transitions(events),
        tracks.toDF(*TRACK_COLUMNS, "source"),
        TRACK_COLUMNS,
        "inner",
    )
    edges = lookup_join(edges, tracks.toDF(*NEXT_TRACK, "target"), NEXT_TRACK, "inner")
    weighted_edges = edges.selectExpr("source", "target", "transitions AS weight")
    return page_rank(tracks, weighted_edges, iterations, damping).drop("node")


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each track's skip rate: how often the session's next song started before its halfway point.

    A listen is eligible only if it has a positive length and another listen follows it.
    """
    eligible_listens = get_listens_with_next(events, ["ts"]).filter(
        "length > 0 AND next IS NOT NULL"
    )
    half_length_millis = 500 * col("length")
    counts = eligible_listens.groupBy(TRACK_COLUMNS).agg(
        F.count("*").alias("judged"),
        count_if(col("next.ts") - col("ts") < half_length_millis).alias("skipped"),
    )
    return counts.withColumn("skip_rate", col("skipped") / col("judged"))


def artist_pairs(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find artist pairs that co-occur in at least ``min_sessions`` sessions, and compute their lift."""
    session_artists = materialize(
        filter_song_starts(events).select(*SESSION, "artist").distinct()
    )
    total_sessions = session_artists.select(count_distinct(*SESSION)).scalar()
    pairs = find_co_occurring_pairs(
        session_artists, SESSION, "artist", min_sessions
    ).toDF("artist_a", "artist_b", "sessions_both", "sessions_a", "sessions_b")
    marginal_product = col("sessions_a").cast("double") * col("sessions_b")
    return pairs.withColumn(
        "lift", col("sessions_both").cast("double") * total_sessions / marginal_product
    )


def concurrency_peaks(events: DataFrame) -> DataFrame:
    """Find each hour's peak number of concurrent listens and the first second at which it occurs.

    Uses a sweep line: a listen emits +1 when it starts, +1 at the start of each later hour it overlaps, and -1
    when it ends. Each hour then has an independent running total over at most 3,600 per-second deltas.
    """
    listens = get_listens(events).filter(col("length").between(1, SECONDS_PER_DAY))
    start = millis_to_seconds("ts")
    intervals = listens.select(
        start.alias("start"), (start + floor("length")).alias("stop")
    )
    hours = sequence(
        floor(col("start") / SECONDS_PER_HOUR),
        floor((col("stop") - 1) / SECONDS_PER_HOUR),
    )
    listen_hours = intervals.withColumn("hour", explode(hours)).withColumn(
        "hour", col("hour") * SECONDS_PER_HOUR
    )
    deltas = (
        listen_hours.selectExpr(
            "hour", "stack(2, greatest(start, hour), 1, stop, -1) AS (second, change)"
        )
        .filter(f"second < hour + {SECONDS_PER_HOUR}")
        .groupBy("hour", "second")
        .agg(F.sum("change").alias("change"))
    )
    concurrency = deltas.withColumn(
        "level", F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    )
    peaks = concurrency.groupBy("hour").agg(
        F.max(struct("level", -col("second"), "second")).alias("peak")
    )
    return peaks.select(
        time_from_seconds(col("hour")).alias("hour_start"),
        col("peak.level").alias("peak_listens"),
        time_from_seconds(col("peak.second")).alias("peak_at"),
    )
