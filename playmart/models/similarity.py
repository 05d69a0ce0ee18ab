"""Song-to-song and user-to-user similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, posexplode, sqrt

from playmart.behaviour.events import SESSION, filter_song_starts
from playmart.models.tracks import track_key, track_names
from playmart.operators.joins import lookup_join
from playmart.operators.overlap import find_similar_sets
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import Timeline
from playmart.operators.spread import count_unless_small, repartition_by_count
from playmart.schema import TRACK_COLUMNS
from playmart.storage.scratch import materialize

NEIGHBOUR_COLUMNS = ["similar_artist", "similar_song"]


def similar_songs(
    events: DataFrame, count: int = 10, reach: int = 4, shrinkage: float = 2.0
) -> DataFrame:
    """Return each track's ``count`` nearest neighbours by session co-occurrence, for radio playlists.

    Two tracks co-occur if they are at most ``reach`` listens apart in a session, with closer pairs weighted
    higher. Each user counts once per pair, so repeat plays add no weight. Normalising by the geometric mean of
    both tracks' total weights corrects for popularity bias, and ``shrinkage`` discounts pairs seen only once or
    twice. The cost is linear in the number of listens, regardless of session length.
    """
    song_starts = filter_song_starts(events)
    pairs = materialize(_find_co_occurring_tracks(song_starts, reach))
    track_evidence = pairs.selectExpr("stack(2, a, b) AS track", "evidence")
    totals = materialize(
        track_evidence.groupBy("track").agg(F.sum("evidence").alias("total"))
    )
    with_totals = lookup_join(
        lookup_join(pairs, totals.toDF("a", "total_a"), "a"),
        totals.toDF("b", "total_b"),
        "b",
    )
    evidence = col("evidence")
    similarity = (
        evidence
        / sqrt(col("total_a") * col("total_b"))
        * evidence
        / (evidence + shrinkage)
    )
    # Similarity is symmetric, so score each pair once and then emit both directions.
    scored = with_totals.withColumn("similarity", similarity)
    directed = scored.selectExpr(
        "stack(2, a, b, b, a) AS (track, other)", "similarity", "listeners"
    )
    nearest = top_per_group(directed, ["track"], [desc("similarity"), "other"], count)

    names = track_names(song_starts)
    with_names = lookup_join(
        lookup_join(nearest, names, "track"),
        names.toDF("other", *NEIGHBOUR_COLUMNS),
        "other",
    )
    return with_names.select(
        *TRACK_COLUMNS, "position", *NEIGHBOUR_COLUMNS, "similarity", "listeners"
    )


def similar_listeners(
    events: DataFrame, min_jaccard: float = 0.5, min_tracks: int = 5
) -> DataFrame:
    """Find user pairs by Jaccard similarity of their tracks, with no false negatives or all-pairs comparison.

    Tracks are compared by hash key, which only needs to be unique among the tracks of the two users.
    """
    user_tracks = (
        filter_song_starts(events).select("userid", track_key()).toDF("owner", "token")
    )
    pairs = find_similar_sets(user_tracks.distinct(), min_jaccard, min_tracks)
    return pairs.toDF("user_a", "user_b", "shared_tracks", "jaccard")


def _find_co_occurring_tracks(song_starts: DataFrame, reach: int) -> DataFrame:
    """Aggregate ``evidence`` and ``listeners`` for track keys ``a`` < ``b`` played at most ``reach`` listens apart."""
    listens = song_starts.select(*SESSION, "ts", track_key())
    with_next_tracks = Timeline(SESSION, ties=["track"]).with_following(
        listens, ["track"], reach
    )
    exploded = with_next_tracks.select(
        "userid", "track", posexplode("following.track").alias("gap", "other")
    )
    pairs = exploded.filter("track != other").selectExpr(
        "least(track, other) AS a", "greatest(track, other) AS b", "userid", "gap"
    )
    # Repartition by pair so both aggregations share one shuffle.
    pairs = repartition_by_count(
        pairs, ["a", "b"], reach * count_unless_small(song_starts)
    )
    user_weights = pairs.groupBy("a", "b", "userid").agg(
        (1 - F.min("gap") / reach).alias("vote")
    )
    return user_weights.groupBy("a", "b").agg(
        F.sum("vote").alias("evidence"), F.count("*").alias("listeners")
    )
