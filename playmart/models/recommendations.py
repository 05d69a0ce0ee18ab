"""Recommend unplayed songs using cluster-based collaborative filtering.

Users are clustered by the artists they play. A track's score for a user is the fraction of the user's cluster
that has played it, smoothed with global popularity. Every track has a score for every user, but the top tracks
can be taken from two rankings, the cluster's and the global one, avoiding a cross join of users and tracks.

The only tables broadcast here have one row per cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    log1p,
    pmod,
    rint,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from playmart.behaviour.events import filter_song_starts
from playmart.functions.epoch import MILLIS_PER_DAY, day_no
from playmart.models.tracks import track_key, track_names
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import add_row_number, top_per_group
from playmart.schema import TRACK_COLUMNS, Table, fields
from playmart.session import parallelism
from playmart.storage.scratch import materialize

RECOMMENDATIONS = Table(
    "recommendations",
    fields(
        user_id="bigint", position="int", artist="string", song="string", score="double"
    ),
)

# Weight of the global prior added to each cluster, as a fraction of an average cluster's weight.
SMOOTHING = 0.1

_GLOBAL_GROUP = 0
_RANGE_CHUNK_SIZE = 10_000


def recommend(
    events: DataFrame, cutoff: date, count: int = 10, num_clusters: int = 32
) -> DataFrame:
    """Return each user's top ``count`` unplayed tracks, training only on listens before the cutoff date."""
    training = filter_song_starts(events).filter(
        col("ts") < day_no(cutoff) * MILLIS_PER_DAY
    )
    keyed = training.select(
        col("userid").alias("user_id"), xxhash64("artist").alias("artist"), track_key()
    )
    user_tracks = materialize(keyed.distinct())
    users = cluster_users_by_taste(user_tracks, num_clusters)
    candidates = _select_candidate_tracks(
        _compute_track_weights(user_tracks, users, num_clusters), users, count
    )
    unplayed = candidates.join(user_tracks, ["user_id", "track"], "left_anti")
    top_tracks = top_per_group(unplayed, ["user_id"], [desc("weight"), "track"], count)
    with_names = lookup_join(top_tracks, track_names(training), "track")
    ranked = top_per_group(
        with_names, ["user_id"], [desc("weight"), *TRACK_COLUMNS], count
    )

    cluster_sizes = users.groupBy("group").agg(F.count("*").alias("members"))
    max_weight = (
        col("members") + users.select(F.count("*")).scalar() * SMOOTHING / num_clusters
    )
    scored = ranked.join(users, "user_id").join(broadcast(cluster_sizes), "group")
    return scored.withColumn("score", col("weight") / max_weight).select(
        RECOMMENDATIONS.columns
    )


def cluster_users_by_taste(
    user_tracks: DataFrame, num_clusters: int, iterations: int = 2
) -> DataFrame:
    """Return each user's cluster (``group``, from 1 to ``num_clusters``) and number of ``tracks``.

    Uses hard expectation-maximisation for a mixture of multinomials over artists. Clusters are seeded with the
    listeners of the most popular artists. Each iteration assigns a user to the cluster that maximises the
    leave-one-out likelihood of the user's artists.
    """
    user_artists = materialize(
        user_tracks.groupBy("user_id", "artist").agg(F.count("*").alias("tried"))
    )
    artists = user_artists.groupBy("artist").agg(F.sum("tried").alias("reach"))
    order = [desc("reach"), "artist"]
    seeds = (
        artists.orderBy(order)
        .limit(num_clusters)
        .withColumn("group", row_number().over(Window.orderBy(order)))
    )
    seed_cluster = F.max(struct(col("tried") / col("reach"), "group"))["group"]
    fallback_cluster = pmod(F.hash("user_id"), lit(num_clusters)) + 1
    users = materialize(
        user_artists.join(broadcast(seeds), "artist", "left")
        .groupBy("user_id")
        .agg(
            coalesce(seed_cluster, fallback_cluster).alias("group"),
            F.sum("tried").alias("tracks"),
        )
    )
    for _ in range(iterations):
        users = materialize(
            _reassign_clusters(user_artists, users, SMOOTHING / num_clusters)
        )
    return users


def _compute_track_weights(
    user_tracks: DataFrame, users: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute the ``weight`` of each track played in each ``group``, plus a global weight for every track."""
    counts = (
        lookup_join(user_tracks, users, "user_id")
        .groupBy("group", "track")
        .agg(F.count("*").alias("fans"))
    )
    global_weights = counts.groupBy("track").agg(
        (F.sum("fans") * SMOOTHING / num_clusters).alias("weight")
    )
    cluster_weights = counts.join(global_weights, "track").selectExpr(
        "group", "track", "fans + weight AS weight"
    )
    return materialize(
        cluster_weights.unionByName(
            global_weights.withColumn("group", lit(_GLOBAL_GROUP))
        )
    )


def _select_candidate_tracks(
    track_weights: DataFrame, users: DataFrame, count: int
) -> DataFrame:
    """Select each user's candidate tracks from the top of the cluster and global rankings.

    Taking ``count`` more tracks than the user has played is enough to cover the top ``count`` unplayed ones.
    """
    ranked = add_row_number(track_weights, "entry", ["group", desc("weight"), "track"])
    bounds = ranked.groupBy("group").agg(
        F.min("entry").alias("top"), F.max("entry").alias("bottom")
    )
    memberships = users.withColumn("group", explode(array("group", lit(_GLOBAL_GROUP))))
    last_entry = least(col("top") + col("tracks") + count - 1, col("bottom"))
    user_entries = _explode_range(
        memberships.join(broadcast(bounds), "group"), "entry", col("top"), last_entry
    )
    candidates = lookup_join(user_entries, ranked, "entry", "inner")
    return candidates.groupBy("user_id", "track").agg(F.max("weight").alias("weight"))


def _reassign_clusters(
    user_artists: DataFrame, users: DataFrame, prior: float
) -> DataFrame:
    assigned = lookup_join(user_artists, users, "user_id", "inner")
    # In both windows, a partition holds at most one row per cluster.
    profiles = assigned.groupBy("artist", "group").agg(
        F.sum("tried").alias("group_tried")
    )
    profiles = profiles.withColumn(
        "artist_prior", prior * F.sum("group_tried").over(Window.partitionBy("artist"))
    )
    totals = users.groupBy("group").agg(F.sum("tracks").alias("group_tracks"))
    totals = totals.withColumn(
        "total_prior", prior * F.sum("group_tracks").over(Window.partitionBy())
    )

    def leave_one_out(cluster_column: str, user_column: str) -> Column:
        return expr(f"{cluster_column} - IF(group = current, {user_column}, 0)")

    candidates = lookup_join(
        assigned.withColumnRenamed("group", "current"), profiles, "artist", "inner"
    )
    evidence = F.sum(
        col("tried")
        * log1p(leave_one_out("group_tried", "tried") / col("artist_prior"))
    )
    scored = candidates.groupBy("user_id", "tracks", "current", "group").agg(
        evidence.alias("evidence")
    )
    size_penalty = col("tracks") * log1p(
        leave_one_out("group_tracks", "tracks") / col("total_prior")
    )
    # Round so that ties do not depend on floating-point summation order across tasks.
    best_cluster = F.max(struct(rint((col("evidence") - size_penalty) * 1e6), "group"))[
        "group"
    ]
    return (
        scored.join(broadcast(totals), "group")
        .groupBy("user_id", "tracks")
        .agg(best_cluster.alias("group"))
    )


def _explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Repeat each row with ``name`` from ``first`` to ``last``, repartitioning in chunks to avoid skew."""
    chunks = df.withColumn(
        "_from", explode(sequence(first, last, lit(_RANGE_CHUNK_SIZE)))
    )
    repartitioned = chunks.repartition(parallelism(df.sparkSession), *chunks.columns)
    chunk_values = sequence(
        col("_from"), least(col("_from") + _RANGE_CHUNK_SIZE - 1, last)
    )
    return repartitioned.withColumn(name, explode(chunk_values)).drop("_from")
