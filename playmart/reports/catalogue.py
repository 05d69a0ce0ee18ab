"""Catalogue coverage reports by artist, release decade and artist location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, grouping, struct, when

from playmart.functions.epoch import SECONDS_PER_HOUR
from playmart.functions.numbers import finite_or_null, sum_if, sum_or_zero
from playmart.plans.star import Star
from playmart.reports import measures


def plays_by_artist(star: Star) -> DataFrame:
    """Return plays, listeners and first and last play times per artist, including artists with no plays."""
    plays = star.plays_with("artist_id", "song_id", "user_id", "level", "start_time")
    grouping_sets = [["artist_id", "song_id"], ["artist_id", "user_id"]]
    counts = (
        plays.filter("artist_id IS NOT NULL")
        .groupingSets(grouping_sets, "artist_id", "song_id", "user_id")
        .agg(
            (grouping("song_id") == 0).alias("per_song"),
            measures.plays(),
            measures.count_paid_plays(),
            *measures.first_and_last_play(),
        )
    )
    artist_stats = counts.groupBy("artist_id").agg(
        *(
            sum_if(col("per_song"), name).alias(name)
            for name in ("plays", "paid_plays")
        ),
        count("user_id").alias("listeners"),
        count("song_id").alias("songs_played"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
    )
    count_cols = ["plays", "paid_plays", "listeners", "songs_played"]
    return (
        measures.artist_names(star)
        .join(artist_stats, "artist_id", "left")
        .fillna(0, count_cols)
    )


def plays_by_release_decade(star: Star) -> DataFrame:
    """Aggregate songs, plays and listening hours per decade. Songs with an unknown year (0) get a null decade."""
    songs = star.songs.groupBy("song_id").agg(
        F.max("year").alias("year"), F.max(finite_or_null("duration")).alias("duration")
    )
    play_counts = star.plays_with("song_id").groupBy("song_id").agg(measures.plays())
    decade = when(col("year") > 0, _floor_to("year", 10)).alias("decade")
    seconds_played = sum_if(col("duration") > 0, col("plays") * col("duration"))
    return (
        songs.join(play_counts, "song_id", "left")
        .groupBy(decade)
        .agg(
            count("*").alias("songs"),
            count("plays").alias("songs_played"),
            sum_or_zero("plays").alias("plays"),
            (seconds_played / SECONDS_PER_HOUR).alias("hours_played"),
        )
    )


def plays_by_artist_origin(star: Star, cell_degrees: int = 5) -> DataFrame:
    """Count artists and plays per lat/lon grid cell. Artists without valid coordinates get a null cell."""
    has_valid_coords = col("lattitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    coords = F.min(when(has_valid_coords, struct("lattitude", "longitude"))).alias(
        "place"
    )
    artists = star.artists.groupBy("artist_id").agg(coords)
    play_counts = (
        star.plays_with("artist_id").groupBy("artist_id").agg(measures.plays())
    )
    cell_lat = _floor_to("place.lattitude", cell_degrees).alias("cell_lat")
    cell_lon = _floor_to("place.longitude", cell_degrees).alias("cell_lon")
    return (
        artists.join(play_counts, "artist_id", "left")
        .groupBy(cell_lat, cell_lon)
        .agg(
            count("*").alias("artists"),
            count("plays").alias("artists_played"),
            sum_or_zero("plays").alias("plays"),
        )
    )


def _floor_to(column: str, step: int) -> Column:
    return (floor(col(column) / step) * step).cast("int")
