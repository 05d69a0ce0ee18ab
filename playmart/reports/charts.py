"""Top-N rankings by play count: overall, per week and per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    desc,
    lag,
    row_number,
    substring_index,
    to_date,
    trim,
    when,
)

from playmart.functions.epoch import week_start
from playmart.operators.ranking import top_per_group, top_with_share
from playmart.plans.star import Star
from playmart.reports import measures


def top_songs(star: Star, top_n: int = 100) -> DataFrame:
    """Return the most played songs with their title, artist and listener count."""
    song_keys = ["song_id", "artist_id"]
    sort_order = [desc("plays"), *song_keys]
    plays = star.plays_with(*song_keys, "user_id").dropna(subset=song_keys)
    counts = plays.groupBy(song_keys).agg(measures.plays(), measures.count_listeners())
    # orderBy with limit takes the top N per partition and merges them, so only ``top_n`` rows reach the window.
    ranked = (
        counts.orderBy(sort_order)
        .limit(top_n)
        .withColumn("position", row_number().over(Window.orderBy(sort_order)))
    )
    titles = star.songs.groupBy(song_keys).agg(F.min("title").alias("title"))
    enriched = ranked.join(titles, song_keys, "left").join(
        measures.artist_names(star), "artist_id", "left"
    )
    return enriched.selectExpr(
        "position", *song_keys, "title", "name AS artist_name", "plays", "listeners"
    )


def weekly_song_chart(star: Star, top_n: int = 10) -> DataFrame:
    """Return each week's top songs with their previous week's position and cumulative weeks on the chart."""
    week = week_start(to_date("start_time")).alias("week_start")
    counts = (
        star.plays_with("start_time", "song_id")
        .dropna()
        .groupBy(week, "song_id")
        .agg(measures.plays())
    )
    chart = top_per_group(counts, ["week_start"], [desc("plays"), "song_id"], top_n)
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(song_window)) == 7
    )
    return chart.select(
        "week_start",
        "position",
        "song_id",
        "plays",
        when(is_consecutive_week, lag("position").over(song_window)).alias(
            "previous_position"
        ),
        row_number().over(song_window).alias("weeks_on_chart"),
    )


def top_artists_by_state(star: Star, top_n: int = 5) -> DataFrame:
    """Return the most played artists per state, parsed as the text after the last comma in ``location``."""
    plays = star.plays_with("artist_id", "location").filter(
        "artist_id IS NOT NULL AND contains(location, ',')"
    )
    state_plays = plays.withColumn(
        "state", trim(substring_index("location", ",", -1))
    ).filter("state != ''")
    counts = state_plays.groupBy("state", "artist_id").agg(measures.plays())
    ranked = top_with_share(counts, ["state"], "plays", ["artist_id"], top_n)
    enriched = ranked.join(measures.artist_names(star), "artist_id", "left")
    return enriched.select("state", "position", "artist_id", "name", "plays", "share")
