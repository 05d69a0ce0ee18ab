"""Audience reports by demographic, platform and user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    isnotnull,
    regexp_extract,
    struct,
    to_date,
    trim,
    when,
)

from playmart.functions.numbers import sum_if
from playmart.plans.star import Star
from playmart.reports import measures

# User agent format: "Browser/version (system; device) ...".
BROWSER_PATTERN = r"^([^/]*)/"
SYSTEM_PATTERN = r"\(([^;)]*)"


def plays_by_gender_level(star: Star) -> DataFrame:
    """Count plays and listeners per gender and level. The join key includes level to avoid double counting."""
    join_keys = ["user_id", "level"]
    genders = star.users.groupBy(join_keys).agg(F.min("gender").alias("gender"))
    play_counts = star.plays_with(*join_keys).groupBy(join_keys).agg(measures.plays())
    totals = (
        play_counts.join(genders, join_keys, "left")
        .groupBy("gender", "level")
        .agg(F.sum("plays").alias("plays"), count("user_id").alias("listeners"))
    )
    return totals.withColumn(
        "share", col("plays") / play_counts.select(F.sum("plays")).scalar()
    )


def plays_by_platform(star: Star) -> DataFrame:
    """Count plays and listeners per browser and operating system."""

    def parse_agent(pattern: str) -> Column:
        extracted = trim(regexp_extract("user_agent", pattern, 1))
        return when(extracted != "", extracted).otherwise("unknown")

    # Pre-aggregate so that each user agent is parsed once per user rather than once per play.
    plays = star.plays_with("user_agent", "user_id", "level")
    counts = plays.groupBy("user_agent", "user_id").agg(
        measures.plays(), measures.count_paid_plays()
    )
    return counts.groupBy(
        parse_agent(BROWSER_PATTERN).alias("browser"),
        parse_agent(SYSTEM_PATTERN).alias("os"),
    ).agg(
        F.sum("plays").alias("plays"),
        F.sum("paid_plays").alias("paid_plays"),
        measures.count_listeners(),
    )


def user_listening_summary(star: Star) -> DataFrame:
    """Summarize each user's plays, distinct songs, artists and sessions, active days and top artist.

    Grouping sets aggregate each user's plays by song, artist, session and day in one pass. Counting the rows
    in each set gives the distinct counts, and all other measures come from the per-artist set.
    """
    distinct_cols = {
        "songs": "song_id",
        "artists": "artist_id",
        "sessions": "session_id",
        "active_days": "day",
    }
    plays = star.plays_with(
        "user_id", "level", "song_id", "artist_id", "session_id", "start_time"
    )
    user_plays = plays.filter("user_id IS NOT NULL").withColumn(
        "day", to_date("start_time")
    )
    counts = user_plays.groupingSets(
        [["user_id", name] for name in distinct_cols.values()],
        "user_id",
        *distinct_cols.values(),
    ).agg(
        (grouping("artist_id") == 0).alias("per_artist"),
        measures.plays(),
        measures.count_paid_plays(),
        *measures.first_and_last_play(),
    )
    top_artist = F.min(when(isnotnull("artist_id"), struct(-col("plays"), "artist_id")))
    return counts.groupBy("user_id").agg(
        *(
            sum_if(col("per_artist"), name).alias(name)
            for name in ("plays", "paid_plays")
        ),
        *(count(column).alias(name) for name, column in distinct_cols.items()),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        top_artist["artist_id"].alias("top_artist_id"),
    )
