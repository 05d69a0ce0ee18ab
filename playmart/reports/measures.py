"""Measure definitions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from playmart.plans.star import Star


def plays() -> Column:
    return count("*").alias("plays")


def count_paid_plays() -> Column:
    return count_if(col("level") == "paid").alias("paid_plays")


def count_listeners() -> Column:
    """Count distinct users exactly. Spark shuffles by group and user first, so large groups span many tasks."""
    return count_distinct("user_id").alias("listeners")


def first_and_last_play() -> list[Column]:
    return [
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    ]


def artist_names(star: Star) -> DataFrame:
    """Deduplicate artists by id, keeping the lexicographically smallest name."""
    return star.artists.groupBy("artist_id").agg(F.min("name").alias("name"))
