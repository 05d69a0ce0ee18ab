"""Entry points for running star schema reports on the historical data in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.star import Star
from playmart.reports import audience, catalogue, charts, payouts, periods


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played songs."""
    return charts.top_songs(Star.of_history(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs per week."""
    return charts.weekly_song_chart(Star.of_history(spark, data_dir))


def top_artists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per state."""
    return charts.top_artists_by_state(Star.of_history(spark, data_dir))


def plays_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per artist."""
    return catalogue.plays_by_artist(Star.of_history(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate songs, plays and listening hours per release decade."""
    return catalogue.plays_by_release_decade(Star.of_history(spark, data_dir))


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists and plays per five-degree lat/lon grid cell."""
    return catalogue.plays_by_artist_origin(Star.of_history(spark, data_dir))


def plays_by_gender_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per gender and subscription level."""
    return audience.plays_by_gender_level(Star.of_history(spark, data_dir))


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per browser and operating system."""
    return audience.plays_by_platform(Star.of_history(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listening activity per user."""
    return audience.user_listening_summary(Star.of_history(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners per weekday and hour."""
    return periods.plays_by_weekday_hour(Star.of_history(spark, data_dir))


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up play, listener and song counts by day, month, year and grand total."""
    return periods.plays_calendar_rollup(Star.of_history(spark, data_dir))


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's pro rata and user-centric share of monthly subscription revenue."""
    return payouts.artist_payout_shares(Star.of_history(spark, data_dir))
