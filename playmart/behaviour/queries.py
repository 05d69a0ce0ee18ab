"""Entry points that run the user behaviour analyses on the event log in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.behaviour import growth, listening, sessions
from playmart.sources.dataset import Dataset


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's start time, duration, event counts, and entry and exit pages."""
    return sessions.session_summary(Dataset(spark, data_dir).log_events())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return sessions.page_transitions(Dataset(spark, data_dir).log_events())


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active users for each day with activity."""
    return growth.active_users(Dataset(spark, data_dir).log_events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listener retention by registration cohort."""
    return growth.cohort_retention(Dataset(spark, data_dir).log_events())


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly free-to-paid conversion funnel."""
    return growth.conversion_funnel(Dataset(spark, data_dir).log_events())


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs most often played after each song."""
    return listening.likely_followers(Dataset(spark, data_dir).log_events())


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the transition graph."""
    return listening.flow_rank(Dataset(spark, data_dir).log_events())


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate."""
    return listening.skip_rates(Dataset(spark, data_dir).log_events())


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of artists that co-occur in sessions."""
    return listening.artist_pairs(Dataset(spark, data_dir).log_events())


def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent listens in each hour."""
    return listening.concurrency_peaks(Dataset(spark, data_dir).log_events())
