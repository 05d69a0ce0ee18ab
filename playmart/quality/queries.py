"""Entry points for running data quality checks on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.star import Star
from playmart.quality import arrivals, columns, completeness, identities, keys, matches
from playmart.sources.dataset import Dataset


def json_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the incoming JSON files, flagging those ignored on load."""
    dataset = Dataset(spark, data_dir)
    return arrivals.profile_json_keys(
        dataset.log_lines(), dataset.path_list(), dataset.song_files()
    )


def late_and_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and duplicate events per log date."""
    return arrivals.late_arrival_stats(Dataset(spark, data_dir).log_events())


def lost_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and missing events in each day's sessions."""
    return completeness.lost_events(Dataset(spark, data_dir).log_events())


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary key values."""
    return keys.primary_key_violations(Star.of_history(spark, data_dir))


def star_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and ambiguous foreign keys from the fact table to each dimension."""
    return keys.check_referential_integrity(Star.of_history(spark, data_dir))


def layout_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew for each table's layout key."""
    return keys.layout_skew(Star.of_history(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that cause join fan-out by matching multiple song records."""
    return matches.join_fanout(Star.of_history(spark, data_dir))


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find played songs that are missing from the catalogue."""
    return matches.unmatched_songs(Star.of_history(spark, data_dir))


def daily_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts from staging to the fact table."""
    return matches.daily_reconciliation(Star.of_history(spark, data_dir))


def truncation_false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events and songs that match only because their join keys were truncated."""
    dataset = Dataset(spark, data_dir)
    return matches.truncation_collisions(dataset.log_events(), dataset.song_records())


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by truncating each text column to its byte width."""
    dataset = Dataset(spark, data_dir)
    return columns.truncation_losses(dataset.log_events(), dataset.song_records())


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of every staging column."""
    return columns.column_profile(Star.of_history(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are connected by shared names."""
    return identities.artist_groups(Dataset(spark, data_dir).song_records())
