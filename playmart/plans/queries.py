"""End-to-end warehouse jobs over a dataset directory, each using its own temporary warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.spread import count_unless_small, repartition_by_count
from playmart.plans import (
    colocation,
    dimensions,
    exports,
    inspection,
    maintenance,
    matching,
    nightly,
    staging,
)
from playmart.plans.star import Star, match_plays, extract_play_requests, times
from playmart.schema import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAY,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.dataset import Dataset
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse


def fact_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the songplay fact table from historical data, generating a surrogate key for each play."""
    return _stored(spark, data_dir, FACT_SONGPLAY)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension from historical data."""
    return _stored(spark, data_dir, DIM_USERS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the song dimension from historical data."""
    return _stored(spark, data_dir, DIM_SONGS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artist dimension from historical data."""
    return _stored(spark, data_dir, DIM_ARTISTS)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the time dimension from historical data."""
    return _stored(spark, data_dir, DIM_TIME)


def strict_load_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered log files that contain no bad records, and return each file's status."""
    return staging.stage_clean_files(
        Warehouse.temporary(spark), Dataset(spark, data_dir).log_delivery()
    )


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every rejected record in the deliveries, with its source location and rejection reason."""
    dataset = Dataset(spark, data_dir)
    return staging.quarantine(
        Warehouse.temporary(spark), [dataset.log_delivery(), dataset.song_delivery()]
    )


def nightly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical data, apply the delivered log and song files, and count the rows added to each table."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    nightly.bootstrap_from_history(warehouse, Star.of_history(spark, data_dir))
    nightly.apply_delivery(
        warehouse, dataset.log_delivery(), dataset.song_delivery(), "delivery"
    )
    return nightly.delivery_growth(warehouse, "delivery")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's latest attributes from historical data, then upsert users from the delivery."""
    warehouse = Warehouse.temporary(spark)
    dimensions.upsert_users(warehouse, Star.of_history(spark, data_dir).events)
    incoming_events = Dataset(spark, data_dir).log_delivery().good()
    return dimensions.upsert_users(warehouse, incoming_events).drop("first_seen_ts")


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per song from historical data, then upsert songs from the delivery."""
    warehouse = Warehouse.temporary(spark)
    dimensions.upsert_songs(
        warehouse,
        dimensions.deduplicate_songs(Star.of_history(spark, data_dir).records),
    )
    incoming_songs = (
        Dataset(spark, data_dir).song_delivery().good("modified_at", "file_path")
    )
    return dimensions.upsert_songs(
        warehouse, dimensions.get_latest_songs(incoming_songs)
    )


def merge_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per artist, resolving conflicts by a vote among the artist's records."""
    merged = dimensions.merged_artists(Star.of_history(spark, data_dir).records)
    return (
        Warehouse.temporary(spark).snapshot(dimensions.MERGED_ARTISTS).replace(merged)
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's free and paid subscription periods."""
    periods = dimensions.level_periods(Dataset(spark, data_dir).log_events())
    return (
        Warehouse.temporary(spark)
        .snapshot(dimensions.USER_LEVEL_HISTORY)
        .replace(periods)
    )


def songplays_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per song start, matched to at most one song id."""
    return matching.resolve_plays(Star.of_history(spark, data_dir))


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest catalogue matches for misspelt tracks in the event log."""
    dataset = Dataset(spark, data_dir)
    return matching.find_fuzzy_matches(dataset.log_events(), dataset.song_records())


def export_plays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export historical plays with their dimension attributes, partitioned by month."""
    return exports.export_plays(
        Warehouse.temporary(spark), Star.of_history(spark, data_dir)
    )


def gapless_songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical plays with consecutive ids assigned in chronological order, starting at 0."""
    return exports.assign_sequential_play_ids(Star.of_history(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return (
        Warehouse.temporary(spark)
        .table(table)
        .append(Star.of_history(spark, data_dir).rows(table))
    )


def _delivered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    # Materialize first, or Spark underestimates the decoded events' size from the compressed text and broadcasts them.
    requests = materialize(
        extract_play_requests(Dataset(spark, data_dir).log_delivery().good())
    )
    return match_plays(requests, Star.of_history(spark, data_dir).records)
