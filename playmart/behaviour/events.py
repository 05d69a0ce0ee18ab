"""Shared event filters and deduplication keys. The log has no event ids and contains duplicate events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from playmart.functions.epoch import valid_millis
from playmart.functions.numbers import finite_or_null
from playmart.operators.sequences import Timeline
from playmart.schema import STAGING_EVENTS, TRACK_COLUMNS

SESSION = ["userid", "sessionid"]
LISTEN = [*SESSION, "ts", *TRACK_COLUMNS]
EVENT_KEY = ["event_key_1", "event_key_2"]


def is_song_start() -> Column:
    return col("page") == "NextSong"


def is_error() -> Column:
    return col("status") >= 400


def filter_valid_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows whose required columns are all non-null. Timestamps outside the years 1 to 9999 become null."""
    cleaned_events = events.withColumns(
        {name: valid_millis(name) for name in ("ts", "registration")}
    )
    return cleaned_events.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns) or "true"
    )


def get_keyed_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Apply ``filter_valid_events`` and add ``EVENT_KEY``, a 128-bit hash of all event fields.

    Deduplication can then shuffle just the key and the few columns in use, rather than the long text fields.
    """
    # Spark's hash skips nulls, so each field is preceded by a null indicator.
    hash_inputs = ", ".join(
        f"`{name}` IS NULL, `{name}`" for name in STAGING_EVENTS.columns
    )
    key_columns = {
        name: expr(f"xxhash64({seed}, {hash_inputs})")
        for seed, name in enumerate(EVENT_KEY)
    }
    return filter_valid_events(events, *required_columns).withColumns(key_columns)


def filter_song_starts(events: DataFrame) -> DataFrame:
    """Return valid song-start events, including duplicates."""
    return filter_valid_events(events, *LISTEN).filter(is_song_start())


def get_listens(events: DataFrame) -> DataFrame:
    """Deduplicate song starts to one row per listen, keeping the maximum finite ``length``."""
    return (
        filter_song_starts(events)
        .groupBy(LISTEN)
        .agg(F.max(finite_or_null("length")).alias("length"))
    )


def get_listens_with_next(events: DataFrame, columns: list[str]) -> DataFrame:
    """Like ``get_listens``, but add ``next``: the given columns of the session's next listen, or null."""
    song_starts = filter_song_starts(events).select(
        *LISTEN, finite_or_null("length").alias("length")
    )
    return Timeline(SESSION, ties=TRACK_COLUMNS).with_next(song_starts, columns)
