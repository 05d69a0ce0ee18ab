"""Dimensions with one row per key or with SCD Type 2 history, which the base star schema does not provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    struct,
    when,
)

from playmart.functions.epoch import time_from_millis, valid_millis
from playmart.functions.numbers import finite_or_null
from playmart.operators.sequences import Timeline
from playmart.plans.star import extract_artists
from playmart.schema import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    ORIGIN_FIELDS,
    Table,
    fields,
)
from playmart.storage.scratch import materialize
from playmart.storage.tables import LOAD_NO
from playmart.storage.warehouse import Warehouse

_USER_VERSION = DIM_USERS.fields + fields(as_of_ts="bigint", first_seen_ts="bigint")

# ``action`` records what the latest upsert did to the row: 'inserted', 'updated' or 'unchanged'.
CURRENT_USERS = Table(
    "current_users", _USER_VERSION + fields(action="string"), primary_key="user_id"
)
CURRENT_SONGS = Table(
    "current_songs",
    DIM_SONGS.fields + fields(action="string") + ORIGIN_FIELDS,
    primary_key="song_id",
)
# Change log of streamed user updates since ``current_users`` was last written.
USER_CHANGES = Table("user_changes", _USER_VERSION)
MERGED_ARTISTS = Table(
    "merged_artists",
    DIM_ARTISTS.fields + fields(variants="bigint"),
    primary_key="artist_id",
)
USER_LEVEL_HISTORY = Table(
    "user_level_history",
    fields(
        user_id="bigint",
        version="int",
        level="string",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        is_current="boolean",
    ),
)

# Listed in tiebreaker order; the greatest value wins and nulls sort lowest.
_USER_ATTRIBUTES = ["level", "last_name", "first_name", "gender"]
_SONG_ATTRIBUTES = ["year", "duration", "title", "artist_id"]
_SONG_VERSION = ["modified_at", "file_path"]

# Number of batches at which the change log is compacted or merged into ``current_users``.
_BATCHES_PER_FOLD = 16


def upsert_users(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Upsert users from staged events into ``current_users`` and return the table.

    A user's attributes come from their latest event across all loads, so late-arriving events don't overwrite them.
    """
    return _merge_users(warehouse, _extract_user_versions(events), load_id)


def append_user_changes(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Append the users in ``events`` to the change log. Unlike ``upsert_users``, cost scales with the batch size.

    The log is merged into ``current_users`` once it reaches a quarter of that table's size.
    """
    changes = warehouse.table(USER_CHANGES)
    changes.append(_extract_user_versions(events), load_id)
    if len(changes.parts()) < _BATCHES_PER_FOLD:
        return
    if 4 * changes.size() < warehouse.snapshot(CURRENT_USERS).size():
        changes.rewrite(
            lambda rows: _get_latest_versions(rows, F.max(LOAD_NO).alias(LOAD_NO))
        )
    else:
        _merge_users(warehouse, _get_latest_versions(changes.read_loads()))
        changes.rewrite(lambda rows: rows.limit(0))


def current_users(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each user, including changes that have not been merged yet."""
    snapshot = warehouse.snapshot(CURRENT_USERS).read().drop("action")
    return _get_latest_versions(
        snapshot.unionByName(warehouse.table(USER_CHANGES).read_loads())
    )


def forget_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Delete the given users, matched on ``user_id``, from ``current_users`` and its change log."""
    warehouse.table(USER_CHANGES).rewrite(
        lambda rows: rows.join(users, "user_id", "left_anti")
    )
    if (table := warehouse.snapshot(CURRENT_USERS)).exists():
        table.replace(table.read().join(users, "user_id", "left_anti"))
        table.sweep()


def deduplicate_songs(records: DataFrame) -> DataFrame:
    """Deduplicate undated records by song, keeping the one with the greatest (year, duration, title, artist)."""
    undated = records.withColumns(
        {field.name: lit(None).cast(field.type) for field in ORIGIN_FIELDS}
    )
    return _select_top_record_per_song(
        undated, "year", finite_or_null("duration"), "title", "artist_id"
    )


def get_latest_songs(records: DataFrame) -> DataFrame:
    """Return each song's record from the most recently uploaded file, breaking ties by greatest file path."""
    return _select_top_record_per_song(records, *_SONG_VERSION)


def upsert_songs(
    warehouse: Warehouse, songs: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Upsert one row per song into ``current_songs`` and return the table without its source file columns.

    A row fully replaces the existing one unless that came from a newer file, so batches can be retried in any order.
    """
    table = warehouse.snapshot(CURRENT_SONGS)
    version = struct(*_SONG_VERSION, *_SONG_ATTRIBUTES)
    existing = table.read().select("song_id", version.alias("old"))
    merged = existing.join(
        songs.select("song_id", version.alias("new")), "song_id", "full"
    )
    is_stale = expr(
        "(new.modified_at, new.file_path) < (old.modified_at, old.file_path)"
    )
    merged = merged.withColumn(
        "winner", when(is_stale, col("old")).otherwise(coalesce("new", "old"))
    )
    return table.replace(
        merged.select("song_id", "winner.*", _merge_action(_SONG_ATTRIBUTES)), load_id
    ).drop(*_SONG_VERSION)


def merged_artists(records: DataFrame) -> DataFrame:
    """Return one row per artist with its most frequent name, location and coordinates.

    The three modes are computed independently in a single pass. Ties go to the smallest value.
    """
    variants = extract_artists(records).groupBy(DIM_ARTISTS.columns).count()
    coords = struct("lattitude", "longitude")
    attributes = {
        "name": nullif(col("name"), lit("")),
        "location": nullif(col("location"), lit("")),
        "place": when(
            finite_or_null("lattitude").isNotNull()
            & finite_or_null("longitude").isNotNull(),
            coords,
        ),
    }
    grouping_sets = [["artist_id", name] for name in attributes]
    value_counts = (
        variants.withColumns(attributes)
        .groupingSets(grouping_sets, "artist_id", *attributes)
        .agg(F.sum("count").alias("votes"), count("*").alias("variants"))
    )

    def get_mode(name: str) -> Column:
        sort_key = when(isnotnull(name), struct(-col("votes"), name))
        return F.min(sort_key)[name].alias(name)

    # Each variant is counted once per grouping set.
    variant_count = expr(f"sum(variants) div {len(grouping_sets)}").alias("variants")
    modes = value_counts.groupBy("artist_id").agg(
        *map(get_mode, attributes), variant_count
    )
    return modes.select("artist_id", "name", "location", "place.*", "variants")


def level_periods(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's free and paid periods, each ending where the next begins.

    If several levels share a timestamp, the greatest is used.
    """
    timeline = Timeline(["user_id"])
    levels = events.select(
        col("userid").alias("user_id"), valid_millis("ts").alias("ts"), "level"
    ).dropna()
    changes = (
        timeline.with_previous(levels, ["level"])
        .filter("NOT level <=> previous.level")
        .drop("previous")
    )
    periods = timeline.with_next(
        timeline.with_position(materialize(changes), "version"), ["ts"]
    )
    return periods.select(
        "user_id",
        col("version").cast("int"),
        "level",
        time_from_millis(col("ts")).alias("valid_from"),
        time_from_millis(col("next.ts")).alias("valid_to"),
        isnull("next").alias("is_current"),
    )


def _extract_user_versions(events: DataFrame) -> DataFrame:
    # Hash-aggregate the log down to each user's few attribute variants first, so only those need comparing.
    variants = (
        events.filter("userid IS NOT NULL")
        .withColumnsRenamed(
            {"userid": "user_id", "firstname": "first_name", "lastname": "last_name"}
        )
        .groupBy("user_id", *_USER_ATTRIBUTES)
        .agg(
            F.max(valid_millis("ts")).alias("as_of_ts"),
            F.min(valid_millis("ts")).alias("first_seen_ts"),
        )
    )
    return _get_latest_versions(variants)


def _get_latest_versions(versions: DataFrame, *further: Column) -> DataFrame:
    latest = F.max(struct("as_of_ts", *_USER_ATTRIBUTES))
    latest_cols = (latest[name].alias(name) for name in USER_CHANGES.columns[1:-1])
    return versions.groupBy("user_id").agg(
        *latest_cols, F.min("first_seen_ts").alias("first_seen_ts"), *further
    )


def _merge_users(
    warehouse: Warehouse, versions: DataFrame, load_id: str | None = None
) -> DataFrame:
    table = warehouse.snapshot(CURRENT_USERS)
    version = struct("as_of_ts", *_USER_ATTRIBUTES)
    existing = table.read().select(
        "user_id", version.alias("old"), col("first_seen_ts").alias("old_first")
    )
    incoming = versions.select(
        "user_id", version.alias("new"), col("first_seen_ts").alias("new_first")
    )
    merged = existing.join(incoming, "user_id", "full").withColumn(
        "winner", greatest("old", "new")
    )
    first_seen = least("old_first", "new_first").alias("first_seen_ts")
    return table.replace(
        merged.select(
            "user_id", "winner.*", first_seen, _merge_action(_USER_ATTRIBUTES)
        ),
        load_id,
    )


def _select_top_record_per_song(records: DataFrame, *order: Column | str) -> DataFrame:
    sort_key = struct(
        *order, struct(*_SONG_ATTRIBUTES, *_SONG_VERSION).alias("details")
    )
    top_records = (
        records.filter("song_id IS NOT NULL")
        .groupBy("song_id")
        .agg(F.max(sort_key).alias("winner"))
    )
    return top_records.select("song_id", "winner.details.*")


def _merge_action(attributes: Sequence[str]) -> Column:
    unchanged = " AND ".join(f"winner.{name} <=> old.{name}" for name in attributes)
    return expr(
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {unchanged} THEN 'unchanged' ELSE 'updated' END AS action"
    )
