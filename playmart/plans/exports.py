"""Exports for downstream consumers: a denormalized plays table for analysts and an archive of the song files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.epoch import calendar_parts
from playmart.operators.ranking import add_row_number
from playmart.operators.spread import SkewProfile, is_small
from playmart.plans.star import Star
from playmart.schema import FACT_SONGPLAY, PLAY_COLUMNS, Table, fields
from playmart.sources.folders import SourceFolder
from playmart.sources.inventory import read_files
from playmart.sources.records import Delivery, decode_songs
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

PLAYS_WIDE = Table(
    "plays_wide",
    tuple(field for field in FACT_SONGPLAY.fields if field.name in PLAY_COLUMNS)
    + fields(title="string", artist_name="string", gender="string")
    + fields(year="int", month="int", weekday="int", hour="int"),
    partition_by=("year", "month"),
)

SONG_ARCHIVE = Table(
    "song_archive",
    fields(
        file_path="string",
        letter="string",
        track_id="string",
        file_text="string",
        modified_at="timestamp_ntz",
    ),
    partition_by=("letter",),
)


def denormalize_plays(star: Star) -> DataFrame:
    """Return one row per play, enriched with song title, artist name, user gender and calendar parts.

    If a dimension has several values for a key, the minimum is used. Calendar parts are derived from the
    start time, so the time dimension is not joined.
    """
    titles = star.songs.groupBy("song_id").agg(F.min("title").alias("title"))
    artist_names = star.artists.groupBy("artist_id").agg(
        F.min("name").alias("artist_name")
    )
    genders = star.users.groupBy("user_id").agg(F.min("gender").alias("gender"))
    enriched = plays = star.plays if is_small(star.events) else materialize(star.plays)
    for join_key, lookup in {
        "song_id": titles,
        "artist_id": artist_names,
        "user_id": genders,
    }.items():
        enriched = SkewProfile.of(plays, [join_key]).join(enriched, lookup)
    return enriched.withColumns(calendar_parts("start_time")).select(PLAYS_WIDE.columns)


def export_plays(warehouse: Warehouse, star: Star) -> DataFrame:
    """Overwrite the denormalized plays export, partitioned by year and month, and read it back."""
    return warehouse.partitioned(PLAYS_WIDE).replace(denormalize_plays(star))


def assign_sequential_play_ids(star: Star) -> DataFrame:
    """Assign deterministic, consecutive play ids in time order, starting at 0.

    Stored ids only guarantee uniqueness. Use this for systems that need reproducible keys or keys that fit in 32 bits.
    """
    numbered = add_row_number(
        star.plays, "songplay_id", order=PLAY_COLUMNS, expected=star.expected_plays()
    )
    return numbered.select(FACT_SONGPLAY.columns)


def archive_songs(warehouse: Warehouse, songs: SourceFolder) -> DataFrame:
    """Compact all song files, unchanged, into a few large files per letter, overwriting any previous archive.

    Opening a file costs far more than reading one song. The source folder is not modified.
    """
    song_files = read_files(warehouse.spark, songs).selectExpr(
        "file_path",
        "get(split(file_path, '/'), 1) AS letter",
        r"regexp_replace(substring_index(file_path, '/', -1), r'\.json\z', '') AS track_id",
        "text AS file_text",
        "modified_at",
    )
    return warehouse.partitioned(SONG_ARCHIVE).replace(song_files)


def archived_songs(warehouse: Warehouse) -> Delivery:
    """Read the archive as a ``Delivery`` that loads exactly like the original source folder."""
    archive = warehouse.partitioned(SONG_ARCHIVE).read()
    return decode_songs(
        archive.selectExpr("file_path", "modified_at", "file_text AS text"),
        place=SONG_ARCHIVE.name,
    )
