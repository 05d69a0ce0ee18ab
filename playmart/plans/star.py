"""Build the star schema's fact table and four dimensions from the two staging tables.

Dimensions are deduplicated by row, not by key: a user who changed level has two rows. Reports therefore
reduce a dimension to one row per key before joining it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, xxhash64

from playmart import schema
from playmart.functions.epoch import (
    calendar_parts,
    start_time,
    time_from_seconds,
    valid_millis,
    millis_to_seconds,
)
from playmart.functions.text import truncate_utf8
from playmart.operators.spread import (
    SkewProfile,
    count_unless_small,
    repartition_by_count,
)
from playmart.schema import PLAY_COLUMNS, TRACK_COLUMNS, Table
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse


def conform_to_staging(df: DataFrame, table: Table) -> DataFrame:
    """Select a staging table's columns, truncating text to the column width and leaving other values unchanged."""
    return df.select(
        *(
            (
                truncate_utf8(field.name, field.width).alias(field.name)
                if field.width
                else field.name
            )
            for field in table.fields
        )
    )


def prepare_song_lookup(records: DataFrame, *columns: str) -> DataFrame:
    """Alias song record columns to match the event schema, for joining on ``TRACK_COLUMNS``."""
    return records.selectExpr("artist_name AS artist", "title AS song", *columns)


def extract_play_requests(events: DataFrame) -> DataFrame:
    """Select the event-side play columns from every event with an artist and song, regardless of page."""
    return events.filter("artist IS NOT NULL AND song IS NOT NULL").select(
        *TRACK_COLUMNS,
        start_time("ts").alias("start_time"),
        col("userid").alias("user_id"),
        "level",
        col("sessionid").alias("session_id"),
        "location",
        col("useragent").alias("user_agent"),
    )


def join_with_songs(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Join play requests to songs on exact artist and title, preserving duplicate requests.

    Song records are deduplicated first to avoid needless join fan-out for popular songs. Spark broadcasts
    the catalogue while it is small, and otherwise splits skewed partitions adaptively.
    """
    return requests.join(
        prepare_song_lookup(records, "song_id", "artist_id").distinct(), TRACK_COLUMNS
    ).select(PLAY_COLUMNS)


def match_plays(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Join play requests to song records and return the distinct plays.

    Large inputs are salted to balance hot keys across tasks, with one shuffle serving both deduplication and the
    join. After that, only songs with multiple names can produce duplicates, so only their plays are shuffled again.
    """
    skew = SkewProfile.of(requests, TRACK_COLUMNS)
    if skew.fits_one_task:
        return join_with_songs(requests, records).distinct()
    id_columns = ["song_id", "artist_id"]
    song_lookup = (
        prepare_song_lookup(records, *id_columns).repartition(*id_columns).distinct()
    )
    song_lookup = skew.in_every_lane(
        song_lookup.withColumn("names", count("*").over(Window.partitionBy(id_columns)))
    )
    play_requests = requests.select(
        *TRACK_COLUMNS, *(name for name in PLAY_COLUMNS if name not in id_columns)
    )
    play_requests = repartition_by_count(
        skew.in_one_lane(play_requests), skew.on, skew.count
    )
    single_name_plays = (
        play_requests.distinct()
        .join(song_lookup.filter("names = 1"), skew.on)
        .select(PLAY_COLUMNS)
    )
    return single_name_plays.union(
        play_requests.join(song_lookup.filter("names > 1"), skew.on)
        .select(PLAY_COLUMNS)
        .distinct()
    )


def songplays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Build the fact table rows, without surrogate keys."""
    return match_plays(extract_play_requests(events), records)


def users(events: DataFrame) -> DataFrame:
    user_attributes = events.selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
    )
    return user_attributes.filter("user_id IS NOT NULL").distinct()


def songs(records: DataFrame) -> DataFrame:
    return (
        records.filter("song_id IS NOT NULL")
        .select(schema.DIM_SONGS.columns)
        .distinct()
    )


def extract_artists(records: DataFrame) -> DataFrame:
    """Select the artist attributes from song records, without deduplicating."""
    return records.filter("artist_id IS NOT NULL").selectExpr(
        "artist_id",
        "artist_name AS name",
        "artist_location AS location",
        "artist_latitude AS lattitude",
        "artist_longitude AS longitude",
    )


def artists(records: DataFrame) -> DataFrame:
    return extract_artists(records).distinct()


def times(events: DataFrame) -> DataFrame:
    """Return one row per second with an event. Only the seconds are shuffled; calendar columns are added afterwards."""
    seconds = (
        events.select(millis_to_seconds(valid_millis("ts")).alias("second"))
        .dropna()
        .distinct()
    )
    timestamps = seconds.select(time_from_seconds(col("second")).alias("start_time"))
    return timestamps.withColumns(calendar_parts("start_time"))


class Star:
    """The seven core tables as DataFrames, with the star schema tables derived from staging on demand."""

    def __init__(self, events: DataFrame, records: DataFrame):
        self.events = events
        self.records = records

    @staticmethod
    def of_history(spark: SparkSession, data_dir: str) -> Star:
        """Build a ``Star`` equivalent to a single load of the historical data in ``data_dir``."""
        dataset = Dataset(spark, data_dir)
        events = conform_to_staging(dataset.log_events(), schema.STAGING_EVENTS)
        return Star(
            events, conform_to_staging(dataset.song_records(), schema.STAGING_SONGS)
        )

    @staticmethod
    def of_staging(warehouse: Warehouse) -> Star:
        """Build a ``Star`` from the warehouse's staging tables."""
        return Star(*(warehouse.table(table).read() for table in schema.STAGING_TABLES))

    def rows(self, table: Table) -> DataFrame:
        builders = {
            schema.STAGING_EVENTS: lambda: self.events,
            schema.STAGING_SONGS: lambda: self.records,
            schema.FACT_SONGPLAY: lambda: songplays(self.events, self.records),
            schema.DIM_USERS: lambda: users(self.events),
            schema.DIM_SONGS: lambda: songs(self.records),
            schema.DIM_ARTISTS: lambda: artists(self.records),
            schema.DIM_TIME: lambda: times(self.events),
        }
        return builders[table]()

    def plays_with(self, *columns: str) -> DataFrame:
        """Return the given columns for every play, more cheaply than selecting them from ``plays``.

        Unselected text columns are only needed to distinguish plays with the same user, session and second,
        so they are replaced with 64-bit hashes before the shuffle.
        """
        unused_columns = schema.FACT_SONGPLAY.widths.keys() - columns

        def hash_unused_columns(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: xxhash64(name) for name in df.columns if name in unused_columns}
            )

        return match_plays(
            hash_unused_columns(extract_play_requests(self.events)),
            hash_unused_columns(self.records),
        ).select(*columns)

    def expected_plays(self) -> int:
        """Estimate the number of plays without running the join. Returns 0 if the input is too small to matter."""
        return count_unless_small(self.events)

    @property
    def plays(self) -> DataFrame:
        return self.rows(schema.FACT_SONGPLAY)

    @property
    def users(self) -> DataFrame:
        return self.rows(schema.DIM_USERS)

    @property
    def songs(self) -> DataFrame:
        return self.rows(schema.DIM_SONGS)

    @property
    def artists(self) -> DataFrame:
        return self.rows(schema.DIM_ARTISTS)


class StoredStar(Star):
    """The seven core tables read from a warehouse, so that reports can run without recomputing them.

    Tables are read in evenly sized splits rather than by bucket: most reports do not group by the bucketing
    key, and for those that do, a popular artist's bucket would cause a straggler task.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        super().__init__(*map(self.rows, schema.STAGING_TABLES))

    def rows(self, table: Table) -> DataFrame:
        return self._warehouse.table(table).read_loads().select(table.given_columns)

    def plays_with(self, *columns: str) -> DataFrame:
        return self.plays.select(*columns)

    def expected_plays(self) -> int:
        return count_unless_small(self.plays)
