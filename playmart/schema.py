"""Table definitions: the two staging tables, the star schema and the quarantine table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum length of a text column in UTF-8 bytes."""

    name: str
    type: str
    width: int | None = None


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a table.

    ``primary_key`` is declared but never enforced. Rows are distributed and sorted by ``layout_key``.
    ``identity`` names a column that is generated on insert. ``partition_by`` lists the partition columns, and
    ``month_of`` names a timestamp column used to partition each load by month. ``origin`` fields hold lineage
    metadata; they are stored with each row, but are not part of the table's logical schema.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    layout_key: str | None = None
    identity: str | None = None
    partition_by: tuple[str, ...] = ()
    month_of: str | None = None
    origin: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def given_columns(self) -> list[str]:
        """The non-identity columns, which an insert must supply."""
        return [name for name in self.columns if name != self.identity]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's non-identity columns from ``df`` by name and cast them to their declared types."""
        insert_fields = (field for field in self.fields if field.name != self.identity)
        return df.selectExpr(
            *(f"CAST(`{field.name}` AS {field.type})" for field in insert_fields)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer recognizes as an empty relation."""
        null_exprs = ", ".join(
            f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in self.fields
        )
        return spark.sql(f"SELECT {null_exprs} WHERE false")


def text(name: str, width: int) -> Field:
    return Field(name, "string", width)


def fields(**types: str) -> tuple[Field, ...]:
    """Build fields with no width limit from ``name="type"`` pairs."""
    return tuple(Field(name, type_name) for name, type_name in types.items())


ORIGIN_FIELDS = fields(file_path="string", modified_at="timestamp_ntz")

# Column names, types, byte widths and keys of the seven warehouse tables.
STAGING_EVENTS = Table(
    "staging_events",
    (
        text("artist", 50),
        text("auth", 20),
        text("firstname", 50),
        text("gender", 1),
        Field("iteminsession", "int"),
        text("lastname", 50),
        Field("length", "double"),
        text("level", 4),
        text("location", 256),
        text("method", 3),
        text("page", 8),
        Field("registration", "double"),
        Field("sessionid", "bigint"),
        text("song", 50),
        Field("status", "int"),
        Field("ts", "bigint"),
        text("useragent", 256),
        Field("userid", "bigint"),
    ),
    origin=ORIGIN_FIELDS,
)

STAGING_SONGS = Table(
    "staging_songs",
    (
        Field("num_songs", "int"),
        text("artist_id", 18),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        text("artist_location", 256),
        text("artist_name", 50),
        text("song_id", 18),
        text("title", 50),
        Field("duration", "double"),
        Field("year", "int"),
    ),
    origin=ORIGIN_FIELDS,
)

FACT_SONGPLAY = Table(
    "fact_songplay",
    (
        Field("songplay_id", "bigint"),
        Field("start_time", "timestamp_ntz"),
        Field("user_id", "bigint"),
        text("level", 4),
        text("song_id", 18),
        text("artist_id", 18),
        Field("session_id", "bigint"),
        text("location", 256),
        text("user_agent", 256),
    ),
    layout_key="artist_id",
    identity="songplay_id",
    month_of="start_time",
)

DIM_USERS = Table(
    "dim_users",
    (
        Field("user_id", "bigint"),
        text("first_name", 50),
        text("last_name", 50),
        text("gender", 1),
        text("level", 4),
    ),
    primary_key="user_id",
    layout_key="user_id",
)

DIM_SONGS = Table(
    "dim_songs",
    (
        text("song_id", 18),
        text("title", 50),
        text("artist_id", 18),
        Field("year", "int"),
        Field("duration", "double"),
    ),
    primary_key="song_id",
    layout_key="artist_id",
)

# The "lattitude" misspelling is kept for compatibility with existing queries.
DIM_ARTISTS = Table(
    "dim_artists",
    (
        text("artist_id", 18),
        text("name", 50),
        text("location", 256),
        Field("lattitude", "double"),
        Field("longitude", "double"),
    ),
    primary_key="artist_id",
    layout_key="artist_id",
)

DIM_TIME = Table(
    "dim_time",
    fields(
        start_time="timestamp_ntz",
        hour="int",
        day="int",
        week="int",
        month="int",
        year="int",
        weekday="int",
    ),
    primary_key="start_time",
    layout_key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
DIMENSIONS = (DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIME)
STAR_TABLES = (FACT_SONGPLAY, *DIMENSIONS)
# Listed in the order in which a load commits them.
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)

# The join key from events to songs; the log has no song id.
TRACK_COLUMNS = ["artist", "song"]
# Fact rows that match on all of these columns are duplicates of the same play.
PLAY_COLUMNS = FACT_SONGPLAY.given_columns

LOAD_ERRORS = Table(
    "load_errors",
    fields(
        source="string",
        file_path="string",
        line_no="bigint",
        reason="string",
        column_name="string",
        raw_text="string",
    ),
)

# Staged events that reference a song, clustered by track hash, and an index of the tracks in each load of that table.
_REQUEST_COLUMNS = {
    *TRACK_COLUMNS,
    "ts",
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
}
EVENTS_BY_TRACK = Table(
    "events_by_track",
    fields(track_key="bigint")
    + tuple(field for field in STAGING_EVENTS.fields if field.name in _REQUEST_COLUMNS),
    layout_key="track_key",
    origin=fields(file_path="string"),
)
LOADED_TRACKS = Table(
    "loaded_tracks", fields(track_key="bigint", filed_in="int"), layout_key="track_key"
)

# Source files ingested by the streams even though Spark's file source skips their names as hidden.
HIDDEN_FILES = Table("hidden_files", fields(is_song="boolean") + ORIGIN_FIELDS)

# These tables only describe the staged data, and are dropped with the staging tables.
STAGING_AUXILIARY_TABLES = (EVENTS_BY_TRACK, LOADED_TRACKS, HIDDEN_FILES)
