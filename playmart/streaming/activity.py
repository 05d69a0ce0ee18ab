"""Streaming hourly counts and song rankings, updated incrementally from each micro-batch's new events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from playmart.behaviour.events import (
    EVENT_KEY,
    LISTEN,
    is_error,
    is_song_start,
    get_keyed_events,
    filter_song_starts,
)
from playmart.functions.epoch import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    time_from_seconds,
    utc_day,
)
from playmart.functions.numbers import sum_or_zero
from playmart.operators.days import partition_day, count_rows_by_day, with_adjacent_days
from playmart.operators.joins import prefilter_stored_rows
from playmart.operators.ranking import top_per_group
from playmart.schema import TRACK_COLUMNS, Table, fields
from playmart.storage.warehouse import Warehouse
from playmart.streaming.ledger import StateStore, state_table
from playmart.streaming.runner import Batch, start

_HOUR = fields(hour_start="timestamp_ntz", level="string")
_COUNTS = ("events", "song_events", "error_events", "users")
HOURLY_ACTIVITY = Table(
    "hourly_activity", _HOUR + fields(**dict.fromkeys(_COUNTS, "bigint"))
)
HOURLY_EVENTS = state_table(
    "hourly_activity_events",
    _HOUR
    + fields(
        **dict.fromkeys([*EVENT_KEY, "userid"], "bigint"),
        is_song="boolean",
        is_error="boolean",
    ),
)
HOURLY_USERS = state_table("hourly_activity_users", _HOUR + fields(userid="bigint"))

TRENDING_SONGS = Table(
    "trending_songs",
    fields(
        window_start="timestamp_ntz",
        position="int",
        artist="string",
        song="string",
        listens="bigint",
    ),
)
TRENDING_LISTENS = state_table(
    "trending_songs_listens",
    fields(
        userid="bigint", sessionid="bigint", ts="bigint", artist="string", song="string"
    ),
)
TRENDING_COUNTS = state_table(
    "trending_songs_tallies",
    fields(slide="bigint", artist="string", song="string", listens="bigint"),
)

# Rankings use a 24-hour window that slides every six hours.
SLIDE_SECONDS = 6 * SECONDS_PER_HOUR
SLIDES_PER_WINDOW = SECONDS_PER_DAY // SLIDE_SECONDS


def stream_hourly_activity(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact, deduplicated counts of events, songs, errors and users per hour and level."""
    event_store = StateStore(warehouse, HOURLY_EVENTS)
    user_store = StateStore(warehouse, HOURLY_USERS)
    table = warehouse.snapshot(HOURLY_ACTIVITY)

    def process_batch(batch: Batch) -> None:
        day_counts = count_rows_by_day(batch.rows, "day")
        new_events = event_store.admit(batch.rows, day_counts, batch.number)
        user_hours = new_events.filter("userid IS NOT NULL").select(
            "day", "hour_start", "level", "userid"
        )
        new_users = user_store.admit(user_hours, day_counts, batch.number)
        deltas = new_events.selectExpr(
            "*", "1 AS events", "int(is_song) song_events", "int(is_error) error_events"
        )
        deltas = deltas.unionByName(
            new_users.withColumn("users", lit(1)), allowMissingColumns=True
        )
        hourly_groups = (
            table.read()
            .unionByName(deltas.select(HOURLY_ACTIVITY.columns))
            .groupBy("hour_start", "level")
        )
        table.replace(
            hourly_groups.agg(*(sum_or_zero(name).alias(name) for name in _COUNTS)),
            batch.load_id,
        )

    keyed_events = get_keyed_events(events, "ts").select(
        *EVENT_KEY,
        partition_day(utc_day("ts")).alias("day"),
        time_from_seconds(
            period_index("ts", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        "level",
        "userid",
        is_song_start().alias("is_song"),
        is_error().alias("is_error"),
    )
    return start(keyed_events, process_batch, table, "hourly", interval)


def stream_trending_songs(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None, size: int = 10
) -> StreamingQuery:
    """Maintain the most played tracks per sliding 24-hour window. Each listen counts once, however late it arrives.

    Counts only increase, so an updated ranking can only contain tracks from the previous ranking or the current batch.
    """
    listen_store = StateStore(warehouse, TRENDING_LISTENS)
    count_store = StateStore(warehouse, TRENDING_COUNTS)
    table = warehouse.snapshot(TRENDING_SONGS)

    def process_batch(batch: Batch) -> None:
        day_counts = count_rows_by_day(batch.rows, "day")
        new_listens = listen_store.admit(
            batch.rows, day_counts, batch.number
        ).withColumn("slide", period_index("ts", SLIDE_SECONDS))
        count_store.write(
            new_listens.groupBy("day", "slide", *TRACK_COLUMNS).agg(
                count("*").alias("listens")
            ),
            batch.number,
        )
        updated_counts = prefilter_stored_rows(
            count_store.read(with_adjacent_days(day_counts)),
            count_store.read_batch(day_counts, batch.number).select(TRACK_COLUMNS),
        )
        # Windows extending beyond the days read are undercounted, but this batch does not affect them.
        candidates = (
            table.read().drop("position").unionByName(_window_counts(updated_counts))
        )
        counts = candidates.groupBy("window_start", *TRACK_COLUMNS).agg(
            F.max("listens").alias("listens")
        )
        table.replace(
            top_per_group(
                counts, ["window_start"], [desc("listens"), *TRACK_COLUMNS], size
            ),
            batch.load_id,
        )

    listens = filter_song_starts(events).select(
        *LISTEN, partition_day(utc_day("ts")).alias("day")
    )
    return start(listens, process_batch, table, "trending", interval)


def _window_counts(slide_counts: DataFrame) -> DataFrame:
    """Sum each track's ``listens`` for every window that contains one of the input slides.

    The few input rows per track are repartitioned by track first, so they can be exploded into overlapping windows
    and aggregated without shuffling the exploded rows.
    """
    first_slides = explode(sequence(col("slide") - SLIDES_PER_WINDOW + 1, "slide"))
    exploded = slide_counts.repartition(*TRACK_COLUMNS).withColumn(
        "first", first_slides
    )
    window_start = time_from_seconds(col("first") * SLIDE_SECONDS).alias("window_start")
    return exploded.groupBy(window_start, *TRACK_COLUMNS).agg(
        F.sum("listens").alias("listens")
    )
