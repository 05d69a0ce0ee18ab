"""Streaming sessionization: groups each user's events into sessions with inactivity gaps of at most 30 minutes.

Spark's ``session_window`` requires a watermark, which would drop late events. Here a late event extends or merges
the adjacent stored sessions instead. Sessions are stored as a changelog: each batch writes only a retraction for
every session it replaces and an insert for the new version. A session is current if inserted and not retracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, when
from pyspark.sql.streaming import StreamingQuery

from playmart.behaviour.events import EVENT_KEY, is_song_start, get_keyed_events
from playmart.functions.epoch import MILLIS_PER_HOUR, time_from_millis, utc_day
from playmart.operators.days import partition_day, count_rows_by_day, with_adjacent_days
from playmart.operators.joins import prefilter_stored_rows
from playmart.schema import fields
from playmart.storage.warehouse import Warehouse
from playmart.streaming.ledger import StateStore, state_table
from playmart.streaming.runner import Batch, start

MAX_IDLE_MILLIS = MILLIS_PER_HOUR // 2

SESSION_COLUMNS = ["user_id", "first_ts", "last_ts", "events", "song_events"]
# ``change`` is 1 for an inserted session and -1 for a retracted one.
SESSION_CHANGES = state_table(
    "listening_spells", fields(**dict.fromkeys(SESSION_COLUMNS, "bigint"), change="int")
)
SESSION_EVENTS = state_table(
    "listening_spells_events",
    fields(**dict.fromkeys([*EVENT_KEY, "user_id", "ts"], "bigint"), is_song="boolean"),
)

# Sessions are partitioned by start day and looked up by an event's day and the adjacent days. That lookup could
# miss the rare sessions longer than this threshold, so they go in the null partition, which is always read.
_LONG_SESSION_MILLIS = 12 * MILLIS_PER_HOUR


def stream_spells(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's sessions from deduplicated events, regardless of the session ids assigned by the app."""
    event_store = StateStore(warehouse, SESSION_EVENTS)
    session_store = StateStore(warehouse, SESSION_CHANGES)

    def process_batch(batch: Batch) -> None:
        day_counts = count_rows_by_day(batch.rows, "day")
        new_events = event_store.admit(batch.rows, day_counts, batch.number)
        changelog = session_store.read(
            with_adjacent_days(day_counts) | {None}, before=batch.number
        )
        existing = _net_changes(
            prefilter_stored_rows(
                changelog, new_events.select("user_id"), at_most=day_counts.total()
            )
        ).select(SESSION_COLUMNS)
        merged = _merge_intervals(
            existing.unionByName(_preaggregate_events(new_events))
        )
        changes = _net_changes(
            merged.withColumn("change", lit(1)).unionByName(
                existing.withColumn("change", lit(-1))
            )
        )
        partition_date = when(
            col("last_ts") - col("first_ts") <= _LONG_SESSION_MILLIS,
            utc_day("first_ts"),
        )
        session_store.write(
            changes.withColumn("day", partition_day(partition_date)), batch.number
        )

    keyed_events = get_keyed_events(events, "userid", "ts").select(
        *EVENT_KEY,
        partition_day(utc_day("ts")).alias("day"),
        col("userid").alias("user_id"),
        "ts",
        is_song_start().alias("is_song"),
    )
    return start(keyed_events, process_batch, session_store.stored, "spells", interval)


def current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return one row per user session, including sessions that are still open."""
    return _net_changes(StateStore(warehouse, SESSION_CHANGES).read()).select(
        "user_id",
        time_from_millis(col("first_ts")).alias("started_at"),
        time_from_millis(col("last_ts")).alias("ended_at"),
        "events",
        "song_events",
    )


def _net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(SESSION_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _preaggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate events into 30-minute tumbling windows, leaving at most 48 rows per user per day.

    This is safe because a user's events in the same window always belong to the same session.
    """
    return (
        events.groupBy("user_id", floor(col("ts") / MAX_IDLE_MILLIS))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("events"),
            count_if("is_song").alias("song_events"),
        )
        .select(SESSION_COLUMNS)
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``MAX_IDLE_MILLIS`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = intervals.withColumn(
        "after_pause", col("first_ts") - previous_max_ts > MAX_IDLE_MILLIS
    )
    sessionized = with_gap_flag.withColumn(
        "spell_no", count_if("after_pause").over(user_window)
    )
    return (
        sessionized.groupBy("user_id", "spell_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("events").alias("events"),
            F.sum("song_events").alias("song_events"),
        )
        .select(SESSION_COLUMNS)
    )
