"""The nightly job, which applies one delivery of log and song files to all warehouse tables.

It updates the seven core tables and four derived tables: ``current_users``, ``current_songs``, ``daily_song_plays``
and ``daily_audience``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from playmart.estimates.audience import DAILY_AUDIENCE, add_daily_audience
from playmart.operators.joins import union_all
from playmart.plans.dimensions import (
    CURRENT_SONGS,
    CURRENT_USERS,
    deduplicate_songs,
    get_latest_songs,
    upsert_songs,
    upsert_users,
)
from playmart.plans.incremental import (
    DAILY_SONG_PLAYS,
    count_daily_plays,
    merge_delivery,
    recount_load,
)
from playmart.plans.inspection import load_growth
from playmart.plans.load import store
from playmart.plans.star import Star, StoredStar
from playmart.plans.track_index import index_events
from playmart.schema import (
    ORIGIN_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    WAREHOUSE_TABLES,
    Table,
    fields,
)
from playmart.session import run_concurrently
from playmart.sources.records import Delivery
from playmart.storage.warehouse import Warehouse

# Row counts of the derived tables at the time each delivery was first attempted.
ROW_COUNTS_BEFORE_DELIVERY = Table(
    "sizes_before_delivery", fields(table_name="string", row_count="bigint")
)

_HISTORY = "history"


def bootstrap_from_history(warehouse: Warehouse, history: Star) -> None:
    """Populate an empty warehouse, including derived tables, from staged history. Safe to rerun if interrupted."""
    store(warehouse, history, WAREHOUSE_TABLES, _HISTORY)
    build_derived_tables(warehouse, _HISTORY)


def build_derived_tables(warehouse: Warehouse, load_id: str) -> None:
    """Build the derived tables and the track index from the seven core tables. Required once after a full load."""
    star = StoredStar(warehouse)
    steps = [
        partial(upsert_users, warehouse, star.events, load_id),
        partial(upsert_songs, warehouse, deduplicate_songs(star.records), load_id),
        partial(count_daily_plays, warehouse, star.plays, load_id),
        partial(add_daily_audience, warehouse, star.events, load_id),
        partial(index_events, warehouse),
    ]
    run_concurrently(warehouse.spark, steps)


def apply_delivery(
    warehouse: Warehouse,
    log_delivery: Delivery,
    song_delivery: Delivery,
    delivery_id: str,
) -> None:
    """Stage a delivery, append new rows to the star schema tables, and update the derived tables.

    Derive ``delivery_id`` from the files, for example from their date. The job is idempotent: rerunning with
    the same id only executes uncommitted steps, so a scheduler can safely retry it.
    """
    warehouse.table(ROW_COUNTS_BEFORE_DELIVERY).append(
        _derived_row_counts(warehouse), delivery_id
    )
    merge_delivery(warehouse, [log_delivery, song_delivery], delivery_id)
    events = warehouse.table(STAGING_EVENTS).read_load(delivery_id)
    records = warehouse.table(STAGING_SONGS).read_load(delivery_id, ORIGIN_FIELDS)
    steps = [
        partial(upsert_users, warehouse, events, delivery_id),
        partial(upsert_songs, warehouse, get_latest_songs(records), delivery_id),
        partial(recount_load, warehouse, delivery_id),
        partial(add_daily_audience, warehouse, events, delivery_id),
    ]
    run_concurrently(warehouse.spark, steps)


def delivery_growth(warehouse: Warehouse, delivery_id: str) -> DataFrame:
    """Return ``rows_added`` and ``row_count`` for all eleven tables. Derived tables use a pre-delivery baseline."""
    baseline = (
        warehouse.table(ROW_COUNTS_BEFORE_DELIVERY)
        .read_load(delivery_id)
        .toDF("table_name", "rows_before")
    )
    derived_counts = _derived_row_counts(warehouse).join(baseline, "table_name")
    derived_growth = derived_counts.selectExpr(
        "table_name", "row_count - rows_before", "row_count"
    )
    return load_growth(warehouse, delivery_id).union(derived_growth)


def _derived_row_counts(warehouse: Warehouse) -> DataFrame:
    snapshots = map(warehouse.snapshot, (CURRENT_USERS, CURRENT_SONGS, DAILY_AUDIENCE))
    return union_all(
        stored_table.read().selectExpr(
            f"'{stored_table.table.name}' AS table_name", "count(*) AS row_count"
        )
        for stored_table in (*snapshots, warehouse.partitioned(DAILY_SONG_PLAYS))
    )
