"""Warehouse maintenance jobs: compaction, log file rollback and user anonymisation.

Only parts containing affected rows are rewritten, with a separate commit per table. Each job determines its work from
the stored rows, so it is safe to rerun after an interruption. Superseded files written by an earlier process are not
removed; ``Warehouse.leftovers`` lists them, and an erasure is complete only once they are deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, when, xxhash64

from playmart.functions.epoch import start_time
from playmart.operators.days import on_days, count_rows_by_day
from playmart.operators.joins import (
    lookup_join,
    add_membership_flag,
    null_safe_anti_join,
    prefilter_stored_rows,
)
from playmart.plans import star
from playmart.plans.dimensions import forget_users
from playmart.plans.staging import mark_files_for_retry, commit_load_errors
from playmart.schema import (
    DIM_TIME,
    DIM_USERS,
    EVENTS_BY_TRACK,
    FACT_SONGPLAY,
    ORIGIN_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.session import run_concurrently
from playmart.storage.scratch import materialize
from playmart.storage.tables import LOAD_NO, AppendTable
from playmart.storage.warehouse import Warehouse

# Columns that identify a user directly or indirectly. The first column in each tuple is the user id.
PERSONAL_COLUMNS = {
    STAGING_EVENTS: (
        "userid",
        "firstname",
        "lastname",
        "gender",
        "registration",
        "sessionid",
        "location",
        "useragent",
    ),
    EVENTS_BY_TRACK: ("userid", "sessionid", "location", "useragent"),
    FACT_SONGPLAY: ("user_id", "session_id", "location", "user_agent"),
}


def compact(warehouse: Warehouse, tables: Sequence[Table]) -> None:
    """Compact each table's loads into a few large files, preserving rows, ids, layout and commit history."""
    commit_load_errors(warehouse)
    run_concurrently(
        warehouse.spark, [warehouse.table(table).compact for table in tables]
    )


def withdraw_log_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Delete the staged events from the files in ``file_path``, and any star schema rows derived only from them.

    Staging rows are deleted last so that a retry can still find the affected rows. The files can then be reloaded.
    """
    commit_load_errors(warehouse)
    staging = warehouse.table(STAGING_EVENTS)
    records = warehouse.table(STAGING_SONGS).read_loads()
    files = materialize(files.select("file_path").dropna().distinct())
    withdrawn = materialize(
        lookup_join(
            staging.read_loads(extra=ORIGIN_FIELDS), files, "file_path", "left_semi"
        )
    )
    remaining = lookup_join(
        staging.read_loads(extra=ORIGIN_FIELDS), files, "file_path", "left_anti"
    )

    def delete_orphaned_rows(
        table: Table, transform: Callable[[DataFrame], DataFrame], *key_columns: str
    ) -> None:
        """Delete rows derived only from withdrawn events. Only events with equal ``key_columns`` can yield the same row."""
        candidates = prefilter_stored_rows(
            _with_start_time(remaining),
            materialize(_with_start_time(withdrawn).select(*key_columns).distinct()),
        )
        _delete_by_keys(
            warehouse.table(table),
            materialize(
                null_safe_anti_join(transform(withdrawn), transform(candidates))
            ),
        )

    build_plays = partial(star.songplays, records=records)
    deletions = [
        partial(
            delete_orphaned_rows, FACT_SONGPLAY, build_plays, "start_time", "userid"
        ),
        partial(delete_orphaned_rows, DIM_USERS, star.users, "userid"),
        partial(delete_orphaned_rows, DIM_TIME, star.times, "start_time"),
    ]
    run_concurrently(warehouse.spark, deletions)
    _delete_by_keys(warehouse.table(EVENTS_BY_TRACK), files)
    mark_files_for_retry(warehouse, files)
    _delete_by_keys(staging, files)


def anonymise_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Erase the personal data of the users in ``user_id``, keeping their activity so that play counts stay correct."""
    commit_load_errors(warehouse)
    users = materialize(users.select(col("user_id").cast("bigint")).dropna().distinct())

    def nullify_columns(table: Table, columns: Sequence[str]) -> None:
        masked_columns = {name: when(~col("_listed"), col(name)) for name in columns}
        _rewrite_matching_parts(
            warehouse.table(table),
            users.toDF(columns[0]),
            lambda df: df.withColumns(masked_columns),
        )

    deletions = [
        partial(_delete_by_keys, warehouse.table(DIM_USERS), users),
        partial(forget_users, warehouse, users),
    ]
    run_concurrently(
        warehouse.spark,
        [
            *(partial(nullify_columns, *entry) for entry in PERSONAL_COLUMNS.items()),
            *deletions,
        ],
    )


def find_inactive_users(events: DataFrame, days: int = 30) -> DataFrame:
    """Return each ``user_id`` whose last ``log_date`` is more than ``days`` days before the latest one in the log."""
    last_activity = events.groupBy(col("userid").alias("user_id")).agg(
        F.max("log_date").alias("last_seen")
    )
    days_inactive = datediff(events.select(F.max("log_date")).scalar(), "last_seen")
    return last_activity.filter(
        col("user_id").isNotNull() & (days_inactive > days)
    ).select("user_id")


def _with_start_time(events: DataFrame) -> DataFrame:
    return events.withColumn("start_time", start_time("ts"))


def _delete_by_keys(stored: AppendTable, keys: DataFrame) -> None:
    _rewrite_matching_parts(stored, keys, lambda df: df.filter("NOT _listed"))


def _rewrite_matching_parts(
    stored: AppendTable, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the parts containing rows that match ``keys``, flagging those rows as ``_listed`` for ``transform``.

    The keys must be distinct and materialized. If they include ``start_time``, only rows on their dates are compared.
    """
    day = to_date("start_time")
    date_filter = (
        on_days(day, count_rows_by_day(keys, day)).eqNullSafe(True)
        if "start_time" in keys.columns
        else lit(True)
    )

    def flag_matches(df: DataFrame) -> DataFrame:
        other_days = df.filter(~date_filter).withColumn("_listed", lit(False))
        return add_membership_flag(df.filter(date_filter), keys, "_listed").union(
            other_days
        )

    # Hashes are only used to select loads. At worst, a collision causes a part to be rewritten unchanged.
    key_hash = xxhash64(*keys.columns).alias("_hash")
    stored_hashes = stored.read_traced().filter(date_filter).select(key_hash, LOAD_NO)
    affected_loads = (
        stored_hashes.join(keys.select(key_hash), "_hash", "left_semi")
        .select(LOAD_NO)
        .distinct()
        .collect()
    )
    stored.rewrite(
        lambda df: transform(flag_matches(df)),
        [load_no for (load_no,) in affected_loads],
    )
