"""Load decoded deliveries into the staging tables, using one of three bad-record policies.

* Lenient: bad records go to ``load_errors`` and the rest are staged.
* Strict: any bad record fails the load, and nothing is committed.
* By file: any file containing a bad record is rejected, and the other files are staged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, max_by

from playmart.operators.joins import lookup_join, union_all
from playmart.schema import (
    LOAD_ERRORS,
    ORIGIN_FIELDS,
    STAGING_EVENTS,
    STAGING_TABLES,
    Table,
    fields,
)
from playmart.session import run_concurrently
from playmart.sources.records import BLANK, GOOD, Delivery, is_bad_record
from playmart.storage.scratch import materialize
from playmart.storage.tables import LOAD_NO, AppendTable
from playmart.storage.warehouse import Warehouse

STAGED_FILES = Table(
    "staged_files",
    fields(
        file_path="string",
        rows_loaded="bigint",
        users="bigint",
        min_ts="bigint",
        max_ts="bigint",
    ),
)

FILE_STATUSES = Table(
    "file_verdicts",
    fields(
        file_path="string",
        records="bigint",
        bad_records="bigint",
        status="string",
        rows_loaded="bigint",
    ),
)


class BadRecordError(ValueError):
    """Raised when a strict load encounters a bad record. ``record`` holds its ``LOAD_ERRORS`` row."""

    def __init__(self, record: Row):
        column_suffix = f" in column {record.column_name}" if record.column_name else ""
        super().__init__(
            f"{record.file_path}, line {record.line_no}: {record.reason}{column_suffix}"
        )
        self.record = record


def new_load_id() -> str:
    return uuid.uuid4().hex


def quarantine(
    warehouse: Warehouse, deliveries: Sequence[Delivery], load_id: str | None = None
) -> DataFrame:
    """Store rejected records with their source location, reason and raw text, and return the stored rows."""
    rejected = union_all(delivery.bad() for delivery in deliveries)
    return warehouse.table(LOAD_ERRORS).append(rejected.hint("rebalance"), load_id)


def stage(
    warehouse: Warehouse,
    deliveries: Sequence[Delivery],
    load_id: str | None = None,
    strict: bool = False,
    **commit_metadata: Any,
) -> None:
    """Append valid records to the staging tables. Accepts at most one delivery per table.

    The JSON is read and parsed once, without caching: all records are written as uncommitted files, partitioned by
    ``verdict``. Rejected records are read back from those files, and only for an attempt whose valid records were
    committed, so both sets cover the same source files even if more arrive between an interruption and the retry.
    """
    load_id = load_id or new_load_id()
    commit_load_errors(warehouse)
    pending = [
        delivery
        for delivery in deliveries
        if not warehouse.table(delivery.table).commit_of(load_id)
    ]
    targets = [warehouse.table(delivery.table) for delivery in pending]
    writes = [
        partial(target.write_screened, delivery.rows, "verdict", GOOD)
        for target, delivery in zip(targets, pending)
    ]
    uncommitted = list(
        zip(
            targets,
            run_concurrently(warehouse.spark, writes),
            map(_validation_metadata, pending),
        )
    )
    if strict and uncommitted:
        rejected = union_all(
            _read_rejected_records(target, draft.folder, metadata)
            for target, draft, metadata in uncommitted
        )
        if first_error := rejected.orderBy("source", "file_path", "line_no").first():
            for target, draft, _ in uncommitted:
                target.discard(draft)
            raise BadRecordError(first_error)
    for target, draft, metadata in uncommitted:
        target.commit(
            draft, load_id, screening=None if strict else metadata, **commit_metadata
        )
    commit_load_errors(warehouse, load_id)


def commit_load_errors(warehouse: Warehouse, load_id: str | None = None) -> None:
    """Append rejected records from each staging table's latest load to ``load_errors``, unless already recorded."""
    errors_table = warehouse.table(LOAD_ERRORS)
    processed_folders = dict(errors_table.progress() or {})
    pending_errors = []
    for staging_table in map(warehouse.table, STAGING_TABLES):
        last_commit = staging_table.journal.latest()
        if (
            last_commit
            and last_commit.get("screening")
            and processed_folders.get(staging_table.table.name) != last_commit["folder"]
        ):
            processed_folders[staging_table.table.name] = last_commit["folder"]
            pending_errors.append(
                _read_rejected_records(
                    staging_table, last_commit["folder"], last_commit["screening"]
                )
            )
    if pending_errors:
        errors_table.commit(
            errors_table.write(union_all(pending_errors).hint("rebalance")),
            load_id,
            progress=processed_folders,
        )


def events_with_origin(warehouse: Warehouse) -> DataFrame:
    """Return staged events with their source ``file_path``, which is null for events not loaded from a file."""
    return (
        warehouse.table(STAGING_EVENTS)
        .read_loads(extra=ORIGIN_FIELDS)
        .drop("modified_at")
    )


def stage_with_manifest(
    warehouse: Warehouse,
    log_delivery: Delivery,
    load_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage log files, such as those under one prefix, then store and return per-file load statistics."""
    load_id = load_id or new_load_id()
    stage(warehouse, [log_delivery], load_id, strict)
    staged_events = warehouse.table(STAGING_EVENTS).read_load(load_id, ORIGIN_FIELDS)
    file_stats = staged_events.groupBy("file_path").agg(
        count("*").alias("rows_loaded"),
        count_distinct("userid").alias("users"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return warehouse.table(STAGED_FILES).append(file_stats, load_id)


def stage_clean_files(warehouse: Warehouse, log_delivery: Delivery) -> DataFrame:
    """Stage only the log files that contain no bad records, and return the per-file statuses.

    Files staged by an earlier call are skipped, so it is safe to call again after fixing files or after an
    interruption.
    """
    load_id = new_load_id()
    commit_load_errors(warehouse)
    log_delivery = Delivery(
        log_delivery.source, log_delivery.table, materialize(log_delivery.rows)
    )
    pending_files = _validate_files(log_delivery).join(
        _accepted_files(_current_file_statuses(warehouse)), "file_path", "left_anti"
    )
    statuses = warehouse.table(FILE_STATUSES).append(pending_files, load_id)
    origin_columns = [
        field.name for field in ORIGIN_FIELDS if field.name in log_delivery.rows.columns
    ]
    valid_events = lookup_join(
        log_delivery.good(*origin_columns),
        statuses.filter("status = 'loaded'"),
        "file_path",
        "left_semi",
    )
    warehouse.table(STAGING_EVENTS).append(valid_events, load_id)
    return statuses


def files_to_retry(warehouse: Warehouse) -> DataFrame:
    """Return the rejected or withdrawn files that ``stage_clean_files`` has not staged since."""
    return _current_file_statuses(warehouse).filter("status != 'loaded'").drop("status")


def mark_files_for_retry(warehouse: Warehouse, files: DataFrame) -> None:
    """Mark the loaded files in ``file_path`` as withdrawn so that ``stage_clean_files`` can reload them."""
    if warehouse.table(FILE_STATUSES).exists():
        loaded_files = _accepted_files(_current_file_statuses(warehouse)).join(
            files, "file_path", "left_semi"
        )
        zero_counts = dict.fromkeys(("records", "bad_records", "rows_loaded"), lit(0))
        warehouse.table(FILE_STATUSES).append(
            loaded_files.withColumns({**zero_counts, "status": lit("withdrawn")}),
            final=True,
        )


def _validation_metadata(delivery: Delivery) -> dict[str, str]:
    """Return the metadata needed to read back a delivery's rejected records, serializable to the journal."""
    return {
        "source": delivery.source,
        "columns": delivery.rows.drop(*delivery.table.columns).schema.toDDL(),
    }


def _read_rejected_records(
    staging_table: AppendTable, folder: str, metadata: dict[str, str]
) -> DataFrame:
    return Delivery(
        metadata["source"],
        staging_table.table,
        staging_table.read_screened(folder, metadata["columns"]),
    ).bad()


def _validate_files(log_delivery: Delivery) -> DataFrame:
    counts = log_delivery.rows.groupBy("file_path").agg(
        count_if(col("verdict") != BLANK).alias("records"),
        count_if(is_bad_record()).alias("bad_records"),
    )
    return counts.selectExpr(
        "*",
        "IF(bad_records = 0, 'loaded', 'failed') AS status",
        "IF(bad_records = 0, records, 0) AS rows_loaded",
    )


def _current_file_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the latest ``status`` and the number of ``attempts`` for each validated file.

    Statuses are committed before the corresponding rows, so those from a load interrupted in between are ignored.
    """
    status_table = warehouse.table(FILE_STATUSES)
    staging_table = warehouse.table(STAGING_EVENTS)
    valid_loads = [
        part["number"]
        for part in status_table.parts()
        if part.get("final") or staging_table.commit_of(part["load_id"])
    ]
    return (
        status_table.read_traced(valid_loads)
        .groupBy("file_path")
        .agg(
            max_by("status", LOAD_NO).alias("status"),
            count_if(col("status") != "withdrawn").alias("attempts"),
        )
    )


def _accepted_files(statuses: DataFrame) -> DataFrame:
    return statuses.filter("status = 'loaded'").select("file_path")
