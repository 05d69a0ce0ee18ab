"""Deduplication across micro-batches, with no time limit and no unbounded streaming state."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, lit

from playmart.operators.days import Days
from playmart.operators.joins import prefilter_stored_rows
from playmart.schema import Field, Table, fields
from playmart.storage.warehouse import Warehouse


def state_table(name: str, columns: tuple[Field, ...]) -> Table:
    """Define a state table with the given columns, partitioned by ``day`` and ``batch_no``."""
    return Table(
        name,
        columns + fields(day="date", batch_no="bigint"),
        partition_by=("day", "batch_no"),
    )


class StateStore:
    """Table-backed state for a streaming query. A replayed batch overwrites only its own partitions."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.stored = warehouse.partitioned(table)

    def read(self, days: Days | None = None, before: int | None = None) -> DataFrame:
        """Read the stored rows, optionally limited to the given days and to batches earlier than ``before``."""
        rows = self.stored.read() if days is None else self.stored.read_days(days)
        return (rows if before is None else rows.filter(col("batch_no") < before)).drop(
            "batch_no"
        )

    def read_batch(self, days: Days, batch_no: int) -> DataFrame:
        """Read the rows that one batch wrote to the given day partitions."""
        return (
            self.stored.read_days(days)
            .filter(col("batch_no") == batch_no)
            .drop("batch_no")
        )

    def write(self, rows: DataFrame, batch_no: int) -> None:
        self.stored.replace_partitions(rows.withColumn("batch_no", lit(batch_no)))

    def admit(self, rows: DataFrame, day_counts: Counter, batch_no: int) -> DataFrame:
        """Store and return the distinct rows not seen in earlier batches.

        ``day_counts`` is an upper bound on the row count per day. Stored rows are prefiltered by the batch's hashes
        during the scan, so only likely duplicates reach the single aggregation that deduplicates both within the
        batch and across batches.
        """
        existing = prefilter_stored_rows(
            self.read(day_counts, before=batch_no), rows, at_most=day_counts.total()
        )
        combined = rows.withColumn("is_new", lit(True)).unionByName(
            existing.withColumn("is_new", lit(False))
        )
        self.write(
            combined.groupBy(rows.columns)
            .agg(every("is_new").alias("is_new"))
            .filter("is_new"),
            batch_no,
        )
        return self.read_batch(day_counts, batch_no)
