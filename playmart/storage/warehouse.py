"""A warehouse: a directory of tables and the catalog database in which they are registered."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import Table
from playmart.session import is_local, parallelism, run_concurrently
from playmart.storage.filesystem import FileSystem
from playmart.storage.journal import Journal
from playmart.storage.scratch import scratch_folder
from playmart.storage.tables import (
    AppendTable,
    Audit,
    PartitionedTable,
    WarehouseContext,
    SnapshotTable,
    StoredTable,
)

Kind = TypeVar("Kind", bound=StoredTable)


class Warehouse:
    """Provides access to the tables under ``location``.

    ``database`` is the catalog database name; by default it is derived from the location.
    ``buckets`` is the bucket count for newly created tables. It should scale with data volume, so it defaults to the
    number of cores only in local mode.
    ``audit`` is an optional pre-commit hook that can abort a load by raising an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
        audit: Audit | None = None,
    ):
        fs = FileSystem(spark, location)
        self.spark = spark
        self.location = fs.qualified(location)
        self.database = (
            database
            or f"playmart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.runs = Journal(fs, f"{self.location}/_runs")
        buckets = buckets or (parallelism(spark) if is_local(spark) else None)
        self._site = WarehouseContext(
            spark, fs, self.location, self.database, buckets, audit
        )
        self._site.create_database()
        self._opened: dict[str, StoredTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, for the lifetime of the application."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), buckets=parallelism(spark)
        )

    def table(self, table: Table) -> AppendTable:
        return self._open(AppendTable, table)

    def snapshot(self, table: Table) -> SnapshotTable:
        return self._open(SnapshotTable, table)

    def partitioned(self, table: Table) -> PartitionedTable:
        return self._open(PartitionedTable, table)

    def append_all(
        self, rows_by_table: Mapping[Table, DataFrame], load_id: str, **metadata: Any
    ) -> None:
        """Append to several tables, writing concurrently and then committing sequentially in the given order.

        Tables that have already committed this load id are skipped.
        """
        targets = [(self.table(table), rows) for table, rows in rows_by_table.items()]
        uncommitted = [
            (target, rows) for target, rows in targets if not target.commit_of(load_id)
        ]
        pending_loads = run_concurrently(
            self.spark, [partial(target.write, rows) for target, rows in uncommitted]
        )
        for (target, _), pending in zip(uncommitted, pending_loads):
            target.commit(pending, load_id, **metadata)

    def leftovers(self) -> list[str]:
        """List the obsolete directories left behind by terminated processes, across all tables."""
        tables = (
            StoredTable(self._site, Table(name, ()))
            for name in sorted(self._site.files.children(self.location))
        )
        return [
            folder for table in tables if table.exists() for folder in table.leftovers()
        ]

    def _open(self, table_cls: type[Kind], table: Table) -> Kind:
        if table.name not in self._opened:
            self._opened[table.name] = table_cls(self._site, table)
        return self._opened[table.name]
