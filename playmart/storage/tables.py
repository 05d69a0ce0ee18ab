"""Table storage classes, one per write mode.

* ``AppendTable`` appends one part per load, and supports rewriting and compacting parts.
* ``SnapshotTable`` is fully overwritten on each load.
* ``PartitionedTable`` is a plain Parquet directory whose partitions are overwritten individually.

Each write attempt is staged in its own directory under ``_parts``, hidden from readers of the table path, and then
committed to a journal under a load id. Load ids that are already committed are skipped, so jobs are idempotent and
safe to rerun after a failure. If two writers run concurrently, the second commit fails and has no effect.

A process deletes only the obsolete directories that it wrote. Those written by other processes are never deleted,
only listed by ``leftovers``.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, regexp_extract

from playmart.operators.days import month_key
from playmart.schema import Field, Table, fields
from playmart.storage.filesystem import FileSystem, escape_glob
from playmart.storage.journal import Entry, Journal

# Metadata columns exposed in SQL after an ``AppendTable``'s data columns: the load that added the row, the commit
# that wrote its file, and its month partition.
LOAD_NO = "load_no"
PART_NO = "part_no"
MONTH = "month_key"

# Maximum number of tasks that write one bucket's month partitions, before skewed ones are split further.
_TASKS_PER_BUCKET = 4

# Pre-commit hook called with a table and its staged rows. Raising an exception aborts the load.
Audit = Callable[[Table, DataFrame], None]


class TableConflict(RuntimeError):
    """A table's directory or catalog name is already in use. The existing object is left unchanged."""


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _bucket_of_file(path_col: str) -> Column:
    return regexp_extract(path_col, r"_(\d+)\.[^/]*$", 1).cast("int")


class PendingLoad(NamedTuple):
    """A staged, uncommitted load. ``folder`` is relative to the table path."""

    number: int
    folder: str


@dataclass(frozen=True)
class WarehouseContext:
    """The Spark session, file system and settings shared by all tables in a warehouse."""

    spark: SparkSession
    files: FileSystem
    location: str
    database: str
    buckets: int | None
    audit: Audit | None = None

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.location)}"
        )


class StoredTable:
    """A directory that stores a table's definition and journal alongside its data, so any session can open it."""

    def __init__(self, context: WarehouseContext, table: Table):
        self.site = context
        self.spark = context.spark
        self.table = table
        self.path = f"{context.location}/{table.name}"
        self.journal = Journal(context.files, f"{self.path}/_commits")
        self._definition_file = f"{self.path}/_table.json"
        self._parts_folder = f"{self.path}/_parts"

    def exists(self) -> bool:
        return self.site.files.exists(self._definition_file)

    def definition(self) -> dict[str, Any]:
        """Return the fields, widths, keys and bucket count recorded when the table was created."""
        return json.loads(self.site.files.read_text(self._definition_file))

    def create(self) -> None:
        """Create the table if it does not exist. Fails if the directory contains unrelated files."""
        if self.exists():
            return
        names = self.site.files.children(self.path)
        if any(name != "_SUCCESS" and not name.startswith(".") for name in names):
            raise TableConflict(
                f"{self.path} holds files that are not a warehouse table"
            )
        if self.table.layout_key and not self.site.buckets:
            raise ValueError(
                f"Set 'buckets' to create {self.table.name} on a cluster; the table keeps that number"
            )
        definition = {
            **asdict(self.table),
            "buckets": self.site.buckets if self.table.layout_key else None,
        }
        self.site.files.write_new(
            self._definition_file, json.dumps(definition, indent=2)
        )

    def parts(self) -> list[Entry]:
        """Return the journal entries of the table's active parts, oldest first."""
        entries = self.journal.entries()
        replaced = {number for entry in entries for number in entry.get("replaces", ())}
        return [entry for entry in entries if entry["number"] not in replaced]

    def size(self) -> int:
        """Return the total size of the active parts in bytes."""
        return sum(self.site.files.size(self._folder_of(part)) for part in self.parts())

    def leftovers(self) -> list[str]:
        """List directories that are safe to delete: replaced parts and writes that can no longer be committed."""
        names = self.site.files.children(self._parts_folder)
        return self._spent(
            [f"{self._parts_folder}/{name}" for name in names],
            self.journal.next_number(),
        )

    def sweep(self, before: int | None = None) -> None:
        """Delete obsolete directories written by this process, optionally only for commits earlier than ``before``."""
        owned_folders = self.site.files.own_folders(self._parts_folder)
        for folder in self._spent(owned_folders, before or self.journal.next_number()):
            self.site.files.remove_own(folder)

    def _spent(self, folders: list[str], before: int) -> list[str]:
        active = {part["folder"].split("/")[1] for part in self.parts()}
        candidates = ((folder, folder.rpartition("/")[2]) for folder in folders)
        return sorted(
            path
            for path, name in candidates
            if name not in active and int(name.partition("-")[0]) < before
        )

    def _next_draft(self) -> PendingLoad:
        self.create()
        commit_no = self.journal.next_number()
        folder = self.site.files.new_folder(self._parts_folder, str(commit_no))
        return PendingLoad(commit_no, folder.removeprefix(f"{self.path}/"))

    def _folder_of(self, part: Entry) -> str:
        return f"{self.path}/{part['folder']}"

    def _read_folders(
        self, *folders: str, extra: tuple[Field, ...] = (), **options: str
    ) -> DataFrame:
        table = replace(self.table, fields=self.table.fields + extra)
        if not folders:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.ddl).options(
            recursiveFileLookup=not table.partition_by, **options
        )
        rows = reader.parquet(*map(escape_glob, folders))
        # Restore the schema's column order, since Spark puts partition columns last.
        return rows.select(*table.columns) if table.partition_by else rows


class JournaledTable(StoredTable, ABC):
    """A table that is modified only through commits and is registered in the Spark catalog for SQL access."""

    def __init__(self, context: WarehouseContext, table: Table):
        super().__init__(context, table)
        self.sql_name = f"`{context.database}`.`{table.name}`"
        self._published: list[Entry] | None = None

    def commit_of(self, load_id: str) -> Entry | None:
        """Return a load's journal entry, even if it was later compacted or replaced, or None if it is not committed."""
        entries = self.journal.entries()
        found = next((entry for entry in entries if entry["load_id"] == load_id), None)
        if (
            found is None
            and entries
            and entries[0]["number"] > 1
            and self.site.files.exists(self._receipt(load_id))
        ):
            return json.loads(self.site.files.read_text(self._receipt(load_id)))
        return found

    def write(self, rows: DataFrame) -> PendingLoad:
        """Stage the next load without making it visible to readers."""
        return self._write(rows, self._next_draft())

    def discard(self, pending: PendingLoad) -> None:
        """Delete a pending load that will not be committed."""
        self.site.files.remove_own(
            f"{self._parts_folder}/{pending.folder.split('/')[1]}"
        )

    def commit(
        self, pending: PendingLoad, load_id: str | None = None, **metadata: Any
    ) -> None:
        """Commit a pending load, storing ``metadata`` in its journal entry.

        Raises ``FileExistsError`` if another writer has committed since the load was started.
        """
        if self.site.audit:
            self.site.audit(
                self.table, self._read_folders(f"{self.path}/{pending.folder}")
            )
        for entry in self.journal.entries() if metadata.get("base") else ():
            if not self.site.files.exists(
                archive_path := self._receipt(entry["load_id"])
            ):
                self.site.files.write_new(archive_path, json.dumps(entry))
        self.journal.record(
            pending.number,
            folder=pending.folder,
            load_id=load_id or uuid.uuid4().hex,
            **metadata,
        )
        self.publish()

    def publish(self) -> None:
        """Sync the catalog with the journal. Without a metastore, the catalog starts empty."""
        parts, published = self.parts(), self._published
        if published is None or published != parts[: len(published)]:
            if not self._register():
                self._withdraw_other_than(parts)
            published = []
        if parts != published:
            self._publish(parts[len(published) :])
        self._published = parts

    def _receipt(self, load_id: str) -> str:
        """Return the archive path for a superseded load's entry, which lets retries avoid a full journal scan."""
        return f"{self.path}/_receipts/{_digest(load_id)}.json"

    def _load(self, rows: DataFrame, load_id: str | None, **metadata: Any) -> int:
        if load_id and (existing_commit := self.commit_of(load_id)):
            return existing_commit["number"]
        pending = self.write(rows)
        self.commit(pending, load_id, **metadata)
        return pending.number

    def _register(self) -> bool:
        """Register the table in the catalog. Return True if it was not already registered."""
        if self.spark.catalog.tableExists(self.sql_name):
            digest_rows = self.spark.sql(
                f"SHOW TBLPROPERTIES {self.sql_name} ('folder_digest')"
            ).collect()
            if digest_rows[0]["value"] != _digest(self.path):
                raise TableConflict(
                    f"The catalog's {self.sql_name} is not the table at {self.path}"
                )
            return False
        properties = {
            # Store a hash because Spark would redact a path containing a word such as "url".
            "folder_digest": _digest(self.path),
            "primary_key": self.table.primary_key,
            "layout_key": self.table.layout_key,
            **{f"width.{name}": width for name, width in self.table.widths.items()},
        }
        properties_sql = ", ".join(
            f"{_quote_literal(k)} = {_quote_literal(v)}"
            for k, v in properties.items()
            if v
        )
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} {self._sql_definition(self.path)} TBLPROPERTIES ({properties_sql})"
        )
        return True

    def _withdraw_other_than(self, parts: list[Entry]) -> None:
        """Remove stale catalog entries that ``_publish`` would not overwrite."""

    @abstractmethod
    def _write(self, rows: DataFrame, pending: PendingLoad) -> PendingLoad:
        """Write the rows to the staging directory and return a pending load that points to the data subdirectory."""

    @abstractmethod
    def _sql_definition(self, location: str) -> str:
        """Return the DDL that follows the table name in the CREATE TABLE statement."""

    @abstractmethod
    def _publish(self, parts: list[Entry]) -> None:
        """Register these additional parts in the catalog."""


class AppendTable(JournaledTable):
    """A table bucketed and sorted by its layout key. Rows always retain their ``load_no`` and lineage columns."""

    def append(
        self, rows: DataFrame, load_id: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Append the rows atomically unless this load id is already committed, and return the load's stored rows."""
        return self.read_loads([self._load(rows, load_id, **metadata)])

    def commit(
        self, pending: PendingLoad, load_id: str | None = None, **metadata: Any
    ) -> None:
        """Commit the load and record the next identity value, so the next load does not need to scan this one."""
        if self.table.identity and "next_id" not in metadata:
            [max_id] = (
                self._read_folders(f"{self.path}/{pending.folder}")
                .agg(F.max(self.table.identity))
                .first()
            )
            metadata["next_id"] = self._next_id() if max_id is None else max_id + 1
        super().commit(pending, load_id, **{"progress": self.progress(), **metadata})
        self.sweep()

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        load_numbers: Collection[int] | None = None,
    ) -> None:
        """Apply ``transform`` to the parts containing the given loads (default: all) and rewrite them as one part.

        ``transform`` receives the rows with their ids, lineage columns and ``load_no``, and must return those columns.
        The parts are swapped in one atomic commit, so a failure cannot lose or duplicate rows.
        """
        if not self._parts_holding(load_numbers):
            return
        pending = self._next_draft()
        old_parts = self._parts_holding(load_numbers)
        rows = self._read_folders(
            *map(self._folder_of, old_parts), extra=self._bookkeeping
        )
        pending = self._store(
            self._distributed(transform(rows).select(rows.columns)), pending
        )
        load_ranges = [self._span(part) for part in old_parts]
        metadata = {
            "loads": [
                min(span[0] for span in load_ranges),
                max(span[-1] for span in load_ranges),
            ]
        }
        metadata |= (
            {"base": True}
            if old_parts == self.parts()
            else {"replaces": [part["number"] for part in old_parts]}
        )
        self.commit(pending, next_id=self._next_id(), **metadata)

    def compact(self) -> None:
        """Compact all parts into one with a few large files. Opening the table then reads a single journal entry."""
        if len(self.journal.entries()) > 1:
            self.rewrite(
                lambda rows: rows if self.table.layout_key else rows.hint("rebalance")
            )

    def write_screened(
        self, records: DataFrame, status_col: str, accepted_value: str
    ) -> PendingLoad:
        """Like ``write``, but only records whose ``status_col`` equals ``accepted_value`` belong to the load.

        All records are written in one pass, partitioned by ``status_col``, including columns not in the table schema.
        """
        load_no, folder = self._next_draft()
        records.withColumn(LOAD_NO, lit(load_no)).write.partitionBy(status_col).parquet(
            f"{self.path}/{folder}/rows"
        )
        pending = PendingLoad(load_no, f"{folder}/rows/{status_col}={accepted_value}")
        self.site.files.make_folder(f"{self.path}/{pending.folder}")
        return pending

    def read_screened(self, folder: str, schema: str) -> DataFrame:
        """Read the accepted and rejected records from ``write_screened``, given a pending or committed load's folder."""
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.path}/{folder.rpartition('/')[0]}")
        )

    def read(self, without_buckets: Collection[int] = ()) -> DataFrame:
        """Read the rows committed so far. Joins and aggregations on the layout key need no shuffle."""
        return self.read_numbered(without_buckets).drop(LOAD_NO)

    def read_numbered(self, without_buckets: Collection[int] = ()) -> DataFrame:
        """Like ``read``, but include each row's ``load_no``."""
        if not self.exists():
            return self.table.empty(self.spark).withColumn(LOAD_NO, lit(0))
        self.publish()
        latest_commit_no = max((part["number"] for part in self._published), default=0)
        rows = self.spark.table(self.sql_name).filter(
            f"{LOAD_NO} <= {latest_commit_no}"
        )
        if without_buckets:
            rows = rows.filter(
                ~_bucket_of_file("_metadata.file_name").isin(*without_buckets)
            )
        return rows.drop(PART_NO, MONTH)

    def read_loads(
        self,
        load_numbers: Collection[int] | None = None,
        extra: tuple[Field, ...] = (),
        buckets: Collection[int] = (),
    ) -> DataFrame:
        """Read the given committed loads (default: all), splitting tasks by size rather than by bucket.

        ``extra`` adds lineage columns. If ``buckets`` is given, the files of all other buckets are pruned.
        """
        parts = self._parts_holding(load_numbers)
        options = (
            {
                "pathGlobFilter": f"*_{{{','.join(f'{bucket:05d}' for bucket in buckets)}}}.*"
            }
            if buckets
            else {}
        )
        if load_numbers is None or all(len(self._span(part)) == 1 for part in parts):
            return self._read_folders(
                *map(self._folder_of, parts), extra=extra, **options
            )
        rows = self._read_folders(
            *map(self._folder_of, parts), extra=self._bookkeeping, **options
        )
        filtered_rows = rows.filter(
            f"{LOAD_NO} IN ({', '.join(map(str, load_numbers))})"
        )
        return filtered_rows.select(
            *self.table.columns, *(field.name for field in extra)
        )

    def read_load(self, load_id: str, extra: tuple[Field, ...] = ()) -> DataFrame:
        """Read the rows added by one load. The result is empty if the load is not committed."""
        entry = self.commit_of(load_id)
        return self.read_loads([entry["number"]] if entry else [], extra)

    def read_traced(self, load_numbers: Collection[int] | None = None) -> DataFrame:
        """Like ``read_loads``, but include the lineage columns and ``load_no``."""
        return self.read_loads(load_numbers, self._bookkeeping)

    def progress(self) -> Any:
        """Return a derived table's high-water mark: the latest committed ``progress`` value, or 0."""
        return (self.journal.latest() or {}).get("progress", 0)

    def read_months(self, months_by_part: Mapping[int, set[int]]) -> DataFrame:
        """Read the given months for each part number. Parts not partitioned by month are read in full."""
        folders = [
            folder
            for part in self.parts()
            if months_by_part.get(part["number"])
            for month, folder in self._month_folders(part).items()
            if month is None or month in months_by_part[part["number"]]
        ]
        return self._read_folders(*folders)

    def bucket(self) -> Column:
        """Return an expression that computes a row's bucket id from its layout key."""
        return pmod(F.hash(self.table.layout_key), lit(self.definition()["buckets"]))

    def buckets_over(self, limit_bytes: int) -> set[int]:
        """Return the ids of buckets larger than ``limit_bytes``. A bucketed scan reads each bucket in a single task."""
        if self.size() <= limit_bytes:
            return set()
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(
            [escape_glob(self._folder_of(part)) for part in self.parts()]
        )
        bucket_sizes = files.groupBy(_bucket_of_file("path")).agg(F.sum("length"))
        return {bucket for bucket, size in bucket_sizes.collect() if size > limit_bytes}

    def drop(self) -> None:
        """Drop the table, including its data, its journal and the checkpoints of streams that write to it."""
        if not self.exists() and not self.spark.catalog.tableExists(self.sql_name):
            return
        self.create()
        self._register()
        # Dropping an external table leaves its files in place, so truncate it first.
        nulls = ", ".join("NULL" for _ in self.spark.table(self.sql_name).columns)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.sql_name} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"DROP TABLE {self.sql_name}")
        self._published = None

    @property
    def _bookkeeping(self) -> tuple[Field, ...]:
        return self.table.origin + fields(**{LOAD_NO: "int"})

    @staticmethod
    def _span(part: Entry) -> range:
        """Return the range of load numbers that a part may contain."""
        first, last = part.get("loads", [part["number"]] * 2)
        return range(first, last + 1)

    def _parts_holding(self, load_numbers: Collection[int] | None) -> list[Entry]:
        requested = None if load_numbers is None else set(load_numbers)
        return [
            part
            for part in self.parts()
            if requested is None or not requested.isdisjoint(self._span(part))
        ]

    def _write(self, rows: DataFrame, pending: PendingLoad) -> PendingLoad:
        missing_lineage = {
            field.name: lit(None)
            for field in self.table.origin
            if field.name not in rows.columns
        }
        storage_schema = replace(
            self.table, fields=self.table.fields + self._bookkeeping
        )
        conformed_rows = storage_schema.conform(
            rows.withColumns({**missing_lineage, LOAD_NO: lit(pending.number)})
        )
        return self._store(self._with_ids(self._distributed(conformed_rows)), pending)

    def _store(self, rows: DataFrame, pending: PendingLoad) -> PendingLoad:
        staged = PendingLoad(
            pending.number, f"{pending.folder}/{PART_NO}={pending.number}"
        )
        if self.table.layout_key is None:
            rows.write.parquet(f"{self.path}/{staged.folder}")
            return staged
        # Bucketed writes require a catalog table, so temporarily register the staging directory as one.
        staging_table = (
            f"`{self.site.database}`.`{self.table.name}_draft_{uuid.uuid4().hex}`"
        )
        self.spark.sql(
            f"CREATE TABLE {staging_table} {self._sql_definition(f'{self.path}/{pending.folder}', self.table.origin)}"
        )
        try:
            partition_spec = f"{PART_NO} = {pending.number}" + (
                f", {MONTH}" if self.table.month_of else ""
            )
            insert_sql = f"INSERT INTO {staging_table} PARTITION ({partition_spec}) BY NAME SELECT * FROM {{rows}}"
            rows.sparkSession.sql(insert_sql, rows=rows)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        self.site.files.make_folder(f"{self.path}/{staged.folder}")
        return staged

    def _distributed(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by target bucket file. The "rebalance" hint lets Spark split skewed buckets."""
        if self.table.layout_key is None:
            return rows
        num_buckets = self.definition()["buckets"]
        if not self.table.month_of:
            return rows.hint("rebalance", num_buckets, self.table.layout_key)
        keyed_rows = rows.withColumns(
            {MONTH: month_key(self.table.month_of), "_bucket": self.bucket()}
        )
        return keyed_rows.hint(
            "rebalance", num_buckets * _TASKS_PER_BUCKET, MONTH, "_bucket"
        ).drop("_bucket")

    def _with_ids(self, rows: DataFrame) -> DataFrame:
        """Populate the identity column with unique, non-consecutive values greater than all existing ids.

        This must run after the last shuffle, so that each id is generated and written by the same task and a
        retried task replaces only its own ids.
        """
        if self.table.identity is None:
            return rows
        ids = monotonically_increasing_id() + self._next_id()
        return rows.withColumn(self.table.identity, ids)

    def _next_id(self) -> int:
        return (self.journal.latest() or {}).get("next_id", 0)

    def _sql_definition(self, location: str, extra: tuple[Field, ...] = ()) -> str:
        definition = self.definition()
        key = definition["layout_key"]
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {definition['buckets']} BUCKETS"
            if key
            else ""
        )
        partitions_ddl = (
            f"{PART_NO} int, {MONTH} int" if self.table.month_of else f"{PART_NO} int"
        )
        columns_ddl = replace(self.table, fields=self.table.fields + extra).ddl
        return (
            f"({columns_ddl}, {LOAD_NO} int) USING parquet OPTIONS (partitionOverwriteMode 'static') "
            f"PARTITIONED BY ({partitions_ddl}) {bucket_clause} LOCATION {_quote_literal(location)}"
        )

    def _publish(self, parts: list[Entry]) -> None:
        partition_clauses = []
        for part in parts:
            for month, folder in self._month_folders(part).items():
                partition_spec = f"{PART_NO} = {part['number']}" + (
                    "" if month is None else f", {MONTH} = {month}"
                )
                partition_clauses.append(
                    f"PARTITION ({partition_spec}) LOCATION {_quote_literal(folder)}"
                )
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )

    def _withdraw_other_than(self, parts: list[Entry]) -> None:
        active = {f"{PART_NO}={part['number']}" for part in parts}
        partition_specs = (
            row[0].split("/")
            for row in self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        )
        if stale := [
            f"PARTITION ({', '.join(spec)})"
            for spec in partition_specs
            if spec[0] not in active
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} DROP IF EXISTS {', '.join(stale)}"
            )

    def _month_folders(self, part: Entry) -> dict[int | None, str]:
        """Map each month in a part to its directory. If the table is not partitioned by month, the only key is None."""
        folder = self._folder_of(part)
        if not self.table.month_of:
            return {None: folder}
        names = (
            name
            for name in self.site.files.children(folder)
            if name.startswith(f"{MONTH}=")
        )
        return {int(name.partition("=")[2]): f"{folder}/{name}" for name in names}


class SnapshotTable(JournaledTable):
    """A table in which each commit is a full snapshot."""

    def replace(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Overwrite the table unless this load id is already committed, and return the current snapshot.

        The input rows may be derived from the snapshot being replaced.
        """
        self._load(rows, load_id)
        return self.read()

    def commit(
        self, pending: PendingLoad, load_id: str | None = None, **metadata: Any
    ) -> None:
        super().commit(pending, load_id, base=True, **metadata)
        self.sweep(before=max(pending.number - 1, 1))

    def read(self) -> DataFrame:
        """Read the current snapshot. The result stays readable after the next overwrite, but not after a second one."""
        return self._read_folders(*map(self._folder_of, self.parts()))

    def _write(self, rows: DataFrame, pending: PendingLoad) -> PendingLoad:
        staged = PendingLoad(pending.number, f"{pending.folder}/rows")
        self.table.conform(rows).write.parquet(f"{self.path}/{staged.folder}")
        return staged

    def _sql_definition(self, location: str) -> str:
        return f"({self.table.ddl}) USING parquet LOCATION {_quote_literal(location)}"

    def _publish(self, parts: list[Entry]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} SET LOCATION {_quote_literal(self._folder_of(parts[-1]))}"
        )


class PartitionedTable(StoredTable):
    """A table whose ``data_folder`` is partitioned by ``Table.partition_by`` and readable as plain Parquet."""

    # The directory name Spark uses for a null partition value.
    _NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

    @property
    def data_folder(self) -> str:
        return self._folder_of(self.journal.latest() or {"folder": "data"})

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows. A failed write leaves the existing data intact."""
        commit_no, folder = self._next_draft()
        self._write_partitions(rows, f"{self.path}/{folder}/data", "static")
        self.journal.record(commit_no, folder=f"{folder}/data", base=True)
        self.sweep()
        return self.read()

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        A partial write is recovered by rerunning it, so the input must not be derived from those partitions.
        """
        self.create()
        self._write_partitions(rows, self.data_folder, "dynamic")

    def read(self) -> DataFrame:
        folder = self.data_folder
        return (
            self._read_folders(folder)
            if self.site.files.exists(folder)
            else self.table.empty(self.spark)
        )

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the given day partitions without listing files in others. The day must be the first partition column."""
        folder = self.data_folder
        requested = {
            f"{self.table.partition_by[0]}={day or self._NULL_PARTITION}"
            for day in days
        }
        existing = sorted(requested.intersection(self.site.files.children(folder)))
        return self._read_folders(
            *(f"{folder}/{name}" for name in existing), basePath=folder
        )

    def _write_partitions(
        self, rows: DataFrame, folder: str, overwrite_mode: str
    ) -> None:
        partition_cols = self.table.partition_by
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        writer = (
            self.table.conform(rows)
            .hint("rebalance", *partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(folder)
