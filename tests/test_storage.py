from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.schema import Table, fields, text
from playmart.storage import filesystem
from playmart.storage.filesystem import FileSystem
from playmart.storage.scratch import iterate, materialize
from playmart.storage.tables import TableConflict
from playmart.storage.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_tables_equal,
    executed_plan,
    make_df,
    rows,
    settings,
    crash_before_commit,
)

NOTES = Table(
    "notes",
    fields(id="bigint", key="bigint") + (text("note", 5),),
    "key",
    layout_key="key",
    identity="id",
)
VALUES = Table("plain_values", fields(value="bigint"))
DAYS = Table("days", fields(day="date", value="bigint"), partition_by=("day",))


def make_notes_df(spark, count):
    return spark.range(count).selectExpr("(id * 7) % 50 AS key", "'note' AS note")


def values(spark, *numbers):
    return make_df(spark, "value", zip(numbers))


def parquet_file_mtimes(table) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(table.path.removeprefix("file:")).rglob("*.parquet")
    }


def test_append_is_idempotent_per_load_id(spark, warehouse):
    table = warehouse.table(VALUES)
    for load_id, value in [("a", 1), ("b", 2), ("a", 3)]:
        table.append(values(spark, value), load_id)
    assert sorted(rows(table.read())) == [(1,), (2,)]


def test_uncommitted_load_is_invisible_and_cleaned_up(spark, warehouse):
    table = warehouse.table(VALUES)
    table.append(values(spark, 1))
    table.write(values(spark, 2))
    assert rows(table.read()) == rows(table.read_loads()) == [(1,)]
    assert spark.table(table.sql_name).toArrow().to_pylist() == [
        {"value": 1, "load_no": 1, "part_no": 1}
    ]
    table.append(values(spark, 3))
    assert sorted(
        row
        for file in parquet_file_mtimes(table)
        for row in rows(pq.ParquetFile(file).read(["value"]))
    ) == [(1,), (3,)]


def test_readers_have_snapshot_isolation(spark, warehouse):
    table = warehouse.table(VALUES)
    table.append(values(spark, 1))
    snapshot_df = table.read()
    table.append(values(spark, 2))
    assert rows(snapshot_df) == [(1,)]


def test_load_number_cannot_be_committed_twice(spark, warehouse):
    table = warehouse.table(VALUES)
    load_no = table.write(values(spark, 1))
    table.commit(load_no)
    with pytest.raises(FileExistsError):
        table.commit(load_no)


def test_ids_are_unique_and_increase_across_loads_including_empty_load(
    spark, warehouse
):
    table = warehouse.table(NOTES)
    first_ids, _, third_ids = (
        {row[0] for row in rows(table.append(make_notes_df(spark, count)))}
        for count in (300, 0, 200)
    )
    assert (len(first_ids), len(third_ids)) == (300, 200)
    assert 0 <= min(first_ids) and max(first_ids) < min(third_ids)


def test_bucketing_and_keys_are_preserved_across_catalogs(spark, tmp_path):
    location = str(tmp_path / "it's a [warehouse]")
    Warehouse(spark, location, buckets=3).table(NOTES).append(make_notes_df(spark, 300))
    table = Warehouse(spark, location, database="another_catalog", buckets=5).table(
        NOTES
    )
    table.append(make_notes_df(spark, 300))
    assert table.read().filter("key = 7").count() == 12
    metadata = {
        name: value
        for name, value, _ in rows(spark.sql(f"DESCRIBE EXTENDED {table.sql_name}"))
    }
    assert (metadata["Num Buckets"], metadata["Sort Columns"]) == ("3", "[`key`]")
    assert (
        "primary_key=key" in metadata["Table Properties"]
        and "width.note=5" in metadata["Table Properties"]
    )
    for file in parquet_file_mtimes(table):
        keys = pq.ParquetFile(file).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_append_recreates_externally_dropped_table(spark, warehouse):
    table = warehouse.table(VALUES)
    table.append(values(spark, 1), "a")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        Warehouse(spark, warehouse.location).table(VALUES).drop()
    assert not table.exists() and not parquet_file_mtimes(table)
    table.append(values(spark, 2), "a")
    assert rows(table.read()) == [(2,)]


def test_non_table_directory_is_not_overwritten_or_dropped(spark, warehouse, tmp_path):
    unrelated_file = tmp_path / "warehouse" / VALUES.name / "keep.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    warehouse.table(VALUES).drop()
    with pytest.raises(TableConflict):
        warehouse.table(VALUES).append(values(spark, 1))
    assert unrelated_file.read_text() == "not ours"


def test_drop_rejects_catalog_table_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.table(VALUES).append(values(spark, 1))
    with pytest.raises(TableConflict):
        Warehouse(
            spark, str(tmp_path / "elsewhere"), database=warehouse.database
        ).table(VALUES).drop()
    assert rows(warehouse.table(VALUES).read()) == [(1,)]


def test_snapshot_replace_supports_self_reference_and_is_atomic(spark, warehouse):
    table = warehouse.snapshot(VALUES)
    table.replace(values(spark, 1))
    for _ in range(2):
        table.replace(table.read().selectExpr("value + 1 AS value"))
    with pytest.raises(SimulatedCrash):
        Warehouse(
            spark, warehouse.location, audit=crash_before_commit(VALUES)
        ).snapshot(VALUES).replace(values(spark, 9))
    assert rows(table.read()) == rows(spark.table(table.sql_name)) == [(3,)]


def test_replace_partitions_overwrites_only_affected_partitions(spark, warehouse):
    first_day = date(2019, 1, 1)
    second_day = date(1, 1, 2)
    table = warehouse.partitioned(DAYS)
    table.replace(
        make_df(spark, "day value", [(first_day, 1), (second_day, 2), (None, 3)])
    )
    original_mtimes = parquet_file_mtimes(table)
    table.replace_partitions(make_df(spark, "day value", [(second_day, 4)]))
    assert set(rows(table.read())) == {(first_day, 1), (second_day, 4), (None, 3)}
    assert len(original_mtimes.items() & parquet_file_mtimes(table).items()) == 2
    pruned_df = table.read_days([second_day, None, date(2020, 1, 1)])
    assert (
        set(rows(pruned_df)) == {(second_day, 4), (None, 3)}
        and len(pruned_df.inputFiles()) == 2
    )


def test_failed_partitioned_table_replace_preserves_existing_rows(spark, warehouse):
    table = warehouse.partitioned(DAYS)
    original_df = make_df(spark, "day value", [(date(2019, 1, 1), 1)])
    table.replace(original_df)
    failing_df = spark.range(9).selectExpr(
        "current_date AS day", "assert_true(id < 8, 'stands for a crash') AS value"
    )
    with pytest.raises(Exception, match="stands for a crash"):
        table.replace(failing_df)
    assert rows(table.read()) == rows(original_df)


def test_conflicting_commit_fails_and_writer_can_retry(spark, warehouse):
    writer_a = warehouse.table(VALUES)
    writer_b = Warehouse(spark, warehouse.location).table(VALUES)
    load_a = writer_a.write(values(spark, 1))
    load_b = writer_b.write(values(spark, 2))
    writer_a.commit(load_a)
    with pytest.raises(FileExistsError):
        writer_b.commit(load_b)
    assert rows(writer_a.read()) == [(1,)]
    writer_b.append(values(spark, 2))
    assert (
        sorted(rows(writer_a.read())) == [(1,), (2,)]
        and len(parquet_file_mtimes(writer_a)) == 2
    )


def test_concurrent_snapshot_writers_are_isolated(spark, warehouse):
    writer_a = warehouse.snapshot(VALUES)
    writer_b = Warehouse(spark, warehouse.location).snapshot(VALUES)
    version_a = writer_a.write(values(spark, 1))
    _ = writer_b.write(values(spark, 2))
    writer_a.commit(version_a)
    assert rows(writer_b.read()) == [(1,)]


def test_compaction_is_atomic_and_preserves_rows_ids_buckets_and_loads(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    table = Warehouse(spark, location, buckets=3).table(NOTES)
    rows_by_load = [
        sorted(rows(table.append(make_notes_df(spark, 60), f"load {index}")))
        for index in range(5)
    ]
    expected = table.read_numbered().toArrow()
    snapshot_df = table.read_numbered()
    with pytest.raises(SimulatedCrash):
        Warehouse(spark, location, audit=crash_before_commit(NOTES)).table(
            NOTES
        ).compact()
    assert_tables_equal(table.read_numbered(), expected)
    for _ in range(2):
        table.compact()
        assert_tables_equal(table.read_numbered(), expected)
    assert_tables_equal(snapshot_df, expected)
    assert len(parquet_file_mtimes(table)) == 3 and "Exchange" not in executed_plan(
        table.read().groupBy("key").count()
    )
    assert (
        sorted(rows(table.append(make_notes_df(spark, 1), "load 2"))) == rows_by_load[2]
    )
    assert rows(table.append(make_notes_df(spark, 1)))[0][0] > max(
        expected["id"].to_pylist()
    )


def test_opening_compacted_table_reads_single_journal_entry(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(VALUES)
    for _ in range(12):
        table.append(values(spark, 7))
    table.compact()
    opened_paths, read_text = [], FileSystem.read_text
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda fs, path: opened_paths.append(path) or read_text(fs, path),
    )
    assert (
        rows(Warehouse(spark, warehouse.location).table(VALUES).read_loads())
        == [(7,)] * 12
    )
    assert len(opened_paths) == len(parquet_file_mtimes(table)) == 1


def test_orphan_files_from_another_process_are_listed_but_not_deleted(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(VALUES)
    for value in (1, 2):
        table.append(values(spark, value))
    monkeypatch.setattr(filesystem, "_own_folders", set())
    table.compact()
    table.write(values(spark, 3))
    assert len(parquet_file_mtimes(table)) == 4 and sorted(rows(table.read())) == [
        (1,),
        (2,),
    ]
    assert [folder.rpartition("/")[2][:2] for folder in warehouse.leftovers()] == [
        "1-",
        "2-",
    ]


def test_bucket_count_is_required_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("playmart.storage.warehouse.is_local", lambda _: False)
    with pytest.raises(ValueError, match="buckets"):
        Warehouse(spark, str(tmp_path)).table(NOTES).create()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir").removeprefix("file:") in file


def test_iterate_retains_only_latest_checkpoint(spark):
    checkpoint_files = []
    final_df = iterate(
        spark.range(1),
        lambda df: df.selectExpr("id + 1 AS id"),
        lambda df: checkpoint_files.extend(df.inputFiles()) or df.first().id == 3,
    )
    assert {
        file for file in checkpoint_files if Path(file.removeprefix("file://")).exists()
    } == set(final_df.inputFiles())
