"""Test data builders and result comparison helpers. All rows built here are synthetic."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart import crosscheck
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, Table

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page registration "
    "sessionId song status ts userAgent userId"
).split()
PATH_LIST = [f"$['{key}']" for key in LOG_KEYS]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def arrow_schema(table: Table) -> pa.Schema:
    return pa.schema([(field.name, _ARROW_TYPES[field.type]) for field in table.fields])


DATASET_SCHEMAS = {
    "log_events": arrow_schema(STAGING_EVENTS).append(
        pa.field("log_date", pa.date32())
    ),
    "song_records": arrow_schema(STAGING_SONGS),
    "log_lines": pa.schema(
        {"file_path": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "song_files": pa.schema(
        {
            "file_path": pa.string(),
            "modified_at": pa.timestamp("us"),
            "file_text": pa.string(),
        }
    ),
    "log_json_paths": pa.schema({"column_no": pa.int64(), "json_path": pa.string()}),
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def crash_before_commit(table: Table):
    """Return an audit hook that fails the job after ``table`` is written but before it is committed."""

    def audit(written_table: Table, _df: DataFrame) -> None:
        if written_table == table:
            raise SimulatedCrash(table.name)

    return audit


def millis(timestamp: str) -> int:
    """Convert an ISO timestamp, interpreted as UTC, to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


def make_event(**overrides) -> dict:
    return {
        "artist": "Band A",
        "auth": "Logged In",
        "firstname": "Ann",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Lee",
        "length": 200.5,
        "level": "free",
        "location": "Town, ST",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1540919166796.0,
        "sessionid": 1,
        "song": "Alpha",
        "status": 200,
        "ts": 1541106106796,
        "useragent": "Browser/1.0 (System; phone)",
        "userid": 10,
        "log_date": date(2018, 11, 1),
        **overrides,
    }


def make_song(**overrides) -> dict:
    return {
        "num_songs": 1,
        "artist_id": "AR1",
        "artist_latitude": None,
        "artist_longitude": None,
        "artist_location": "Town",
        "artist_name": "Band A",
        "song_id": "SA1",
        "title": "Alpha",
        "duration": 200.5,
        "year": 2001,
        **overrides,
    }


def make_log_line(**overrides) -> str:
    """Build an event and serialize it as a JSON log line."""
    fields = make_event(**overrides)
    return json.dumps({key: fields[key.lower()] for key in LOG_KEYS})


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(events), DATASET_SCHEMAS["log_events"])
    )


def make_songs_df(spark: SparkSession, songs: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(songs), DATASET_SCHEMAS["song_records"])
    )


def make_df(spark: SparkSession, columns: str, values: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from space-separated column names, inferring types from the values."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*values))), names=columns.split())
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are empty, except JSON paths default to ``PATH_LIST``."""
    json_paths = [
        {"column_no": column_no, "json_path": path}
        for column_no, path in enumerate(PATH_LIST, 1)
    ]
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        records = {"log_json_paths": json_paths, **tables}.get(name, [])
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def delivered_files(data_dir: str) -> dict[str, str | list[str]]:
    """Return the contents of the raw log and song files stored in a dataset, keyed by file path."""
    logs = query(
        data_dir,
        "SELECT file_path, list(line_text ORDER BY line_no) FROM log_lines GROUP BY 1 ORDER BY 1",
    )
    return dict(
        rows(logs)
        + rows(
            query(data_dir, "SELECT file_path, file_text FROM song_files ORDER BY 1")
        )
    )


def query(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def query_expected(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL that may also reference the CTEs defined in the library's SQL files."""
    return query(data_dir, crosscheck.build_query_with_ctes(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance as summation order can vary."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    extra, missing = (
        sorted(diff.elements(), key=_without_doubles)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_close, extra, missing)
    ), f"extra {extra[:3]}, missing {missing[:3]}"


def _count_rows(table: pa.Table) -> Counter:
    """Count occurrences of each row. NaN is replaced with a string because it doesn't equal itself."""
    return Counter(
        tuple("NaN" if value != value else value for value in row)
        for row in rows(table)
    )


def _without_doubles(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _close(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other)
    )


def check_and_drop_ids(fact_df: DataFrame) -> pa.Table:
    """Assert that ``songplay_id`` is unique and non-negative, then return the fact rows without it."""
    table = fact_df.toArrow()
    ids = table["songplay_id"].to_pylist()
    assert len(set(ids)) == len(ids) and all(songplay_id >= 0 for songplay_id in ids)
    return table.drop_columns("songplay_id")


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
