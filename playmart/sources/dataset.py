"""Reader for a dataset directory: raw historical data and a newer batch of JSON files, all stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.session import parallelism
from playmart.sources.records import Delivery, decode_log, decode_songs
from playmart.storage.filesystem import FileSystem

LOG_EVENTS_SCHEMA = f"{STAGING_EVENTS.ddl}, log_date date"

# Spark's minimum input split size. One split can hold a hundred thousand packed JSON records.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Dataset:
    """Reads tables from ``<folder>/<table>.parquet`` (a file or a directory) with explicit schemas."""

    spark: SparkSession
    folder: str

    def log_events(self) -> DataFrame:
        """Read historical events with their source file date, decoded but not truncated or cleaned."""
        return self._read("log_events", LOG_EVENTS_SCHEMA)

    def song_records(self) -> DataFrame:
        """Read the existing song catalogue, decoded but not truncated or cleaned."""
        return self._read("song_records", STAGING_SONGS.ddl)

    def log_lines(self) -> DataFrame:
        """Read the incoming log files as ``file_path``, ``line_no`` and ``text``."""
        lines = self._read_packed(
            "log_lines", "file_path string, line_no bigint, line_text string"
        )
        return lines.withColumnRenamed("line_text", "text")

    def song_files(self) -> DataFrame:
        """Read the incoming song files as ``file_path``, ``modified_at`` and ``text``."""
        files = self._read_packed(
            "song_files",
            "file_path string, modified_at timestamp_ntz, file_text string",
        )
        return files.withColumnRenamed("file_text", "text")

    def path_list(self) -> list[str | None]:
        """Return the JSON path for each staging column, or None for columns with no mapping."""
        num_columns = len(STAGING_EVENTS.fields)
        path_mappings = self._read(
            "log_json_paths", "column_no bigint, json_path string"
        )
        paths = dict(
            path_mappings.filter(col("column_no").between(1, num_columns)).collect()
        )
        return [paths.get(column_no) for column_no in range(1, num_columns + 1)]

    def log_delivery(self) -> Delivery:
        return decode_log(self.log_lines(), self.path_list())

    def song_delivery(self) -> Delivery:
        return decode_songs(self.song_files())

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name))

    def _read_packed(self, name: str, schema: str) -> DataFrame:
        """Read a packed JSON table, repartitioning it if it has too few input splits to utilize the cluster.

        Packed JSON is small on disk but slow to parse. The partition key is the lineage columns (all but the last).
        """
        df = self._read(name, schema)
        cores = parallelism(self.spark)
        num_splits = (
            FileSystem(self.spark, self.folder).size(self._location(name))
            / _MIN_SPLIT_BYTES
        )
        return df.repartition(cores, *df.columns[:-1]) if num_splits < cores / 2 else df
