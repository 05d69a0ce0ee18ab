"""Read nested folders of JSON files, addressed object-store style by a root and a literal prefix."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    substr,
    unix_millis,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from playmart.functions.epoch import time_from_millis
from playmart.operators.joins import literal_rows
from playmart.schema import Table, fields
from playmart.session import parallelism, with_settings
from playmart.sources import inventory
from playmart.storage.filesystem import FileSystem, escape_glob

# ``block_start`` is the byte offset of the file split that a row was read from.
RAW_TEXT = Table(
    "raw_text",
    fields(
        file_path="string",
        modified_at="timestamp_ntz",
        block_start="bigint",
        text="string",
    ),
)

# A file stream ignores files that are this much older than the newest one; the default is only a week.
UNLIMITED_FILE_AGE = "36500d"

# Spark logs a stack trace when given a glob pattern, so up to this many matches are passed as explicit paths.
_MAX_EXPLICIT_PATHS = 100

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = r"^[A-Za-z][\w+.-]*:(//[^/]*)?"

# Spark's readers skip a file if any component of its path starts with an underscore or a dot.
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]"
_UNREADABLE_MESSAGE = "Not loaded: on this file system, names that start with an underscore or a dot cannot be read."


@dataclass(frozen=True)
class SourceFolder:
    """The files, at any depth, whose path relative to ``root`` starts with ``prefix``.

    The prefix need not end at a folder boundary. With ``exact`` it identifies a single file. Only names matching
    ``inventory.BOOKKEEPING`` are excluded from the data.
    """

    root: str
    prefix: str = ""
    exact: bool = False

    def with_prefix(self, prefix: str) -> SourceFolder:
        return replace(self, prefix=prefix, exact=False)

    def single_file(self, file_path: str) -> SourceFolder:
        return replace(self, prefix=file_path, exact=True)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read one ``RAW_TEXT`` row per line. Large files are split across tasks."""
        return self._read(spark, whole_files=False)

    def files(self, spark: SparkSession) -> DataFrame:
        """Read one ``RAW_TEXT`` row per non-empty file. Small files are packed together into tasks."""
        return self._read(spark, whole_files=True)

    def watch(
        self, spark: SparkSession, whole_files: bool, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream ``RAW_TEXT`` rows from existing and newly arriving files, excluding hidden files."""
        reader = _session_for(spark, whole_files).readStream.option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark does read a hidden folder when the prefix names it, so filter those rows out explicitly.
        return self._scan(reader, self._pattern, whole_files).filter(
            lit(not re.search(_HIDDEN_PATH_PATTERN, self.prefix))
        )

    def hidden_files(self, spark: SparkSession) -> DataFrame | None:
        """Return ``file_path`` and ``modified_at`` for the files Spark's readers skip, or None if there are none."""
        fs = FileSystem(spark, self.root)
        if inventory.reachable_by_arrow(spark, self) and fs.exists(self.root):
            listing_df = (
                inventory.list_files(spark, self)
                .filter(col("file_path").rlike(_HIDDEN_PATH_PATTERN))
                .drop("size_bytes")
            )
            try:
                return None if listing_df.isEmpty() else listing_df
            except PythonException:
                # Arrow may lack the libraries or credentials that Hadoop has, which matters only for hidden files.
                if self._hidden_names(fs):
                    raise
                return None
        if not (hidden_paths := self._hidden_names(fs)):
            return None
        null_timestamp = lit(None).cast("timestamp_ntz")
        return literal_rows(spark, list(zip(hidden_paths)), ["file_path"]).withColumn(
            "modified_at", null_timestamp
        )

    def read_hidden(self, listing_df: DataFrame, whole_files: bool) -> DataFrame:
        """Read hidden files as ``RAW_TEXT`` rows. If tasks can't open them, each yields one invalid record."""
        if inventory.reachable_by_arrow(listing_df.sparkSession, self):
            text_df = inventory.read_listed(listing_df, self.root, whole_files)
        else:
            text_df = listing_df.withColumn("text", lit(_UNREADABLE_MESSAGE))
        return RAW_TEXT.conform(text_df.withColumn("block_start", lit(0)))

    @property
    def place(self) -> str:
        return f"{self.root.rstrip('/')}/{self.prefix}"

    @property
    def _pattern(self) -> str:
        escaped_path = escape_glob(self.place)
        if self.exact:
            return escaped_path
        return escaped_path + ("[^_.]*" if escaped_path.endswith("/") else "*")

    def _hidden_names(self, fs: FileSystem) -> list[str]:
        """Find the topmost hidden files and folders by globbing level by level, for trees that tasks can't list."""
        level_glob = escape_glob(self.place) + ("" if self.exact else "*")
        matches, root_length = (
            fs.matches(level_glob),
            len(fs.qualified(self.root).rstrip("/")) + 1,
        )
        while not self.exact and fs.matches(f"{level_glob}/*", 1):
            matches += fs.matches(f"{level_glob}/[_.]*")
            level_glob += "/[^_.]*"
        paths = (
            path[root_length:]
            for path in matches
            if re.search(_HIDDEN_PATH_PATTERN, path[root_length:])
        )
        return [
            path
            for path in paths
            if not any(re.fullmatch(inventory.BOOKKEEPING, n) for n in path.split("/"))
        ]

    def _read(self, spark: SparkSession, whole_files: bool) -> DataFrame:
        listing_df = self.hidden_files(spark)
        if listing_df is None:
            return self._read_visible(spark, whole_files)
        hidden_df = self.read_hidden(listing_df, whole_files)
        return (
            hidden_df
            if re.search(_HIDDEN_PATH_PATTERN, self.prefix)
            else self._read_visible(spark, whole_files).union(hidden_df)
        )

    def _read_visible(self, spark: SparkSession, whole_files: bool) -> DataFrame:
        fs = FileSystem(spark, self.root)
        matches = fs.matches(self._pattern, _MAX_EXPLICIT_PATHS + 1)
        # A prefix with no files yet yields an empty DataFrame; a missing root or file is an error.
        if not matches and not self.exact and fs.exists(self.root):
            return RAW_TEXT.empty(spark)
        paths = (
            list(map(escape_glob, matches))
            if 0 < len(matches) <= _MAX_EXPLICIT_PATHS
            else self._pattern
        )
        return self._scan(_session_for(spark, whole_files).read, paths, whole_files)

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        paths: str | list[str],
        whole_files: bool,
    ) -> DataFrame:
        if whole_files:
            # The text source can read whole files too, but takes several times as long to open each.
            reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
            content_col = "content"
        else:
            # Split on line feeds only: a carriage return is valid whitespace inside a JSON record.
            reader = reader.format("text").option("lineSep", "\n")
            content_col = "value"
        source_df = reader.option("recursiveFileLookup", True).load(paths)
        return source_df.select(
            self._relative_path(source_df.sparkSession).alias("file_path"),
            time_from_millis(unix_millis("_metadata.file_modification_time")).alias(
                "modified_at"
            ),
            col("_metadata.file_block_start").alias("block_start"),
            col(content_col).cast("string").alias("text"),
        )

    def _relative_path(self, spark: SparkSession) -> Column:
        root = re.sub(
            _SCHEME_AND_HOST, "", FileSystem(spark, self.root).qualified(self.root)
        ).rstrip("/")
        encoded_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
        # File URIs leave plus signs unescaped, and URL decoding would turn them into spaces.
        absolute_path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
        return substr(absolute_path, lit(len(root) + 2))


def _session_for(spark: SparkSession, whole_files: bool) -> SparkSession:
    """Return a session tuned for many small files when ``whole_files`` is set.

    By default, Spark starts one listing task per file and one read task per 32 files.
    """
    if not whole_files:
        return spark
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    return with_settings(spark, settings)
