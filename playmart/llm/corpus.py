"""Readers for the tables of a text corpus, and column expressions shared by the operators."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from playmart.session import parallelism
from playmart.storage.filesystem import FileSystem

# Spark's minimum input split size, which amounts to seconds of work for the more expensive operators.
_MIN_SPLIT_BYTES = 4 << 20


@dataclass(frozen=True)
class Corpus:
    """Reads tables from ``<folder>/<table>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table, whose columns include ``doc_id``, ``text`` and ``source``."""
        return self._read_spread("documents", "doc_id")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id``, ``url`` and ``html``."""
        return self._read_spread("pages", "page_id")

    def labels(self) -> DataFrame:
        """Read ``doc_id`` and ``toxic`` (0 or 1) for the labelled subset of documents."""
        return self.spark.read.parquet(self._location("labels"))

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self.spark.read.parquet(self._location("embeddings"))

    def _location(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read_spread(self, table_name: str, partition_key: str) -> DataFrame:
        """Read a table, repartitioning it if it has too few input splits to keep the cores busy."""
        df = self.spark.read.parquet(self._location(table_name))
        num_cores = parallelism(self.spark)
        num_splits = (
            FileSystem(self.spark, self.folder).size(self._location(table_name))
            / _MIN_SPLIT_BYTES
        )
        return (
            df.repartition(num_cores, partition_key)
            if num_splits < num_cores / 2
            else df
        )


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
