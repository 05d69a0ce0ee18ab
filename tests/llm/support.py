"""Test data builders for corpus tests. All texts, pages, labels and vectors built here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.crosscheck import statement

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key doc kept digest score size shard slot positions line site ids rank length offset toxic root a.b".split()

_SYLLABLES = "ba ko mi tu re sa lo ne vi du pé zü".split()


def random_text(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = "\n".join(random_text(seed, 300) for seed in range(1000, 1700))

# Null, empty, blank and very long texts, a very long word, ties, a duplicate row, a duplicate id and null ids.
EDGE_CASE_DOCUMENTS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n", "a"),
    (4, "Hello  World", "b"),
    (4, "Hello  World", "b"),
    (5, "hello  world", None),
    (6, "É \x00 ▁ 🎶\r\n<|endoftext|> İ K", "c"),
    (6, random_text(6, 40), "c"),
    (None, random_text(7, 30), "d"),
    (None, None, None),
    (-9, LONG_TEXT, "d"),
    (2**63 - 1, "ab" * 10_000, "e"),
]


def table(name: str, records: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in records], SCHEMAS[name]
    )


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table("documents", records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(
    corpus_dir: Path, extra_columns: Sequence[str] = (), **tables: Iterable[Sequence]
) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, ()))
        for column in extra_columns:
            if column not in arrow_table.column_names:
                arrow_table = arrow_table.append_column(
                    column, pa.array(["extra"] * len(arrow_table), pa.string())
                )
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def run_reference_sql(corpus_dir: str, relation: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(statement(relation)))
