"""Exact deduplication against a persistent index of the digests of all previously seen texts.

The index is bucketed and sorted by digest. Each batch is aggregated to one row per digest and sort-merge joined with
the index, and new digests are appended. Neither the texts nor the index are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from playmart.llm.corpus import doc_id, text_or_empty
from playmart.llm.selection import select_kept_rows
from playmart.operators.joins import lookup_join
from playmart.schema import Table, fields
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

TEXT_DIGESTS = Table(
    "text_digests",
    fields(digest="binary", keep_id="bigint"),
    primary_key="digest",
    layout_key="digest",
)


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` after lowercasing ASCII letters only. Null is treated as an empty string."""
    text = text_or_empty()
    is_ascii = octet_length(text) == length(text)
    normalized = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return unhex(sha2(normalized, 256))


class DigestIndex:
    """A warehouse's ``text_digests`` table: one row per distinct text, with the id of its canonical document."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(TEXT_DIGESTS)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests_df.join(self._stored(), "digest", "left_anti")

    def admit(self, docs_df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Add a batch to the index and map each of its rows to a canonical document.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the batch's row count for this text), ``kept`` and ``digest``.
        A previously indexed text keeps its canonical document; a new text uses its largest ``doc_id``. The operation
        is idempotent: reprocessing a batch adds nothing and returns the same result.

        Null and empty texts are equal. A null ``doc_id`` ranks below any other. Duplicate rows all get the same
        result and count towards ``group_size``. Other columns are ignored, and empty input produces empty output.
        """
        digests_df = materialize(
            docs_df.select(doc_id(), text_digest().alias("digest"))
        )
        groups_df = digests_df.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups_df = materialize(groups_df)
        self._table.append(self.unseen(groups_df), load_id)
        canonical_df = groups_df.drop("keep_id").join(self._stored(), "digest")
        is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return lookup_join(digests_df, canonical_df, "digest").select(
            "doc_id", "keep_id", "group_size", is_canonical, "digest"
        )

    def drop_copies(self, docs_df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Index a batch and return its canonical rows with all their columns. Duplicate rows are returned once."""
        decisions_df = self.admit(docs_df, load_id).select(
            struct("doc_id", "digest").alias("key"), "kept"
        )
        return select_kept_rows(
            docs_df, struct(doc_id(), text_digest().alias("digest")), decisions_df
        )

    def _stored(self) -> DataFrame:
        return self._table.read().hint("merge")
