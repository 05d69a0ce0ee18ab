"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length.

The whole corpus is one bin-packing problem: Spark builds a histogram of piece lengths, a packing plan is computed from
it, and each piece is assigned a slot in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from playmart.llm.bin_plans import BinPattern, plan_bins
from playmart.llm.byte_bpe import ByteBpe
from playmart.llm.corpus import doc_id
from playmart.llm.tasks import Batches, map_slices, sanitize_text
from playmart.llm.words import lengths_to_offsets, positions_within_runs
from playmart.operators.ranking import add_group_row_number
from playmart.storage.scratch import materialize

# Lengths are skewed (half of the pieces may be full-length), so each length is ranked in partitions across tasks.
_MIN_PARTS, _PIECES_PER_PART = 256, 1_000_000

_PLACEMENT_COLUMNS = (
    "seat_length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids`` for each piece.

    Each document is tokenised and terminated with ``end_id``. Documents longer than ``capacity`` tokens are split into
    pieces of that length; the first piece may be shorter. A null or empty text yields only ``end_id``. Duplicate rows
    and rows with a null id are processed like any other document, and other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer_path))

    def tokenize_and_split(batches: Batches) -> Batches:
        end_token = np.array([end_id], "<u4")
        for batch in batches:
            encoded = [
                tokenizer.value.encode(text) for text in batch["text"].to_pylist()
            ]
            ids = np.concatenate(
                [part for text_ids in encoded for part in (text_ids, end_token)],
                dtype="<u4",
            )
            num_full, remainder = np.divmod(
                [len(text_ids) for text_ids in encoded], capacity
            )
            doc_index = np.repeat(np.arange(len(encoded)), num_full + 1)
            piece_index = positions_within_runs(num_full + 1)
            length = np.where(piece_index == 0, remainder[doc_index] + 1, capacity)
            offsets = lengths_to_offsets(length)
            columns = {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": remainder[doc_index] + 1 + piece_index * capacity - length,
                "length": length,
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_slices(
        docs.select(doc_id(), sanitize_text()),
        tokenize_and_split,
        f"{schema}, ids array<int>" if with_ids else schema,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's ``sequence_id`` (contiguous from 0) and its ``offset`` within that sequence.

    Pieces of equal length are ordered by hash, so packing is deterministic. Empty input gives empty output.
    """
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = _build_placements(pieces.sparkSession, plan_bins(histogram, capacity))

    num_partitions = max(_MIN_PARTS, sum(histogram.values()) // _PIECES_PER_PART)
    partition = pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(num_partitions))
    ranked = add_group_row_number(
        pieces, "rank", ["length"], partition, ["doc_id", "piece", "ids_crc32"]
    )
    assigned = ranked.join(
        broadcast(placements),
        expr("length = seat_length AND rank BETWEEN first_rank AND last_rank"),
    )
    return assigned.selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces with token ids into training rows: ``sequence_id``, ``ids`` and piece ``offsets``."""
    members = array_sort(collect_list(struct("offset", "ids"))).alias("members")
    sequences = packed.groupBy("sequence_id").agg(members)
    return sequences.selectExpr(
        "sequence_id", "flatten(members.ids) AS ids", "members.offset AS offsets"
    )


def _build_placements(spark: SparkSession, plan: list[BinPattern]) -> DataFrame:
    """Return one row per pattern and length, with its assigned rank range. The capacity bounds the table size."""
    rows, assigned, first_sequence = [], Counter(), 0
    for sizes, num_sequences in plan:
        offset = 0
        for length, per_sequence in Counter(sizes).items():
            rows.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_PLACEMENT_COLUMNS))
