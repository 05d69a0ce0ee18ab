"""Exact n-gram counts for a corpus, stored in a table whose shard count scales with the corpus size.

N-grams are sharded by context, so each shard can compute their log odds locally. They are exchanged as messages: rows
that hold many n-grams of one context type. The ``to`` column identifies the destination, either a shard or the block
of texts that made the request.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from playmart.llm import context_mixing as mixing
from playmart.llm.context_mixing import NUM_CONTEXTS, Predictor, Table, summed
from playmart.llm.tasks import Batches, map_slices
from playmart.llm.words import lengths_to_offsets, mix64, split_words
from playmart.storage.scratch import materialize

MESSAGE_SCHEMA = "to bigint, context bigint, sender bigint, grams binary, values binary"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "to": pa.int64(),
        "context": pa.int64(),
        "sender": pa.int64(),
        "grams": pa.binary(),
        "values": pa.binary(),
    }
)

# Bytes of training text per shard, which also roughly bounds a shard's number of n-grams per context type.
SHARD_BYTES = 4 << 20

# Bytes of text that a task counts at a time, and the number of buffered n-grams above which it flushes its counts.
_SLICE_BYTES, HELD_GRAMS = 4 << 20, 1 << 22

# Lookup requests are batched until they contain this many n-grams.
_REQUEST_BATCH_SIZE = 1 << 18


class ShardMessage(NamedTuple):
    """An n-gram table with its routing header. ``sender`` is set only on log-odds lookup requests."""

    to: int
    context: int
    sender: int | None
    table: Table


@dataclass(frozen=True)
class ContextCounts:
    """Sharded n-gram counts. ``parcels`` has one row per shard and context type."""

    parcels: DataFrame
    shards: int

    @classmethod
    def of(cls, texts: DataFrame, size: int) -> ContextCounts:
        """Count all n-grams in ``texts``, whose total size is approximately ``size`` bytes."""
        shards = size // SHARD_BYTES + 1

        def count_partition(batches: Batches) -> Batches:
            for tables in _partial_counts(batches):
                yield from serialize_messages(partition_by_shard(tables, shards))

        def merge_counts(batches: Batches) -> Batches:
            for header, messages in groupby(
                deserialize_messages(batches), lambda msg: msg[:3]
            ):
                yield from serialize_messages(
                    [ShardMessage(*header, summed(msg.table for msg in messages))]
                )

        partial_df = map_slices(texts, count_partition, MESSAGE_SCHEMA, _SLICE_BYTES)
        return cls(
            materialize(
                _shuffle_messages(partial_df).mapInArrow(merge_counts, MESSAGE_SCHEMA)
            ),
            shards,
        )

    def commonest_odds(self, at_most: int) -> list[Table]:
        """Return log odds for each shard's most frequent n-grams, splitting ``at_most`` evenly across shards."""
        per_shard_limit = at_most // self.shards

        def select_top_k(shard):
            counts = merge_by_context(deserialize_messages([shard]))
            is_top_k = np.zeros(sum(len(table.grams) for table in counts), bool)
            is_top_k[
                np.argsort(-np.concatenate([table.values for table in counts]))[
                    :per_shard_limit
                ]
            ] = True
            masks = np.split(
                is_top_k, np.cumsum([len(table.grams) for table in counts])
            )
            odds = (
                Predictor(table).log_odds(table.grams[mask])
                for table, mask in zip(counts, masks)
            )
            return messages_to_arrow(
                ShardMessage(0, context, None, table)
                for context, table in enumerate(odds)
            )

        return merge_by_context(
            deserialize_messages(
                [
                    self.parcels.groupBy("to")
                    .applyInArrow(select_top_k, MESSAGE_SCHEMA)
                    .toArrow()
                ]
            )
        )

    def answer(self, requests_df: DataFrame, left_out: int = 0) -> DataFrame:
        """Respond to ``partition_by_shard`` requests with the non-zero log odds of each sender's n-grams.

        See ``Predictor.log_odds`` for ``left_out``.
        """

        def respond(batches: Batches) -> Iterator[ShardMessage]:
            for _, messages in groupby(
                deserialize_messages(batches), lambda msg: msg[:2]
            ):
                predictor = Predictor(Table())
                for is_request, group in groupby(
                    messages, lambda msg: msg.sender is not None
                ):
                    if is_request:
                        yield from _process_requests(group, predictor, left_out)
                    else:
                        predictor = Predictor(next(group).table)

        return _shuffle_messages(self.parcels.union(requests_df)).mapInArrow(
            lambda batches: serialize_messages(respond(batches)), MESSAGE_SCHEMA
        )


def partition_by_shard(
    tables: Sequence[Table], shards: int, sender: int | None = None
) -> Iterator[ShardMessage]:
    """Hash-partition each context type's table by context, yielding one message per non-empty partition."""
    for context, table in enumerate(tables):
        shard_ids = (mix64(table.grams << 8) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        sorted_table = table.take(np.argsort(shard_ids, kind="stable"))
        shard_sizes = np.bincount(shard_ids)
        offsets = lengths_to_offsets(shard_sizes)
        for shard_id in np.flatnonzero(shard_sizes).tolist():
            yield ShardMessage(
                shard_id,
                context,
                sender,
                sorted_table.take(slice(*offsets[shard_id : shard_id + 2])),
            )


def merge_by_context(messages: Iterable[ShardMessage]) -> list[Table]:
    messages = list(messages)
    return [
        summed(msg.table for msg in messages if msg.context == context)
        for context in range(NUM_CONTEXTS)
    ]


def serialize_messages(messages: Iterable[ShardMessage]) -> Batches:
    """Serialize non-empty messages into Arrow batches of about 1 MiB. Larger messages are not split."""
    rows, batch_bytes = [], 0
    for *header, table in messages:
        if len(table.grams):
            rows.append(
                dict(
                    zip(
                        _ARROW_MESSAGE_SCHEMA.names,
                        [*header, *map(_byte_shuffle, table)],
                    )
                )
            )
            batch_bytes += 16 * len(table.grams)
        if batch_bytes >= 1 << 20:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_MESSAGE_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW_MESSAGE_SCHEMA)


def messages_to_arrow(messages: Iterable[ShardMessage]) -> pa.Table:
    return pa.Table.from_batches(serialize_messages(messages), _ARROW_MESSAGE_SCHEMA)


def deserialize_messages(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[ShardMessage]:
    for batch in batches:
        for *header, grams, values in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            yield ShardMessage(
                *header,
                Table(
                    _byte_unshuffle(grams, np.uint64), _byte_unshuffle(values, np.int64)
                ),
            )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group the bytes of 64-bit values by byte position, a layout that Spark compresses much better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _byte_unshuffle(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.flatten().view(dtype)


def _next_request_batch(requests: Iterator[ShardMessage]) -> list[ShardMessage]:
    batch, num_grams = [], 0
    while num_grams < _REQUEST_BATCH_SIZE and (request := next(requests, None)):
        batch.append(request)
        num_grams += len(request.table.grams)
    return batch


def _process_requests(
    requests: Iterator[ShardMessage], predictor: Predictor, left_out: int
) -> Iterator[ShardMessage]:
    """Yield one response per request. Requests are small and overlap heavily, so they are batched and deduplicated."""
    while batch := _next_request_batch(requests):
        grams, inverse = np.unique(
            np.concatenate([request.table.grams for request in batch]),
            return_inverse=True,
        )
        odds = predictor.log_odds(grams, left_out).values[inverse]
        for request, values in zip(
            batch,
            np.split(odds, np.cumsum([len(request.table.grams) for request in batch])),
        ):
            yield ShardMessage(
                request.sender,
                request.context,
                None,
                Table(request.table.grams, values).take(values != 0),
            )


def _shuffle_messages(messages_df: DataFrame) -> DataFrame:
    """Repartition and sort messages by shard and context type, with counts ordered before requests."""
    return messages_df.repartition("to", "context").sortWithinPartitions(
        "to", "context", asc_nulls_first("sender")
    )


def _partial_counts(batches: Batches) -> Iterator[list[Table]]:
    """Pre-aggregate n-gram counts on the map side, flushing partial results to bound task memory."""
    buffer: list[list[Table]] = []
    for batch in batches:
        buffer.append(mixing.count_ngrams(mixing.spell(split_words(batch["text"]))))
        if (
            sum(len(table.grams) for tables in buffer for table in tables)
            > 1.5 * HELD_GRAMS
        ):
            buffer = [list(map(summed, zip(*buffer)))]
            if sum(len(table.grams) for table in buffer[0]) > HELD_GRAMS:
                yield buffer.pop()
    yield list(map(summed, zip(*buffer)))
