"""Fit the mixer's initial state on every byte of the training texts.

A byte's longest n-gram determines its other n-grams and its gate. The counts table therefore represents the whole
corpus as weighted examples, and the texts need not be scanned again. Each example is predicted from leave-one-out
counts; otherwise long contexts would appear more predictive than they are.

Each gate and bit has its own logistic regression, solved by Newton's method from statistics aggregated in Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm import context_mixing as mixing
from playmart.llm.context_counts import (
    MESSAGE_SCHEMA,
    ContextCounts,
    partition_by_shard,
    messages_to_arrow,
    merge_by_context,
    deserialize_messages,
)
from playmart.llm.context_mixing import NUM_CONTEXTS, NUM_GATES, ODDS_UNIT, Mixer, Table
from playmart.llm.tasks import Batches
from playmart.storage.scratch import materialize

# Each row packs up to _PER_ROW examples for one gate: their log odds by bit and context, and their occurrence counts.
_EXAMPLES = "gate bigint, inputs binary, counts binary"
_PER_ROW = 1024
_ARROW_EXAMPLE_SCHEMA = pa.schema(
    {"gate": pa.int64(), "inputs": pa.binary(), "counts": pa.binary()}
)

# Regularisation strength. Keeps weights and shifts with few supporting examples close to their defaults.
_L2_PENALTY = 10.0

# Stop after _PASSES iterations, or once a step's predicted relative loss reduction is within _TOLERANCE.
_PASSES, _TOLERANCE = 12, 1e-3


def fit_mixer(counts: ContextCounts) -> Mixer:
    """Fit the weights on all counted bytes, then take one Newton step on the calibration map to reduce the residual."""
    examples = materialize(build_training_examples(counts))
    weights = _fit_weights(examples)
    neg_gradient, hessian = _sum_by_gate(
        examples, partial(_map_loss_derivatives, weights), (2, *Mixer().shifts.shape)
    ).sum(axis=0)
    shifts = (neg_gradient - neg_gradient[:, ::-1]) / (
        hessian + hessian[:, ::-1] + _L2_PENALTY
    )
    return Mixer(
        weights.swapaxes(1, 2).reshape(NUM_GATES, -1).astype(np.float32),
        shifts.clip(-1, 1).astype(np.float32),
    )


def build_training_examples(counts: ContextCounts) -> DataFrame:
    """Build weighted examples covering each counted byte once. Shards request shorter n-grams' odds from each other."""
    shards = counts.shards

    def request_odds(shard):
        longest = mixing.get_longest_ngrams(
            merge_by_context(deserialize_messages([shard]))
        )
        placeholders = np.zeros_like(longest.values)
        requests = [
            mixing.summed([Table(ngrams, placeholders)])
            for ngrams in mixing.extract_ngrams(longest.grams)[0]
        ]
        return messages_to_arrow(
            partition_by_shard(requests, shards, shard["to"][0].as_py())
        )

    def build_shard_examples(shard, responses):
        longest = mixing.get_longest_ngrams(
            merge_by_context(deserialize_messages([shard]))
        )
        inputs, gates = mixing.get_mixer_inputs(
            longest.grams, merge_by_context(deserialize_messages([responses]))
        )
        inputs = inputs.view(np.int8).reshape(-1, NUM_CONTEXTS, 8)
        rows = []
        for gate in range(NUM_GATES):
            example_indices = np.flatnonzero(gates == gate)
            for start in range(0, len(example_indices), _PER_ROW):
                chunk = example_indices[start : start + _PER_ROW]
                rows.append(
                    {
                        "gate": gate,
                        "inputs": inputs[chunk].T.tobytes(),
                        "counts": longest.values[chunk].tobytes(),
                    }
                )
        return pa.Table.from_pylist(rows, _ARROW_EXAMPLE_SCHEMA)

    by_shard = counts.parcels.groupBy("to")
    responses = counts.answer(
        by_shard.applyInArrow(request_odds, MESSAGE_SCHEMA), left_out=1
    )
    return by_shard.cogroup(responses.groupBy("to")).applyInArrow(
        build_shard_examples, _EXAMPLES
    )


def _fit_weights(examples: DataFrame) -> np.ndarray:
    """Fit weights by gate, bit and context, halving any Newton step that increases its regression's loss."""
    best = candidate = default = np.full((NUM_GATES, 8, NUM_CONTEXTS), 1 / NUM_CONTEXTS)
    best_loss = np.full((NUM_GATES, 8, 1), np.inf)
    for _ in range(_PASSES):
        stats = _sum_by_gate(
            examples,
            partial(_weight_loss_derivatives, candidate),
            (8, 1 + NUM_CONTEXTS + NUM_CONTEXTS**2),
        )
        loss, neg_gradient, hessian = np.split(stats, [1, 1 + NUM_CONTEXTS], axis=2)
        loss = loss + _L2_PENALTY / 2 * np.square(candidate - default).sum(
            axis=2, keepdims=True
        )
        neg_gradient = neg_gradient - _L2_PENALTY * (candidate - default)
        hessian = hessian.reshape(
            NUM_GATES, 8, NUM_CONTEXTS, NUM_CONTEXTS
        ) + _L2_PENALTY * np.eye(NUM_CONTEXTS)
        step = np.linalg.solve(hessian, neg_gradient[..., None])[..., 0]
        improved = loss <= best_loss
        best = np.where(improved, candidate, best)
        best_loss = np.minimum(loss, best_loss)
        if (step * neg_gradient).sum() / 2 <= _TOLERANCE * best_loss.sum():
            break
        step /= np.maximum(2 * np.abs(step).max(axis=2, keepdims=True), 1)
        candidate = np.where(improved, candidate + step, (candidate + best) / 2)
    return best


def _sum_by_gate(
    examples: DataFrame,
    compute_stats: Callable[..., np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``compute_stats`` to each row of examples and sum the resulting arrays, of the given shape, by gate."""

    def aggregate_partition(batches: Batches) -> Batches:
        partial_sums = np.zeros((NUM_GATES, *shape))
        for batch in batches:
            for gate, inputs, counts in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                odds = np.frombuffer(inputs, np.int8).reshape(
                    8, NUM_CONTEXTS, -1
                ) * np.float32(ODDS_UNIT)
                partial_sums[gate] += compute_stats(
                    gate, odds, np.frombuffer(counts, np.int64).astype(np.float32)
                )
        yield pa.record_batch(
            {"place": np.arange(partial_sums.size), "value": partial_sums.ravel()}
        )

    aggregated = (
        examples.mapInArrow(aggregate_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
    )
    total = np.zeros((NUM_GATES, *shape))
    for flat_index, value in aggregated.collect():
        total.flat[flat_index] = value
    return total


def _mix(weights: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixed log odds of the observed bit and the odds against it, indexed by bit and example."""
    logits = (weights.astype(np.float32)[:, None] @ odds)[:, 0]
    return logits, np.exp(-logits.clip(-20, 20))


def _weight_loss_derivatives(
    weights: np.ndarray, gate: int, odds: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each bit's loss in nats, and its negative gradient and flattened Hessian with respect to the weights."""
    odds_against = _mix(weights[gate], odds)[1]
    error = counts * odds_against / (odds_against + 1)
    hessian = (odds * (error / (odds_against + 1))[:, None]) @ odds.swapaxes(1, 2)
    return np.column_stack(
        [
            np.log1p(odds_against) @ counts,
            (odds @ error[..., None])[..., 0],
            hessian.reshape(8, -1),
        ]
    )


def _map_loss_derivatives(
    weights: np.ndarray, gate: int, odds: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the negative gradient and diagonal Hessian of the loss with respect to the calibration map's shifts."""
    (logits, odds_against), shifts = _mix(weights[gate], odds), Mixer().shifts
    bin_indices = (
        mixing.quantize_log_odds(logits) + np.arange(8)[:, None] * shifts.shape[1]
    ).ravel()
    error = counts * odds_against / (odds_against + 1)
    sums = [
        np.bincount(bin_indices, terms.ravel(), shifts.size)
        for terms in (error, error / (odds_against + 1))
    ]
    return np.reshape(sums, (2, *shifts.shape))
