"""A bidirectional LSTM that predicts the log odds that each block of a page is main text.

A block's feature vector concatenates the summed embeddings of the markup tokens on its tag path, the mean embedding of
its hashed words, and a few numeric features. One LSTM runs forwards over a page's blocks and one backwards, so each
prediction has the whole page as context. Pages are processed in batches. See Leonhardt et al., "Boilerplate Removal
using a Neural Sequence Labeling Model" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from playmart.llm.label_model import logistic
from playmart.llm.words import lengths_to_offsets

_PATH_WIDTH, _WORD_WIDTH, _HIDDEN = 16, 8, 16
_DIRECTIONS = ("forward", "backward")

Weights = dict[str, np.ndarray]


class InputBatch(NamedTuple):
    """Model inputs with one row per block, in page order, plus the number of blocks in each page.

    ``marks`` multi-hot encodes the tag path's markup tokens. ``words`` holds the fraction of words in each hash bucket.
    """

    marks: np.ndarray
    words: np.ndarray
    measures: np.ndarray
    lengths: np.ndarray


class _ForwardCache(NamedTuple):
    """Per-block activations of one LSTM direction, cached for backpropagation."""

    steps: list[np.ndarray]
    hidden: np.ndarray
    cell: np.ndarray
    gates: np.ndarray


def init_weights(inputs: InputBatch, rng: np.random.Generator) -> Weights:
    input_dim = _PATH_WIDTH + _WORD_WIDTH + inputs.measures.shape[1] + 1
    shapes = {
        "marks": (inputs.marks.shape[1], _PATH_WIDTH),
        "words": (inputs.words.shape[1], _WORD_WIDTH),
        **{direction: (input_dim + _HIDDEN, 4 * _HIDDEN) for direction in _DIRECTIONS},
        "verdict": (input_dim + 2 * _HIDDEN,),
    }
    return {
        name: 0.1 * rng.standard_normal(shape, np.float32)
        for name, shape in shapes.items()
    }


def log_odds(weights: Weights, inputs: InputBatch) -> np.ndarray:
    features, caches = _read(weights, inputs)
    return (
        np.hstack([features, *(cache.hidden for cache in caches)]) @ weights["verdict"]
    )


def compute_gradients(
    weights: Weights, inputs: InputBatch, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    features, caches = _read(weights, inputs)
    head_inputs = np.hstack([features, *(cache.hidden for cache in caches)])
    d_logits = (logistic(head_inputs @ weights["verdict"]) - labels) / len(labels)
    gradients = {"verdict": d_logits @ head_inputs}
    input_dim = features.shape[1]
    d_features, *d_outputs = np.split(
        np.outer(d_logits, weights["verdict"]), [input_dim, input_dim + _HIDDEN], axis=1
    )
    for direction, cache, d_output in zip(_DIRECTIONS, caches, d_outputs):
        d_gates, prev_hidden = _backward_pass(
            weights[direction][input_dim:], cache, d_output
        )
        gradients[direction] = np.hstack([features, prev_hidden]).T @ d_gates
        d_features += d_gates @ weights[direction][:input_dim].T
    gradients["marks"] = inputs.marks.T @ d_features[:, :_PATH_WIDTH]
    gradients["words"] = (
        inputs.words.T @ d_features[:, _PATH_WIDTH : _PATH_WIDTH + _WORD_WIDTH]
    )
    return gradients


def fit(
    batches: Iterable[tuple[InputBatch, np.ndarray]],
    num_steps: int,
    rng: np.random.Generator,
) -> Weights:
    """Train with Adam on ``num_steps`` batches, decaying the learning rate linearly towards zero."""
    weights: Weights = {}
    for step, (inputs, labels) in zip(range(1, num_steps + 1), batches):
        if not weights:
            weights = init_weights(inputs, rng)
            first_moments, second_moments = (
                {name: np.zeros_like(values) for name, values in weights.items()}
                for _ in range(2)
            )
        learning_rate = (
            0.03
            * (1 - step / (num_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(weights, inputs, labels).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def _read(
    weights: Weights, inputs: InputBatch
) -> tuple[np.ndarray, list[_ForwardCache]]:
    bias = np.ones((len(inputs.marks), 1), np.float32)
    features = np.hstack(
        [
            inputs.marks @ weights["marks"],
            inputs.words @ weights["words"],
            inputs.measures,
            bias,
        ]
    )
    # Sort pages by descending length so that the pages still active at each time step form a prefix.
    order = np.argsort(-inputs.lengths)
    offsets = lengths_to_offsets(inputs.lengths)
    active_counts = np.searchsorted(
        -inputs.lengths[order], -np.arange(inputs.lengths.max())
    )
    first_rows = offsets[order]
    last_rows = offsets[order + 1] - 1
    forward = [
        first_rows[:num_active] + step for step, num_active in enumerate(active_counts)
    ]
    backward = [
        last_rows[:num_active] - step for step, num_active in enumerate(active_counts)
    ]
    return features, [
        _forward_pass(weights[name], features, steps)
        for name, steps in zip(_DIRECTIONS, (forward, backward))
    ]


def _forward_pass(
    weights: np.ndarray, features: np.ndarray, steps: list[np.ndarray]
) -> _ForwardCache:
    gates = features @ weights[:-_HIDDEN]
    recurrent_weights = weights[-_HIDDEN:]
    hidden, cell = np.zeros((2, len(features), _HIDDEN), gates.dtype)
    prev_rows = steps[0] if steps else None
    for rows in steps:
        prev_rows = prev_rows[: len(rows)]
        gates[rows] = activations = logistic(
            gates[rows] + hidden[prev_rows] @ recurrent_weights
        )
        input_gate, forget_gate, output_gate, candidate = activations.reshape(
            -1, 4, _HIDDEN
        ).swapaxes(0, 1)
        cell[rows] = cell_state = forget_gate * cell[prev_rows] + input_gate * (
            2 * candidate - 1
        )
        hidden[rows], prev_rows = output_gate * np.tanh(cell_state), rows
    return _ForwardCache(steps, hidden, cell, gates)


def _backward_pass(
    recurrent_weights: np.ndarray, cache: _ForwardCache, d_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's gate pre-activation gradients and previous hidden state."""
    prev_hidden, prev_cell = np.zeros((2, *cache.cell.shape), cache.cell.dtype)
    for prev_rows, rows in zip(cache.steps, cache.steps[1:]):
        prev_hidden[rows], prev_cell[rows] = (
            cache.hidden[prev_rows[: len(rows)]],
            cache.cell[prev_rows[: len(rows)]],
        )
    d_gates = np.zeros_like(cache.gates)
    d_hidden_next, d_cell_next = np.zeros(
        (2, len(cache.steps[0]), _HIDDEN), cache.cell.dtype
    )
    for rows in reversed(cache.steps):
        activations = cache.gates[rows]
        tanh_cell = np.tanh(cache.cell[rows])
        active = slice(len(rows))
        input_gate, forget_gate, output_gate, candidate = activations.reshape(
            -1, 4, _HIDDEN
        ).swapaxes(0, 1)
        d_hidden = d_output[rows] + d_hidden_next[active]
        d_cell = d_cell_next[active] + d_hidden * output_gate * (1 - tanh_cell**2)
        d_activations = [
            d_cell * (2 * candidate - 1),
            d_cell * prev_cell[rows],
            d_hidden * tanh_cell,
            2 * d_cell * input_gate,
        ]
        d_gates[rows] = d_step_gates = (
            np.hstack(d_activations) * activations * (1 - activations)
        )
        d_hidden_next[active], d_cell_next[active] = (
            d_step_gates @ recurrent_weights.T,
            d_cell * forget_gate,
        )
    return d_gates, prev_hidden
