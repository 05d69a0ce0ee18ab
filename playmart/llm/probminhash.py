"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018), and
Ertl, "ProbMinHash" (2020). For texts with no repeated shingles, the similarity equals the ordinary Jaccard index.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playmart.llm.words import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
    split_words,
)

# Approximate number of Poisson arrivals sampled per iteration.
_ARRIVALS_PER_STEP = 1 << 16

# Maximum number of cells in each dense text-by-shingle matrix used for batch comparison.
_CELLS_PER_STRIP = 1 << 20


class Shingles(NamedTuple):
    """Distinct shingles per text. Those of text ``t`` are at ``offsets[t]:offsets[t + 1]``, which is never empty.

    A shingle's weight is ``1 + log(count)``, so a single repeated phrase does not dominate the similarity.
    """

    hashes: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a seeded 64-bit fingerprint per text, computed only from its shingles and their counts."""
        count_hashes = mix64(
            mix64(self.hashes + np.uint64(seed << 48)) + self.counts.astype(np.uint64)
        )
        return np.add.reduceat(count_hashes, self.offsets[:-1]).view(np.int64)


def build_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` words for up to 65,536 texts. A shorter or empty text yields a single shingle."""
    words = split_words(texts)
    starts = lengths_to_offsets(np.maximum(words.per_text, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[
        np.repeat(starts[:-1], words.per_text) + positions_within_runs(words.per_text)
    ] = words.hashes()
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded[position : position + len(rolling_hashes)]
        )

    num_shingles = np.diff(starts) - width + 1
    text_index = np.repeat(np.arange(len(texts), dtype=np.uint64), num_shingles)
    hashes = (
        mix64(
            rolling_hashes[
                np.repeat(starts[:-1], num_shingles)
                + positions_within_runs(num_shingles)
            ]
        )
        >> 16
    )
    keys, counts = np.unique(text_index << 48 | hashes, return_counts=True)
    offsets = np.searchsorted(keys >> 48, np.arange(len(texts) + 1, dtype=np.uint64))
    return Shingles(
        keys & np.uint64((1 << 48) - 1), counts, 1 + np.log(counts), offsets
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the earliest shingle to arrive in each of ``size`` registers.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed, and each arrival goes to a
    random register. Two texts match in a register with probability equal to their similarity. Sampling for a shingle
    stops once its arrival time passes the maximum over its text's registers, so a text costs about
    ``size * log(size)`` arrivals plus one per shingle, rather than ``size`` per shingle.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * size, np.inf)
    signatures = np.zeros(num_texts * size, np.uint64)
    text_index = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))
    seeds = mix64(shingles.hashes + GOLDEN_GAMMA)
    weights = shingles.weights
    last_times, num_sampled = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = min(max(_ARRIVALS_PER_STEP // len(seeds), 1), size)
        waiting_times, registers = sample_arrivals(
            seeds, np.arange(num_sampled, num_sampled + batch_size), size
        )
        times = waiting_times / weights
        for row in times:
            row += last_times
            last_times = row
        cells = (registers + text_index * size).ravel()
        times = times.ravel()
        np.minimum.at(min_times, cells, times)
        min_indices = np.flatnonzero(min_times[cells] == times)
        signatures[cells[min_indices]] = seeds[min_indices % len(seeds)]

        active = np.flatnonzero(
            last_times < min_times.reshape(num_texts, size).max(axis=1)[text_index]
        )
        text_index = text_index[active]
        seeds = seeds[active]
        weights = weights[active]
        last_times = last_times[active]
        num_sampled += batch_size
    return signatures.reshape(num_texts, size)


def sample_arrivals(
    seeds: np.ndarray, arrival_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the exponential waiting time and register for the given arrivals (rows) of each process (columns)."""
    random_bits = mix64(
        seeds + (arrival_indices.astype(np.uint64) * GOLDEN_GAMMA)[:, None]
    )
    uniform = ((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)
    return -np.log(uniform), ((random_bits & 0xFFFFFF).view(np.int64) * size) >> 24


def band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band with a different hash function."""
    multipliers = (
        mix64(np.arange(signatures.shape[1], dtype=np.uint64) + GOLDEN_GAMMA) | 1
    )
    return (
        (signatures * multipliers)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Return two texts' similarity: the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]).

    Here j ranges over all shingles. When sorted by x / y, the y term is the maximum up to i, and the x term after it.
    """
    left_slice, right_slice = (
        slice(*shingles.offsets[text_index : text_index + 2])
        for text_index in (left, right)
    )
    _, left_indices, right_indices = np.intersect1d(
        shingles.hashes[left_slice],
        shingles.hashes[right_slice],
        True,
        return_indices=True,
    )
    x = shingles.weights[left_slice][left_indices]
    y = shingles.weights[right_slice][right_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = shingles.weights[left_slice].sum() - np.cumsum(x)
    y_prefix_sum = shingles.weights[right_slice].sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_upper_bounds(
    shingles: Shingles, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise similarity upper bounds between the texts in ``rows`` and ``columns`` using matrix products.

    If the shared shingles account for fractions a and b of the two texts' weights, the bound is 1 / (1/a + 1/b - 1).
    It is exact unless the shared shingles have different counts in the two texts.
    """
    num_texts = len(shingles.offsets) - 1
    text_index = np.repeat(np.arange(num_texts), np.diff(shingles.offsets))
    _, shingle_ids, doc_freq = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(doc_freq[shingle_ids] > 1)
    strip_ids, positions = np.divmod(
        np.cumsum(doc_freq > 1)[shingle_ids[shared]] - 1, _CELLS_PER_STRIP // num_texts
    )
    row_overlap, column_overlap = np.zeros((2, len(rows), len(columns)))
    for strip_id in range(strip_ids.max(initial=-1) + 1):
        in_strip = strip_ids == strip_id
        weights = np.zeros((num_texts, positions[in_strip].max() + 1))
        weights[text_index[shared[in_strip]], positions[in_strip]] = shingles.weights[
            shared[in_strip]
        ]
        row_overlap += weights[rows] @ np.sign(weights[columns]).T
        column_overlap += np.sign(weights[rows]) @ weights[columns].T
    totals = np.add.reduceat(shingles.weights, shingles.offsets[:-1])
    with np.errstate(divide="ignore"):
        return 1 / (
            totals[rows, None] / row_overlap + totals[columns] / column_overlap - 1
        )
