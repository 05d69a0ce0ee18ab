"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so a plan only records how many bins use each combination of sizes. Plan
size and planning time depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """``copies`` bins that each hold items of these ``sizes``, largest first."""

    sizes: tuple[int, ...]
    copies: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack exactly the histogram's items, using provably optimal patterns first and best fit for the rest."""
    if not all(0 < size <= capacity for size in histogram):
        raise ValueError(f"Sizes must be between 1 and {capacity}")
    counts = np.array(
        [histogram.get(size, 0) for size in range(capacity + 1)], np.int64
    )
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining counts by size.

    A set dominates another if the other's items can be grouped so that each group fits in the place of one of its
    own. A set that dominates all others containing the same item can be fixed permanently (Martello and Toth, "Lower
    bounds and reduction procedures for the bin packing problem", 1990). Removing items only removes competing sets,
    so the pattern is repeated until one of its sizes runs out.
    """
    counts, patterns, prev_num_patterns = counts.copy(), [], -1
    while len(patterns) > prev_num_patterns:
        prev_num_patterns = len(patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (sizes := _find_dominating_set(size, counts)):
                copies = min(
                    int(counts[item_size]) // sizes.count(item_size)
                    for item_size in sizes
                )
                np.subtract.at(counts, list(sizes), copies)
                patterns.append(BinPattern(tuple(sorted(sizes, reverse=True)), copies))
    return patterns, counts


def _find_dominating_set(size: int, counts: np.ndarray) -> tuple[int, ...] | None:
    residual = len(counts) - 1 - size
    feasible_sizes = np.arange(residual + 1)
    # Sets have at most three items, so three items of each size are enough.
    items = np.repeat(
        feasible_sizes, np.minimum(counts[feasible_sizes] - (feasible_sizes == size), 3)
    )
    if not len(items):
        return (size,)
    largest = int(items[-1])
    if largest == residual:
        return size, largest
    if len(items) >= 3 and items[:3].sum() <= residual:
        return None

    # At most two more items fit. For each item, find the largest preceding item that it can pair with.
    pair_idx = (
        np.minimum(
            np.searchsorted(items, residual - items, "right"), np.arange(len(items))
        )
        - 1
    )
    if (items + items[pair_idx])[pair_idx >= 0].max(initial=0) <= largest:
        return size, largest
    if pair_idx[-1] >= 0 and items[pair_idx[-1]] == items[pair_idx.max()]:
        return size, largest, int(items[pair_idx[-1]])
    return None


def best_fit(counts: np.ndarray) -> list[BinPattern]:
    """Pack the items using best-fit decreasing, processing identical bins together."""
    capacity = len(counts) - 1
    by_residual: list[list[BinPattern]] = [[] for _ in range(capacity)] + [
        [BinPattern((), int(counts.sum()))]
    ]
    for size in np.flatnonzero(counts)[::-1].tolist():
        num_remaining, residual = int(counts[size]), size
        while num_remaining:
            while not by_residual[residual]:
                residual += 1
            pattern = by_residual[residual].pop()
            # Adding an item only makes a bin fuller, so it remains the best fit until it runs out of space.
            per_bin = min(residual // size, num_remaining)
            num_bins = min(pattern.copies, num_remaining // per_bin)
            by_residual[residual - per_bin * size].append(
                BinPattern(pattern.sizes + (size,) * per_bin, num_bins)
            )
            if num_bins < pattern.copies:
                by_residual[residual].append(
                    BinPattern(pattern.sizes, pattern.copies - num_bins)
                )
            num_remaining -= per_bin * num_bins
    return [pattern for patterns in by_residual[:capacity] for pattern in patterns]
