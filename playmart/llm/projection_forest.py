"""Random projection forest for maximum inner product search (MIPS) over one shard of vectors.

Vectors are augmented with an extra dimension that equalizes their norms, which reduces MIPS to angular nearest
neighbour search. Each node splits its points at the median of their projections onto the line between two random ones.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Index for one shard. ``ids`` holds ascending row ids; ``point_of`` maps each row into the unique ``points``.

    Trees use a binary heap layout: the root is 1, node ``n`` has children ``2n`` and ``2n + 1``, and leaves come last.
    """

    ids: np.ndarray
    point_of: np.ndarray
    points: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int
    ) -> Forest:
        """Build the forest, deduplicating vectors first so that duplicates cannot fill the leaves."""
        points, point_of = np.unique(vectors, axis=0, return_inverse=True)
        scaled = points / np.abs(points).max()
        norms = np.linalg.norm(scaled, axis=1)
        augmented = (
            np.column_stack([scaled, np.sqrt(norms.max() ** 2 - norms**2)])
            / norms.max()
        )
        augmented, depth = augmented.astype(np.float32), max(
            math.ceil(math.log2(len(points) / leaf_size)), 0
        )
        tree_arrays = zip(
            *(
                _build_tree(augmented, depth, np.random.default_rng(tree))
                for tree in range(trees)
            )
        )
        return cls(ids, point_of.ravel(), points, *map(np.stack, tree_arrays))

    @classmethod
    def from_bytes(cls, content: bytes) -> Forest:
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, max_leaves: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the indices and exact scores of the top ``k`` rows in the ``max_leaves`` highest-priority leaves.

        Falls back to brute force if ``max_leaves`` is None or those leaves hold too few candidates. The query's own
        row is excluded, and ties are broken by the smaller id.
        """
        is_candidate = np.zeros(len(self.points), bool)
        if max_leaves is not None:
            is_candidate[
                self._points_in(
                    list(islice(self._leaves_by_promise(query), max_leaves))
                )
            ] = True
        candidates = (
            np.flatnonzero(is_candidate)
            if is_candidate.sum() > k
            else np.arange(len(self.points))
        )
        if len(candidates) > 2 * k:
            approx_scores = self.points.take(candidates, axis=0) @ query
            candidates = candidates[
                approx_scores >= np.partition(approx_scores, -2 * k)[-2 * k]
            ]
        # Sum left to right so that scores are identical across shards and machines.
        scores = np.full(len(self.points), np.nan)
        scores[candidates] = np.cumsum(self.points[candidates] * query, axis=1)[:, -1]
        scores = scores[self.point_of]
        rows = np.flatnonzero(~np.isnan(scores) & (self.ids != query_id))
        rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
        return rows, scores[rows]

    def budget_for(
        self, recall: float, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> int:
        """Return the minimum number of leaves these queries must visit to reach ``recall`` relative to brute force."""
        leaves_needed = [1]
        for query_id, query in zip(query_ids, queries):
            missing = np.zeros(len(self.points), bool)
            missing[self.point_of[self.nearest(query_id, query, k, None)[0]]] = True
            leaf_iter = self._leaves_by_promise(query)
            num_visited = 0
            while missing.any():
                candidates = self._points_in(list(islice(leaf_iter, 64)))
                leaves, offsets = np.nonzero(missing[candidates])
                _, first_idx = np.unique(candidates[leaves, offsets], return_index=True)
                leaves_needed.extend(num_visited + leaves[first_idx] + 1)
                missing[candidates], num_visited = False, num_visited + len(candidates)
        return int(np.quantile(leaves_needed, recall, method="higher"))

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, by ascending sum of squared margins of the splits crossed."""
        scaled = query / np.abs(query).max()
        margins = (
            self.normals @ (scaled / np.linalg.norm(scaled)).astype(np.float32)
            - self.thresholds
        ).tolist()
        num_trees, leaves_per_tree = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < leaves_per_tree:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * leaves_per_tree + node - leaves_per_tree

    def _points_in(self, leaves: list[int]) -> np.ndarray:
        return self.leaves.reshape(-1, self.leaves.shape[-1])[leaves]


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build one tree, splitting a whole level at a time. A few points are repeated to pad the leaves to equal size."""
    num_leaves, num_dims = 1 << depth, points.shape[1]
    members = np.resize(
        rng.permutation(len(points)),
        (1, num_leaves * math.ceil(len(points) / num_leaves)),
    )
    normals = np.zeros((num_leaves, num_dims), np.float32)
    thresholds = np.zeros(num_leaves, np.float32)
    for _ in range(depth):
        num_nodes, node_size = members.shape
        pivots = points[
            np.take_along_axis(
                members, rng.integers(node_size, size=(num_nodes, 2)), axis=1
            )
        ]
        directions = (
            pivots[:, 0]
            - pivots[:, 1]
            + 1e-6 * rng.standard_normal((num_nodes, num_dims), np.float32)
        )
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        projections = (points.take(members, axis=0) @ directions[:, :, None])[..., 0]
        order = np.argsort(projections, axis=1)
        middle_pair = np.take_along_axis(
            projections, order[:, node_size // 2 - 1 : node_size // 2 + 1], axis=1
        )
        normals[num_nodes : 2 * num_nodes], thresholds[num_nodes : 2 * num_nodes] = (
            directions,
            middle_pair.mean(axis=1),
        )
        members = np.take_along_axis(members, order, axis=1).reshape(2 * num_nodes, -1)
    # Drop the augmented dimension, which is always zero for queries.
    return normals[:, :-1], thresholds, members.astype(np.int32)
