"""Iterative graph algorithms built from joins and aggregations. No step collects a node's adjacency list."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, least, lit

from playmart.operators.joins import lookup_join, union_all
from playmart.storage.scratch import iterate, materialize

# Number of PageRank iterations batched into one job, sharing a single shuffle of the edges.
ITERATIONS_PER_JOB = 5

# A node with an out-degree above this is a hub, whose edges must be split across tasks to avoid skew.
HUB_EDGES = 1_000_000

# Maximum edge list size at which the minimum-neighbour lookup is broadcast instead of shuffled.
MAX_BROADCAST_BYTES = 32 << 20

Hint = Callable[[DataFrame], DataFrame]


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``node_pairs`` is a two-column edge list. Edges are rewritten until every component is a star, which takes
    a number of iterations logarithmic in the length of the longest path. See Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014).
    """
    oriented = node_pairs.select(
        greatest(*node_pairs.columns).alias("high"),
        least(*node_pairs.columns).alias("low"),
    )
    edges = iterate(
        oriented.filter("high != low").distinct(),
        _star_contraction_step,
        _is_star_forest,
    )
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_smaller)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("has_smaller").alias("has_smaller")
    )
    return degrees.filter("has_smaller AND degree > 1").isEmpty()


def _star_contraction_step(edges: DataFrame) -> DataFrame:
    [size_bytes] = edges.selectExpr(
        "sum(16 + octet_length(string(high)) + octet_length(string(low)))"
    ).first()
    apply_hint = broadcast if size_bytes <= MAX_BROADCAST_BYTES else lambda df: df
    return _small_star(_large_star(edges, apply_hint), apply_hint)


def _large_star(edges: DataFrame, apply_hint: Hint) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup_join(edges, apply_hint(min_neighbours), "low").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame, apply_hint: Hint) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = lookup_join(edges, apply_hint(min_neighbours), "high", "inner")
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a weighted PageRank ``score`` to ``nodes``, running a fixed number of iterations from uniform scores.

    ``nodes`` has a unique ``node`` column; ``edges`` has ``source``, ``target`` and ``weight``. Dangling nodes
    (those without outgoing edges) distribute their score uniformly over all nodes.

    Each iteration gives all nodes the same base score: an equal share of whatever part of the total mass of 1
    was not propagated along an edge. A score is therefore a weighted sum of the flow reaching the node over
    paths of length 1, 2, 3... when every node emits 1, with the earlier base scores as weights. Each hop is a
    plain join and sum with no global aggregate; the base scores are computed once, at the end.
    """
    edges = materialize(edges.withColumnRenamed("source", "node"))
    totals = edges.groupBy("node").agg(
        F.sum("weight").alias("total"), count("*").alias("degree")
    )
    has_hub = not totals.filter(col("degree") > HUB_EDGES).isEmpty()
    share = (damping * col("weight") / col("total")).alias("share")
    transitions = materialize(
        lookup_join(edges, totals, "node").select("node", "target", share)
    )

    flow_batches = [nodes.selectExpr("node", "0 AS length", "1d AS flow")]
    for batch_start in range(0, iterations, ITERATIONS_PER_JOB):
        path_lengths = range(
            batch_start + 1, min(batch_start + ITERATIONS_PER_JOB, iterations) + 1
        )
        latest_flows = flow_batches[-1].filter(col("length") == batch_start)
        flow_batches.append(
            materialize(
                union_all(
                    _propagate_flows(transitions, latest_flows, path_lengths, has_hub)
                )
            )
        )
    flows = union_all(flow_batches)

    # Collects only one row per path length.
    flow_by_length = dict(flows.groupBy("length").sum("flow").collect())
    base_scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * flow_by_length.get(length, 0.0)
            for length, base in enumerate(base_scores, 1)
        )
        base_scores.insert(0, (1 - propagated_mass) / flow_by_length.get(0, 1.0))
    scores = flows.groupBy("node").agg(
        F.sum(lit(base_scores)[col("length")] * col("flow")).alias("score")
    )
    return nodes.join(scores, "node").select(*nodes.columns, "score")


def _propagate_flows(
    transitions: DataFrame, flows: DataFrame, path_lengths: range, has_hub: bool
) -> Iterator[DataFrame]:
    """Propagate the flows by one hop for each path length, yielding each result.

    Without a hub, the join reuses the partitioning of the previous aggregation, so each hop takes one shuffle.
    """
    # Add the null filters the joins would infer, so a hop's plan is identical wherever it is used and runs only once.
    transitions = transitions.filter("node IS NOT NULL AND target IS NOT NULL")
    for length in path_lengths:
        if has_hub:
            contributions = lookup_join(transitions, flows, "node", "inner")
        else:
            contributions = transitions.join(flows.hint("shuffle_hash"), "node")
        flows = (
            contributions.groupBy("target")
            .agg(expr("sum(flow * share)"))
            .toDF("node", "flow")
        )
        yield flows.withColumn("length", lit(length))
