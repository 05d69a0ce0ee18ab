"""Approximate nearest neighbour search by inner product, using an index sharded by id.

Each shard has its own forest, so one task can build or search it in bounded memory, and dense regions of the vector
space cannot cause shard skew. Queries are sent to every shard in blocks, and the top results are merged per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from playmart.llm.projection_forest import Forest
from playmart.llm.tasks import prepare_session
from playmart.operators.ranking import top_per_group
from playmart.storage.scratch import materialize

QUERIES_PER_BLOCK = 4096

# Number of queries per block that are also run by brute force to calibrate a shard's search budget.
_PROBES = 64


@dataclass(frozen=True)
class ForestIndex:
    """Sharded index with one ``forests`` row per ``shard`` and ``dimensions``; write it as Parquet to persist it."""

    forests: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        shard_rows: int = 16_384,
        trees: int = 16,
        leaf_size: int = 64,
    ) -> ForestIndex:
        """Index every ``vec_id`` and ``embedding``; other columns are ignored.

        Both indexing and search skip rows whose id is null or whose vector is null, empty, zero, or has a null or
        non-finite component. For duplicate ids, the lexicographically smallest vector is used.
        """
        prepare_session(rows.sparkSession)

        def build_forest(shard):
            forest = Forest.grow(*_ids_and_vectors(shard), trees, leaf_size)
            return shard.select(["dimensions", "shard"])[:1].append_column(
                "forest", [[forest.to_bytes()]]
            )

        shards = _filter_valid_embeddings(rows).withColumn(
            "shard", _hash_bucket(math.ceil(rows.count() / shard_rows))
        )
        schema = "dimensions int, shard int, forest binary"
        return cls(
            materialize(
                shards.groupBy("dimensions", "shard").applyInArrow(build_forest, schema)
            )
        )

    def search(self, queries: DataFrame, count: int, recall: float = 0.95) -> DataFrame:
        """Return up to ``count`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Each shard's search budget is calibrated to reach ``recall`` on a sample of the queries; a recall of 1 uses
        brute force. Scores are exact, and ties are broken by the smaller id. Results exclude the query's own id and
        vectors of a different dimension.
        """
        prepare_session(queries.sparkSession)
        num_blocks = math.ceil(queries.count() / QUERIES_PER_BLOCK)
        num_shards = (self.forests.agg(F.max("shard")).first()[0] or 0) + 1
        replicated_queries = (
            _filter_valid_embeddings(queries)
            .withColumn("block", _hash_bucket(num_blocks))
            .withColumn("shard", _explode_buckets(num_shards))
        )
        replicated_forests = self.forests.withColumn(
            "block", _explode_buckets(num_blocks)
        )

        def search_tile(shard, block):
            return _search_shard(shard, block, count, recall)

        tile_key = ("dimensions", "shard", "block")
        tiles = replicated_forests.groupBy(*tile_key).cogroup(
            replicated_queries.groupBy(*tile_key)
        )
        candidates = tiles.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )
        top_k = top_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], count
        )
        return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact search results that also appear in the approximate results."""
    return exact.join(approximate, ["query_id", "vec_id"], "left_semi").count() / max(
        exact.count(), 1
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, recall: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if shard.num_rows and block.num_rows:
        forest = Forest.from_bytes(shard["forest"][0].as_py())
        ids, queries = _ids_and_vectors(block)
        probes = np.random.default_rng(0).permutation(len(ids))[:_PROBES]
        # Recall estimated from a small sample is noisy, so raise the target by one standard error.
        target = min(
            recall + math.sqrt(recall * (1 - recall) / (len(probes) * count)), 1
        )
        budget = (
            forest.budget_for(target, ids[probes], queries[probes], count)
            if recall < 1
            else None
        )
        for query_id, query in zip(ids, queries):
            rows, scores = forest.nearest(query_id, query, count, budget)
            results.append((np.full(len(rows), query_id), forest.ids[rows], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _filter_valid_embeddings(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid = typed.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return valid.withColumn("dimensions", size("embedding"))


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and one vector per id."""
    ids = rows["vec_id"].to_numpy()
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort([*vectors.T[::-1], ids])
    )
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, vectors[order[first_indices]]


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(num_buckets, 1))).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(max(num_buckets, 1) - 1)))
