"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

A bucket holds the documents that share a band hash. Its candidate pairs are never materialized, regardless of size:

1. Documents with identical shingles are linked directly, and only one representative is processed further.
2. Each bucket member is compared with the bucket's leader. This resolves a group of true duplicates in linear time.
3. If a bucket still holds several clusters, members outside the largest are compared with all other members, so no
   edge is missed. This runs in tiles of bounded size, each of which returns only the edges that merge clusters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)

from playmart.llm import probminhash
from playmart.llm.corpus import doc_id
from playmart.llm.selection import Hint, join_hint, broadcast_if_small, select_kept_rows
from playmart.llm.tasks import Batches, map_slices, sanitize_text
from playmart.operators.graphs import connected_components
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

# Approximate size of each side of a tile, including a fixed overhead per text.
TILE_BYTES = 2 << 20
_TEXT_OVERHEAD_BYTES = 2048

_FINGERPRINT_COLUMNS = ["high_bits", "low_bits"]
_TILE_KEY = ["crowd", "y", "x"]
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle width and LSH parameters. With the defaults, banding misses one in 7,000 pairs
    exactly at the threshold, and one in four million at a similarity of 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 8


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster as ``class_id``, and a ``kept`` flag.

    Texts are linked if the probability Jaccard similarity of their weighted shingles reaches the threshold. A cluster
    is a connected component, identified by its smallest id, which is the document kept. Words are split on ASCII
    whitespace, and A-Z are lowercased.

    A text with fewer words than a shingle is linked only to texts with the same words; null, empty and blank texts
    form one cluster. Rows that share an id are one document, linked through any of their texts. Rows with a null id
    are not clustered and are always kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(doc_id(), sanitize_text())
    signatures = materialize(_add_signatures(texts, config))
    with_id = signatures.filter(col("doc_id").isNotNull())
    duplicates = materialize(_find_fingerprint_duplicates(with_id))
    members = materialize(
        _bucket_members(
            with_id.join(
                broadcast_if_small(duplicates),
                ["doc_id", *_FINGERPRINT_COLUMNS],
                "left_anti",
            )
        )
    )
    # The member count is an upper bound on the size of every id table derived from the members.
    hint = join_hint(members.count())
    candidates = materialize(
        texts.join(hint(members.select("doc_id")), "doc_id", "left_semi").distinct()
    )

    initial_roots = connected_components(
        _verify_candidate_edges(
            _leader_candidate_groups(members), candidates, config, hint
        )
    )
    extra_edges = _verify_candidate_edges(
        _unresolved_candidate_groups(members, initial_roots, hint),
        candidates,
        config,
        hint,
    )
    roots = connected_components(
        initial_roots.union(extra_edges).union(duplicates.select("doc_id", "original"))
    )

    clustered = lookup_join(
        signatures.select("doc_id"),
        broadcast_if_small(roots.toDF("doc_id", "root")),
        "doc_id",
    )
    return clustered.selectExpr(
        "doc_id", "coalesce(root, doc_id) AS class_id", "root IS NULL AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster (the smallest id) and all rows with a null id, preserving every column."""
    clusters = cluster_near_duplicates(docs, config).filter(col("doc_id").isNotNull())
    return select_kept_rows(
        docs, doc_id(), clusters.selectExpr("doc_id AS key", "kept")
    )


def _add_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingles = probminhash.build_shingles(batch["text"], config.shingle_words)
            signatures = probminhash.compute_signatures(
                shingles, config.bands * config.band_size
            )
            buckets = probminhash.band_hashes(signatures, config.bands).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                    + _TEXT_OVERHEAD_BYTES,
                    "high_bits": shingles.fingerprints(1),
                    "low_bits": shingles.fingerprints(2),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(0, len(buckets) + 1, config.bands), buckets
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, high_bits bigint, low_bits bigint, buckets array<bigint>"
    return map_slices(texts, hash_batches, schema)


def _find_fingerprint_duplicates(signatures: DataFrame) -> DataFrame:
    """Return the documents whose shingles are identical to those of a document with a smaller id, ``original``."""
    fingerprints = signatures.select("doc_id", *_FINGERPRINT_COLUMNS)
    groups = fingerprints.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    originals = materialize(groups.filter("original < last").drop("last"))
    return lookup_join(
        fingerprints, broadcast_if_small(originals), _FINGERPRINT_COLUMNS, "inner"
    ).filter("doc_id != original")


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``leader`` (the smallest id) for each member of a multi-document ``bucket``."""
    members = signatures.select("doc_id", "size", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets = materialize(buckets.filter("leader < last").drop("last"))
    return lookup_join(members, broadcast_if_small(shared_buckets), "bucket", "inner")


def _leader_candidate_groups(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "leader AS crowd",
        "doc_id",
        "size",
        "doc_id AS root",
        "doc_id = leader AS probing",
    )


def _unresolved_candidate_groups(
    members: DataFrame, roots: DataFrame, hint: Hint
) -> DataFrame:
    """Return candidate groups for buckets whose non-leaders span several clusters, keyed by the largest cluster."""
    non_leaders = lookup_join(
        members.filter("doc_id != leader"), hint(roots.toDF("doc_id", "root")), "doc_id"
    )
    non_leaders = materialize(
        non_leaders.selectExpr(
            "bucket", "doc_id", "size", "coalesce(root, doc_id) AS root"
        )
    )
    cluster_sizes = non_leaders.groupBy("bucket", "root").count()
    largest_cluster = F.min(struct(-col("count"), "root"))["root"]
    unresolved = (
        cluster_sizes.groupBy("bucket")
        .agg(largest_cluster.alias("crowd"), count("*").alias("classes"))
        .filter("classes > 1")
    )
    candidates = lookup_join(non_leaders, hint(unresolved), "bucket", "inner")
    return candidates.selectExpr(
        "crowd", "doc_id", "size", "root", "root != crowd AS probing"
    )


def _verify_candidate_edges(
    groups: DataFrame, texts: DataFrame, config: SimilarityConfig, hint: Hint
) -> DataFrame:
    """Return enough edges to connect each ``probing`` member of a group (``crowd``) to every similar member.

    Each group is a grid of tiles: probing members are hash-partitioned across rows, and all members across columns.
    """
    groups = materialize(groups.distinct())
    grids = groups.groupBy("crowd").agg(
        ceil(F.sum(when(col("probing"), col("size"))) / TILE_BYTES).alias("height"),
        ceil(F.sum("size") / TILE_BYTES).alias("width"),
    )
    id_hash = xxhash64("doc_id")
    assignments = lookup_join(groups, hint(grids), "crowd", "inner").withColumns(
        {
            "own_y": when(col("probing"), pmod(id_hash, "height")),
            "own_x": pmod(id_hash, "width"),
        }
    )
    with_text = lookup_join(texts, hint(assignments), "doc_id", "inner")
    tiles = with_text.withColumn(
        "y", expr("explode(sequence(0, height - 1))")
    ).withColumn(
        "x", expr("explode(IF(y = own_y, sequence(0, width - 1), array(own_x)))")
    )
    tile_members = tiles.selectExpr(
        *_TILE_KEY,
        "doc_id",
        "text",
        "root",
        "y <=> own_y AS in_row",
        "x = own_x AS in_column",
    )

    def verify_tile(tile):
        return _find_spanning_edges(tile, config)

    return tile_members.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, "one bigint, other bigint"
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the tile's similar pairs, skipping pairs that are already in the same cluster."""
    shingles = probminhash.build_shingles(
        tile["text"].combine_chunks(), config.shingle_words
    )
    rows = np.flatnonzero(tile["in_row"].to_numpy())
    columns = np.flatnonzero(tile["in_column"].to_numpy())
    threshold = config.threshold - _EPSILON
    clusters = tile["root"].to_numpy().copy()
    edges = []
    for left, is_candidate in zip(
        rows, probminhash.similarity_upper_bounds(shingles, rows, columns) >= threshold
    ):
        candidates = columns[is_candidate]
        while len(candidates := candidates[clusters[candidates] != clusters[left]]):
            right, candidates = candidates[0], candidates[1:]
            if probminhash.probability_jaccard(shingles, left, right) >= threshold:
                clusters[clusters == clusters[right]] = clusters[left]
                edges.append((left, right))
    endpoints = tile["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})
