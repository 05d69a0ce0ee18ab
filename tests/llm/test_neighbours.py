import math

import numpy as np
import pytest

from playmart.llm import neighbours, queries
from playmart.llm.corpus import Corpus
from playmart.llm.neighbours import ForestIndex, compute_recall
from playmart.llm.projection_forest import Forest
from tests.llm.support import table
from tests.support import rows


def embeddings(spark, records):
    return spark.createDataFrame(table("embeddings", records))


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 24))[
        rng.integers(100, size=count)
    ] + 0.25 * rng.normal(size=(count, 24))
    return (points * rng.uniform(0.7, 1.3, (count, 1))).astype(np.float32).astype(float)


def brute_force_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[tuple]:
    scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
    top_k = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]
    return [
        (query_id, rank, vec_id, scores[vec_id]) for rank, vec_id in enumerate(top_k, 1)
    ]


def test_forest_reaches_high_recall_with_small_search_budget_on_clustered_data():
    vectors = make_clustered_vectors(16_000)
    ids = np.arange(16_000)
    forest = Forest.from_bytes(
        Forest.grow(ids, vectors, trees=16, leaf_size=32).to_bytes()
    )
    budget = forest.budget_for(0.96, ids[:64], vectors[:64], 10)
    hit_counts = [
        len(
            {
                vec_id
                for *_, vec_id, _ in brute_force_neighbours(vectors, query_id, 10)
            }.intersection(neighbour_ids.tolist())
        )
        for query_id in range(100, 200)
        for neighbour_ids in forest.nearest(query_id, vectors[query_id], 10, budget)[:1]
    ]
    assert np.mean(hit_counts) >= 9 and budget * 32 < len(vectors) / 5
    assert all(set(tree.ravel()) == set(ids) for tree in forest.leaves)


def test_search_across_shards_and_query_blocks_matches_brute_force(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 60)
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors))
    ForestIndex.build(embeddings_df, shard_rows=1000).forests.write.parquet(
        str(tmp_path / "index")
    )
    index = ForestIndex(spark.read.parquet(str(tmp_path / "index")))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    exact_df = index.search(queries_df, 20, recall=1)
    assert sorted(rows(exact_df)) == [
        row
        for query_id in range(0, 3000, 20)
        for row in brute_force_neighbours(vectors, query_id, 20)
    ]
    assert compute_recall(index.search(queries_df, 20), exact_df) >= 0.9


def test_search_meets_recall_target_on_unclustered_vectors(spark, large_data):
    vectors_by_id = dict(
        rows(Corpus(spark, large_data).embeddings().select("vec_id", "embedding"))
    )
    vectors = np.array([vectors_by_id[vec_id] for vec_id in range(len(vectors_by_id))])
    expected = {
        (row[0], *row[2:])
        for query_id in range(0, len(vectors), 20)
        for row in brute_force_neighbours(vectors, query_id, 20)
    }
    actual = rows(queries.nearest_vectors(spark, large_data).drop("rank"))
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_search_ignores_invalid_vectors_and_mismatched_dimensions(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [math.nan, 1], [1, -math.inf]]
    valid_rows = [
        (10, [3e38, 0]),
        (11, [-1, 1e-45]),
        (11, [5, 5]),
        (12, [1, 2, 3]),
        (13, [1, 1, 1]),
        (14, [7]),
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(invalid_vectors), (None, [1, 1]), *valid_rows]
    )
    large_negative_score = pytest.approx(-3e38)
    assert sorted(rows(ForestIndex.build(embeddings_df).search(embeddings_df, 5))) == [
        (10, 1, 11, large_negative_score),
        (11, 1, 10, large_negative_score),
        (12, 1, 13, 6.0),
        (13, 1, 12, 6.0),
    ]


def test_search_breaks_ties_by_smaller_id_and_deduplicates_rows(
    spark, odd_corpus, empty_corpus
):
    assert sorted(rows(queries.nearest_vectors(spark, odd_corpus))) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
    ]
    assert rows(queries.nearest_vectors(spark, empty_corpus)) == []
