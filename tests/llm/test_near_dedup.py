import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import near_dedup, probminhash, queries, selection
from playmart.llm.words import GOLDEN_GAMMA, mix64
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def weights_of(text: str) -> dict[tuple, float]:
    words = text.encode().lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(left: dict, right: dict) -> float:
    if not (shared := left.keys() & right.keys()):
        return 0.0
    weight_pair_counts = Counter(
        (left.get(shingle, 0), right.get(shingle, 0))
        for shingle in left.keys() | right.keys()
    )
    return sum(
        1
        / sum(
            n * max(x / left[i], y / right[i])
            for (x, y), n in weight_pair_counts.items()
        )
        for i in shared
    )


BASE_TEXT = random_text(1, 150)
REPEATED_PHRASE = " la li lu le lo lax"
TEXTS = [
    BASE_TEXT,
    BASE_TEXT.upper(),
    apply_random_edits(BASE_TEXT, 3, 1),
    BASE_TEXT + REPEATED_PHRASE * 9,
    BASE_TEXT + REPEATED_PHRASE * 2,
    random_text(2, 3000),
]
TEXTS += ["", "a b", "b a"]


def test_probability_jaccard_and_upper_bounds_match_reference():
    shingles = probminhash.build_shingles(pa.array(TEXTS), 5)
    indices = np.arange(len(TEXTS))
    bounds = probminhash.similarity_upper_bounds(shingles, indices, indices)
    for left, right in combinations(indices, 2):
        expected = reference_probability_jaccard(
            weights_of(TEXTS[left]), weights_of(TEXTS[right])
        )
        assert probminhash.probability_jaccard(shingles, left, right) == pytest.approx(
            expected
        )
        assert expected - 1e-12 <= bounds[left, right] <= expected + 0.1


def test_early_termination_does_not_change_signatures():
    shingles = probminhash.build_shingles(pa.array(TEXTS[:5] + TEXTS[6:]), 5)
    num_registers = 16
    for text_index, signature in enumerate(
        probminhash.compute_signatures(shingles, num_registers)
    ):
        text_slice = slice(*shingles.offsets[text_index : text_index + 2])
        seeds = mix64(shingles.hashes[text_slice] + GOLDEN_GAMMA)
        gaps, registers = probminhash.sample_arrivals(
            seeds, np.arange(1000), num_registers
        )
        arrival_times = np.cumsum(gaps / shingles.weights[text_slice], axis=0)
        earliest_indices = [
            np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
            for register in range(num_registers)
        ]
        assert signature.tolist() == seeds[earliest_indices].tolist()


def test_signatures_estimate_similarity_and_are_independent_of_batching():
    shingles = probminhash.build_shingles(pa.array(TEXTS), 5)
    signatures = probminhash.compute_signatures(shingles, 8192)
    for left, right in combinations(range(len(TEXTS)), 2):
        expected = probminhash.probability_jaccard(shingles, left, right)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            expected, abs=0.02
        )
    assert (
        probminhash.compute_signatures(
            probminhash.build_shingles(pa.array(TEXTS[3:4]), 5), 8192
        )
        == signatures[3]
    ).all()


@pytest.mark.parametrize("as_if_large", [False, True])
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(near_dedup, "TILE_BYTES", 60_000)
        monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 0)
    edit_chain = [random_text(3, 200)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    # These variants collide in the same LSH buckets but mostly stay below the threshold; some also get a near duplicate.
    variants = [
        apply_random_edits(BASE_TEXT, 2 + seed % 2, seed) for seed in range(100)
    ]
    near_duplicates = [
        apply_random_edits(text, 1, seed)
        for seed, text in enumerate(variants[::7], 500)
    ]
    shared_suffix_texts = [
        f"{random_text(seed, 25)} {random_text(4, 100)}" for seed in range(100, 130)
    ]
    texts = Random(0).sample(
        all_texts := edit_chain
        + variants
        + near_duplicates
        + shared_suffix_texts
        + [random_text(5, 80)] * 40,
        len(all_texts),
    )

    cluster_ids, weights = list(range(len(texts))), list(map(weights_of, texts))
    for left, right in combinations(range(len(texts)), 2):
        if (
            cluster_ids[left] != cluster_ids[right]
            and reference_probability_jaccard(weights[left], weights[right])
            >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    clusters_df = near_dedup.cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert sorted(rows(clusters_df)) == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert 40 < len(set(cluster_ids)) < 140


def test_clustering_handles_skew_from_one_large_cluster(spark):
    """A third of the rows are near duplicates of one text, so enumerating their pairs would produce 50 million rows."""
    text_expr = f"IF(id % 3 = 0, concat('{BASE_TEXT} ', id), concat('only ', id, ' has these ', id, ' words')) AS text"
    clusters_df = near_dedup.cluster_near_duplicates(
        spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    )
    assert (
        clusters_df.filter("class_id = IF(doc_id % 3 = 0, 0, doc_id)").count() == 30_000
    )


def test_duplicate_rows_are_verified_once(spark):
    duplicate_ids_df = spark.range(70_001).selectExpr("IF(id = 0, 1, 2) AS doc_id")
    docs_df = duplicate_ids_df.selectExpr(
        "doc_id", "concat('a b c d e f g h i j k l m n o p ', doc_id) AS text"
    )
    assert rows(
        near_dedup.cluster_near_duplicates(docs_df).groupBy("class_id").count()
    ) == [(1, 70_001)]


def test_dedup_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (12, f"new start {LONG_TEXT}")])
    )
    deduplicated_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in rows(deduplicated_df)) == Counter(
        [1, 4, 6, None, None, -9, 2**63 - 1]
    )


def test_empty_corpus_returns_no_clusters(spark, empty_corpus):
    assert rows(queries.near_duplicates(spark, empty_corpus)) == []
