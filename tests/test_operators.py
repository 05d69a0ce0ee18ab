"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    expr,
    lag,
    lead,
    levenshtein,
    row_number,
    struct,
    to_json,
)

from playmart.operators import edit_distance as near
from playmart.operators import graphs, overlap, sequences
from playmart.operators.days import with_adjacent_days
from playmart.operators.edit_distance import candidate_pairs, fuzzy_join
from playmart.operators.graphs import connected_components, page_rank
from playmart.operators.overlap import find_co_occurring_pairs, find_similar_sets
from playmart.operators.ranking import add_row_number
from playmart.operators.sequences import Timeline
from tests.support import assert_tables_equal, make_df, rows


@pytest.fixture(params=["no group sliced", "large groups sliced", "all groups sliced"])
def large_group(request, monkeypatch) -> int:
    monkeypatch.setattr(sequences, "MAX_LISTED_GROUPS", 3)
    monkeypatch.setattr(sequences, "SLICE_ROWS", 100)
    return {
        "no group sliced": 10_000,
        "large groups sliced": 50,
        "all groups sliced": 0,
    }[request.param]


@pytest.mark.parametrize("slice_millis", [1, 7, 10_000])
def test_sliced_timeline_matches_window_functions(spark, slice_millis, large_group):
    rng = random.Random(slice_millis)
    keys = [rng.choice([1, 1, 1, rng.randrange(30)]) for _ in range(250)]
    events = [(key, rng.randrange(-60, 60), rng.choice([None, 1, 2])) for key in keys]
    input_df, deduped_df = (
        make_df(spark, "key ts tie", records) for records in (events, set(events))
    )
    timeline = Timeline(
        ["key"], ties=["tie"], slice_millis=slice_millis, large_group=large_group
    )
    cols = ["ts", "tie"]
    window = Window.partitionBy("key").orderBy("ts", "tie")
    leads = [lead(struct(cols), offset).over(window) for offset in (1, 2, 3)]
    previous = lag(struct(cols)).over(window)
    following = array_compact(array(leads))
    assert_tables_equal(
        as_json(timeline.with_next(input_df, cols)), as_json(deduped_df, next=leads[0])
    )
    assert_tables_equal(
        as_json(timeline.with_previous(input_df, cols)),
        as_json(deduped_df, previous=previous),
    )
    assert_tables_equal(
        as_json(timeline.with_following(input_df, cols, 3)),
        as_json(deduped_df, following=following),
    )
    assert_tables_equal(
        as_json(timeline.with_position(deduped_df, "place")),
        as_json(deduped_df, place=row_number().over(window)),
    )


def test_timeline_deduplicates_rows_and_keeps_max_value(spark, large_group):
    input_df = make_df(
        spark,
        "key ts value",
        [(1, ts, value) for ts in (5, 9) for value in (None, ts, 1)] * 10,
    )
    result_df = Timeline(["key"], large_group=large_group).with_next(
        input_df, ["value"]
    )
    assert sorted(rows(result_df.select("value", "next.value"))) == [(5, 9), (9, None)]


def as_json(df, **extra_columns):
    return df.withColumns(extra_columns).select(to_json(struct("*")).alias("row"))


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    input_df = spark.range(5000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, NULL, id % 11) AS coarse", "id"
    )
    numbered = sorted(
        rows(
            add_row_number(input_df, "n", ["coarse", desc("id")], first=5).select(
                "n", "coarse", "id"
            )
        )
    )
    assert [row[0] for row in numbered] == list(range(5, 5005))
    assert numbered == sorted(
        numbered, key=lambda row: (-1 if row[1] is None else row[1], -row[2])
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (-1, -1),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted(
        rows(connected_components(make_df(spark, "one other", edges + edges[:50])))
    ) == sorted(expected)


@pytest.mark.parametrize("iterations", [0, 1, 7])
@pytest.mark.parametrize("hub_edges", [1, 1_000], ids=["with hubs", "without hubs"])
def test_page_rank_matches_reference_implementation(
    spark, monkeypatch, iterations, hub_edges
):
    monkeypatch.setattr(graphs, "HUB_EDGES", hub_edges)
    monkeypatch.setattr(graphs, "ITERATIONS_PER_JOB", 2)
    weights = {(0, 1): 3, (0, 2): 1, (1, 2): 1, (2, 0): 2, (2, 3): 2, (5, 3): 1}
    nodes = range(6)
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 6)
    for _ in range(iterations):
        transition_probs = {
            (a, b): weights.get((a, b), 0) / out_weights[a] if out_weights[a] else 1 / 6
            for a in nodes
            for b in nodes
        }
        scores = {
            b: 0.15 / 6 + 0.85 * sum(scores[a] * transition_probs[a, b] for a in nodes)
            for b in nodes
        }
    edges_df = make_df(
        spark,
        "source target weight",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    result_df = page_rank(
        make_df(spark, "node", zip(nodes)), edges_df, iterations, 0.85
    )
    assert dict(rows(result_df)) == pytest.approx(scores, rel=1e-12)


def edit_distance(one: str, other: str) -> int:
    previous = list(range(len(other) + 1))
    for row, char in enumerate(one, 1):
        current = [row]
        for column, other_char in enumerate(other, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (char != other_char),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize(
    "limit, pairs_per_text", [(0, 16), (1, 16), (2, 16), (3, 16), (2, 2)]
)
def test_fuzzy_join_finds_all_pairs_within_edit_distance(
    spark, monkeypatch, limit, pairs_per_text
):
    monkeypatch.setattr(near, "PAIRS_PER_TEXT", pairs_per_text)
    rng = random.Random(limit)
    left, right = (
        {
            (rng.randrange(2), "".join(rng.choices("ab🎶", k=rng.randrange(10))))
            for _ in range(250)
        }
        for _ in range(2)
    )
    distances = (
        (key, a, b, edit_distance(a, b))
        for key, a in left
        for right_key, b in right
        if key == right_key
    )
    right_df = make_df(spark, "key text", right).withColumn("found", col("text"))
    result_df = fuzzy_join(
        make_df(spark, "key text", left), right_df, ["key"], "text", limit
    )
    assert set(rows(result_df)) == {pair for pair in distances if pair[-1] <= limit}


def test_fuzzy_join_matches_templated_titles_without_comparing_all_pairs(spark):
    rng = random.Random(3)

    def add_typos(title: str) -> str:
        for _ in range(2):
            index = rng.randrange(len(title))
            title = (
                title[:index]
                + rng.choice(["", "#"])
                + title[index + rng.randrange(2) :]
            )
        return title

    themes = ("".join(rng.choices("abcdefghijklmnop", k=18)) for _ in range(1000))
    titles = [
        f"Variations for Orchestra on a Theme by {theme}, First Movement"
        for theme in themes
    ]
    left_df = make_df(spark, "meant text", enumerate(map(add_typos, titles)))
    right_df = make_df(spark, "found text", enumerate(titles))
    result_df = fuzzy_join(left_df, right_df, [], "text", 2).select("meant", "found")
    assert set(rows(result_df)) == {
        (title_id, title_id) for title_id in range(len(titles))
    }
    assert candidate_pairs(left_df, right_df, [], "text", 2).count() < 10 * len(titles)


def test_candidate_pairs_matches_numbered_titles_without_comparing_all_pairs(spark):
    rng = random.Random(4)
    left, right = (
        ["track " + "".join(rng.choices("0123456789", k=6)) for _ in range(1000)]
        for _ in range(2)
    )
    input_dfs = make_df(spark, "text", zip(left)), make_df(
        spark, "text found", zip(right, right)
    )
    candidates_df = candidate_pairs(*input_dfs, [], "text", 2)
    all_pairs_df = input_dfs[0].crossJoin(input_dfs[1].select("found"))
    assert candidates_df.count() < len(left) * len(right) / 10
    is_match = levenshtein("text", "found") <= 2
    assert_tables_equal(
        candidates_df.filter(is_match).select("text", "found").distinct(),
        all_pairs_df.filter(is_match).distinct(),
    )


@pytest.mark.parametrize("min_shared, tile_size", [(3, 4), (3, 1000), (1, 4), (2, 9)])
def test_co_occurrence_counts_are_exact_for_any_group_size(
    spark, min_shared, tile_size
):
    rng = random.Random(5)
    groups = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 6, 12, 35])))
        for _ in range(25)
    ]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    item_counts = Counter(item for group in groups for item in group)
    members_df = make_df(
        spark,
        "basket item",
        [(basket, item) for basket, group in enumerate(groups) for item in group],
    )
    assert sorted(
        rows(
            find_co_occurring_pairs(
                members_df, ["basket"], "item", min_shared, tile_size
            )
        )
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    )


def test_co_occurrence_avoids_quadratic_blowup_on_large_groups(spark):
    """Generating all pairs in either of the two large groups would produce five billion rows."""
    members_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1, -2, id div 2)) AS basket"
    )
    pairs_df = find_co_occurring_pairs(members_df, ["basket"], "item", 3)
    assert rows(pairs_df.groupBy(expr("item_b - item_a"), "shared").count()) == [
        (1, 3, 50_000)
    ]


@pytest.mark.parametrize(
    "threshold, tile_size", [(0.5, 256), (0.5, 5), (0.3, 16), (0.8, 16)]
)
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(
    spark, threshold, tile_size
):
    rng = random.Random(9)
    sets = [
        {
            0,
            *rng.sample(range(14), rng.randrange(12)),
            *rng.sample(range(999), rng.randrange(2)),
        }
        for _ in range(120)
    ]
    members_df = make_df(
        spark,
        "owner token",
        [(owner, token) for owner, tokens in enumerate(sets) for token in tokens],
    )
    scored_pairs = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 3
    ]
    result_df = find_similar_sets(members_df, threshold, 3, tile_size)
    assert sorted(rows(result_df)) == [
        pair for pair in scored_pairs if pair[3] >= threshold
    ]


def test_small_sets_of_frequent_tokens_produce_few_candidate_pairs(spark):
    rng = random.Random(2)
    members = [
        (owner, token) for owner in range(1000) for token in rng.sample(range(100), 5)
    ]
    ranked_df = overlap.rank_tokens(make_df(spark, "owner token", members), 5)
    assert overlap.find_candidate_pairs(ranked_df, 0.5).isEmpty()
    assert (
        overlap.find_small_set_candidate_pairs(
            overlap.build_token_lists(ranked_df, 0.5), 0.5
        ).count()
        < 3000
    )


def test_adjacent_days_outside_valid_range_map_to_null_partition():
    first = date(2000, 1, 1)
    second = date(2000, 1, 2)
    last = date(2099, 12, 31)
    assert with_adjacent_days({first}) == {None, first, second} and with_adjacent_days(
        {None}
    ) == {None, first, last}
