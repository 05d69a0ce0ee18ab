"""Exact set overlap and set similarity joins that avoid an all-pairs comparison.

Both use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Elements are ordered globally, with the most
expensive last. Two sets that share ``k`` elements must then share one outside the last ``k - 1`` of either set.
Those suffix elements never need to generate candidate pairs; they are only looked up to verify candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from playmart.operators.joins import lookup_join, salted_join
from playmart.operators.ranking import add_group_row_number, top_per_group
from playmart.storage.scratch import materialize

# Groups with more members than this are large: their self-join is skipped where possible and salted otherwise.
TILE_SIZE = 256

# Maximum tokens in a small set. Even its rarest token may be popular, so small sets are joined on token pairs.
SMALL_SET_SIZE = 12

# Keeps floating-point error from tightening a bound; the final filter uses the exact counts.
_EPSILON = 1e-9


def find_co_occurring_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_shared: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find pairs of items that co-occur in at least ``min_shared`` groups. ``members`` must be distinct.

    Returns ``item_a`` < ``item_b``, their ``shared`` group count, and per-item counts ``groups_a`` and ``groups_b``.
    Infrequent items are pruned first. Candidate generation skips each remaining item's ``min_shared - 1`` largest
    groups above ``tile_size``, which avoids a quadratic self-join on a very large group.
    """
    frequent = members.groupBy(item_col).count().filter(col("count") >= min_shared)
    items = materialize(frequent.withColumn("id", monotonically_increasing_id()))
    frequent_members = lookup_join(members, items, item_col, "inner").select(
        *group_cols, "id"
    )
    group_sizes = (
        frequent_members.groupBy(*group_cols)
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    with_sizes = materialize(
        lookup_join(frequent_members, group_sizes, group_cols, "inner")
    )

    def count_pairs(memberships: DataFrame) -> DataFrame:
        left, right = (memberships.withColumnRenamed("id", side) for side in "ab")
        pairs = salted_join(
            left, right, [*group_cols, "size"], col("size") / tile_size, "a"
        )
        return pairs.filter("a < b").groupBy("a", "b").agg(count("*").alias("shared"))

    large_groups = with_sizes.filter(col("size") > tile_size)
    if large_groups.isEmpty():
        pair_counts = count_pairs(with_sizes)
    else:
        skipped = top_per_group(
            large_groups, ["id"], [desc("size"), *group_cols], min_shared - 1
        ).select(*group_cols, "id")
        candidates = materialize(
            count_pairs(with_sizes.join(skipped, [*group_cols, "id"], "left_anti"))
        )
        pair_counts = _add_skipped_counts(candidates, skipped, large_groups, group_cols)

    frequent_pairs = pair_counts.filter(col("shared") >= min_shared)
    for side in "ab":
        item_lookup = items.select(
            col("id").alias(side), struct(item_col, "count").alias(f"about_{side}")
        )
        frequent_pairs = lookup_join(frequent_pairs, item_lookup, side, "inner")
    first = least("about_a", "about_b")
    second = greatest("about_a", "about_b")
    ordered = frequent_pairs.select(
        first[item_col], second[item_col], "shared", first["count"], second["count"]
    )
    return ordered.toDF("item_a", "item_b", "shared", "groups_a", "groups_b")


def find_similar_sets(
    members: DataFrame,
    min_jaccard: float,
    min_size: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find all set pairs with Jaccard similarity >= ``min_jaccard``, given distinct (``owner``, ``token``) rows.

    Returns ``owner_a`` < ``owner_b``, their ``shared`` token count and ``jaccard``. Sets are joined only on their
    rarest tokens, so a token present in every set generates no candidates. The size and positional filters follow
    Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    ranked = rank_tokens(members, min_size, tile_size)
    candidates = find_candidate_pairs(ranked, min_jaccard, tile_size).distinct()
    left_tokens = lookup_join(
        candidates, ranked.selectExpr("owner AS owner_a", "token"), "owner_a", "inner"
    )
    shared_tokens = left_tokens.join(
        ranked.selectExpr("owner AS owner_b", "token"),
        ["owner_b", "token"],
        "left_semi",
    )

    token_lists = materialize(build_token_lists(ranked, min_jaccard))
    small_set_pairs = find_small_set_candidate_pairs(
        token_lists, min_jaccard, tile_size
    ).distinct()
    for side in "ab":
        tokens = token_lists.selectExpr(
            f"owner AS owner_{side}", f"tokens AS tokens_{side}"
        )
        small_set_pairs = lookup_join(small_set_pairs, tokens, f"owner_{side}", "inner")
    small_set_pairs = small_set_pairs.select(
        *candidates.columns, size(array_intersect("tokens_a", "tokens_b"))
    )

    scored = (
        shared_tokens.groupBy(candidates.columns)
        .count()
        .union(small_set_pairs)
        .selectExpr(
            "least(owner_a, owner_b) AS owner_a",
            "greatest(owner_a, owner_b) AS owner_b",
            "count AS shared",
            "count / (size_a + size_b - count) AS jaccard",
        )
    )
    return scored.filter(col("jaccard") >= min_jaccard)


def rank_tokens(
    members: DataFrame, min_size: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Rank each set's shared tokens, adding the set ``size`` and the tokens ``remaining`` in rarest-first order."""
    set_sizes = (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    with_sizes = materialize(lookup_join(members, set_sizes, "owner", "inner"))
    token_counts = (
        with_sizes.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # A token's row number by descending frequency equals the length of its suffix in rarest-first order.
    frequency_key = -(
        col("holders") * tile_size + pmod(xxhash64("token"), lit(tile_size))
    )
    shared_tokens = lookup_join(with_sizes, token_counts, "token", "inner")
    return materialize(
        add_group_row_number(
            shared_tokens, "remaining", ["owner"], frequency_key, ["token"]
        )
    )


def find_candidate_pairs(
    ranked: DataFrame, min_jaccard: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find candidate pairs that share a prefix token, excluding those whose smaller side is a small set."""
    min_overlap = _min_overlap_fraction(min_jaccard)
    smaller = ranked.filter(
        (col("remaining") >= 2 * min_overlap * col("size"))
        & ~_is_small_set(min_jaccard)
    )
    larger = ranked.filter(col("remaining") >= (min_jaccard - _EPSILON) * col("size"))
    return _join_on_shared_tokens(smaller, larger, min_overlap, tile_size)


def build_token_lists(ranked: DataFrame, min_jaccard: float) -> DataFrame:
    """Collect ``tokens``, most frequent first, for each set that is small or could be similar to a small set."""
    sorted_tokens = array_sort(collect_list(struct("remaining", "token")))[
        "token"
    ].alias("tokens")
    return (
        ranked.filter(col("size") * (min_jaccard - _EPSILON) <= SMALL_SET_SIZE)
        .groupBy("owner", "size")
        .agg(sorted_tokens)
    )


def find_small_set_candidate_pairs(
    token_lists: DataFrame, min_jaccard: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find candidates whose smaller side is a small set, joining on token pairs that could be their rarest two shared."""
    min_overlap = _min_overlap_fraction(min_jaccard)
    # With the more frequent token at this position, the overlap is at most the tokens up to it plus the rarer one.
    exploded = token_lists.select("*", posexplode("tokens")).withColumn(
        "remaining", col("pos") + 2
    )
    exploded = exploded.filter(
        col("remaining") >= (min_jaccard - _EPSILON) * col("size")
    )
    token_pairs = exploded.withColumn(
        "rarer", explode(F.slice("tokens", "remaining", size("tokens")))
    )
    token_pairs = token_pairs.select(
        "owner", "size", "remaining", struct("col", "rarer").alias("token")
    )
    pair_counts = (
        token_pairs.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    larger = materialize(lookup_join(token_pairs, pair_counts, "token", "inner"))
    smaller = larger.filter(
        (col("remaining") >= 2 * min_overlap * col("size")) & _is_small_set(min_jaccard)
    )
    return _join_on_shared_tokens(smaller, larger, min_overlap, tile_size)


def _min_overlap_fraction(min_jaccard: float) -> float:
    """Return the minimum overlap of a similar pair, as a fraction of the sum of its set sizes."""
    return min_jaccard / (1 + min_jaccard) - _EPSILON


def _is_small_set(min_jaccard: float) -> Column:
    """Check whether a set is small, excluding sets that could reach ``min_jaccard`` with a single shared token."""
    return (col("size") <= SMALL_SET_SIZE) & (
        2 * _min_overlap_fraction(min_jaccard) * col("size") > 1
    )


def _join_on_shared_tokens(
    smaller: DataFrame, larger: DataFrame, min_overlap: float, tile_size: int
) -> DataFrame:
    a, b = (
        df.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in ("owner", "size", "remaining")}
        )
        for df, suffix in ((smaller, "a"), (larger, "b"))
    )
    return (
        salted_join(a, b, ["token", "holders"], col("holders") / tile_size, "owner_a")
        .filter("size_a < size_b OR (size_a = size_b AND owner_a < owner_b)")
        .filter(
            least("remaining_a", "remaining_b")
            >= min_overlap * (col("size_a") + col("size_b"))
        )
        .select("owner_a", "owner_b", "size_a", "size_b")
    )


def _add_skipped_counts(
    candidates: DataFrame,
    skipped: DataFrame,
    large_groups: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Add to each candidate pair's count the groups that contain both items but were skipped for either."""
    directed_pairs = candidates.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (id, other)"
    )
    shared_groups = lookup_join(
        lookup_join(directed_pairs, skipped, "id", "inner"),
        large_groups.select(*group_cols, col("id").alias("other")),
        [*group_cols, "other"],
        "left_semi",
    )
    skipped_counts = shared_groups.groupBy("a", "b").agg(
        count_distinct(*group_cols).alias("missed")
    )
    return candidates.join(skipped_counts, ["a", "b"], "left").selectExpr(
        "a", "b", "shared + coalesce(missed, 0) AS shared"
    )
