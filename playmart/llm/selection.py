"""Filtering and sampling helpers that minimize shuffling of text data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, pmod, struct, xxhash64

from playmart.storage.scratch import materialize

# Row limit for broadcasting ids and hashes, which uses up to 100 MB per executor.
MAX_BROADCAST_KEYS = 1_000_000

Hint = Callable[[DataFrame], DataFrame]


def join_hint(at_most: int) -> Hint:
    """Return a broadcast hint if ``at_most`` fixed-width rows fit the limit, or a no-op that lets Spark decide."""
    return broadcast if at_most <= MAX_BROADCAST_KEYS else lambda df: df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Apply ``join_hint`` to a materialized DataFrame based on its row count."""
    return join_hint(df.count())(df)


def select_kept_rows(docs: DataFrame, key: Column, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per retained key. ``keep_flags`` holds ``key`` and ``kept`` for every row."""
    key_stats = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    keyed_df = docs.select(key.alias("key"), struct("*").alias("doc"))
    result = keyed_df.join(
        broadcast_if_small(affected_keys.select("key")), "key", "left_anti"
    )
    dup_keys = affected_keys.filter("kept").select("key")
    if not dup_keys.isEmpty():
        result = result.union(
            keyed_df.join(
                broadcast_if_small(dup_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return result.select("doc.*")


def in_hash_sample(key: str, fraction: float) -> Column:
    """Return a deterministic predicate that matches about ``fraction`` of a column's values."""
    return pmod(xxhash64(key), lit(1 << 40)) < fraction * (1 << 40)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic training sample with one row per key, capped at about ``size`` rows.

    Rows are filtered as they are read, so no task has to hold its own sample in memory.
    """
    return rows.filter(in_hash_sample(key, size / max(rows.count(), 1))).dropDuplicates(
        [key]
    )
