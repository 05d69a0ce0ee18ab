"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playmart.storage.scratch import materialize

# Maximum number of 8-byte row hashes to broadcast (about 100 MB per executor).
MAX_BROADCAST_HASHES = 2_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows whose key may be hot to a lookup that may be too large to broadcast.

    Spark still broadcasts a lookup that it finds to be small. Otherwise adaptive execution can split a hot
    key between tasks, but only if the join has shuffles of its own on both sides and nothing after it relies
    on its partitioning, which an aggregation on the same key, before or after, would undo. Joining on a hash
    of the key as well keeps the join's shuffles apart from theirs; the key must therefore have the same
    types on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_lane", key_hash).join(
        lookup.withColumn("_lane", key_hash), [*keys, "_lane"], how
    )
    return joined.drop("_lane")


def null_safe_anti_join(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows with no match in ``stored``, using null-safe equality on every column of ``rows``."""
    condition = " AND ".join(
        f"offered.`{name}` <=> stored.`{name}`" for name in rows.columns
    )
    return rows.alias("offered").join(
        stored.alias("stored"), expr(condition), "left_anti"
    )


def add_membership_flag(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Flag the rows that have a null-safe match on every column of ``keys``, which must be distinct."""
    lookup = keys.toDF(*(f"_key_{name}" for name in keys.columns)).withColumn(
        flag_col, lit(True)
    )
    joined = rows.join(
        lookup,
        [col(name).eqNullSafe(col(f"_key_{name}")) for name in keys.columns],
        "left",
    )
    return joined.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def prefilter_stored_rows(
    stored: DataFrame, rows: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Filter ``stored`` by row hash to possible matches for ``rows``, with no false negatives and few false positives.

    This avoids shuffling a large table to compare it with a small batch. If ``rows`` has too many hashes to
    broadcast, only the hashes are shuffled to find those present on both sides. If there are still too many,
    ``stored`` is returned unfiltered. ``rows`` should be cached, and is counted unless ``at_most`` bounds its size.
    """
    row_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in rows.schema)
    )
    hashes = rows.select(row_hash.alias("_hash"))
    if (rows.count() if at_most is None else at_most) > MAX_BROADCAST_HASHES:
        common_hashes = stored.select(row_hash.alias("_hash")).join(
            hashes.hint("merge"), "_hash", "left_semi"
        )
        hashes = materialize(common_hashes.distinct())
        if hashes.count() > MAX_BROADCAST_HASHES:
            return stored
    return stored.join(broadcast(hashes), row_hash == col("_hash"), "left_semi")


def salted_join(
    left: DataFrame, right: DataFrame, on: list[str], salt_factor: Column, salt_by: str
) -> DataFrame:
    """Inner join with a per-key salt factor: each left row gets one salt, and right rows are replicated to all."""
    num_salts = ceil(salt_factor)
    salted = left.withColumn("_tile", pmod(xxhash64(salt_by), num_salts))
    replicated = right.withColumn("_tile", explode(sequence(lit(0), num_salts - 1)))
    # The join has a high fan-out, so its input must not be coalesced into a few small partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(num_partitions, *on, "_tile")
        .join(replicated, [*on, "_tile"])
        .drop("_tile")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Embed a few constant rows, such as a report's fixed lines, in the query plan as a local relation."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(columns))
    )
