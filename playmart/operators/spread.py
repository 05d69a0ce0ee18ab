"""Repartitioning and salting helpers that balance row counts across tasks, regardless of volume or key skew.

Adaptive query execution measures compressed bytes. It only splits a hot key at hundreds of megabytes, which expand to
gigabytes during a sort or aggregation. Counting rows first costs one narrow scan and does not affect results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Target rows per task, and per salt bucket of a single key.
TASK_ROWS, LANE_ROWS = 250_000, 50_000

# DataFrames with an estimated stored size below this are not worth counting.
SMALL_BYTES = 8 << 20

# Maximum number of hot keys to salt. Any other key holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000

SALT = "_lane"


def is_small(rows: DataFrame) -> bool:
    """Check whether the file-based size estimate is below ``SMALL_BYTES``, without running a Spark job."""
    return (
        rows.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < SMALL_BYTES
    )


def count_unless_small(rows: DataFrame) -> int:
    """Return the row count, or 0 if the DataFrame is too small to be worth counting."""
    return 0 if is_small(rows) else rows.count()


def repartition_by_count(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition into enough partitions for ``count`` rows, ready for grouping on columns that include ``keys``.

    The input is returned unchanged if it fits in one task.
    """
    return (
        rows
        if count <= TASK_ROWS
        else rows.repartition(_num_partitions(rows, count), *keys)
    )


def sort_by_range(
    rows: DataFrame, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Sort into enough range partitions for ``count`` rows. If they fit in one task, Spark picks the number."""
    partition_args = [_num_partitions(rows, count)] if count > TASK_ROWS else []
    return rows.repartitionByRange(*partition_args, *order).sortWithinPartitions(*order)


def _num_partitions(rows: DataFrame, count: int) -> int:
    # Use at least the session's shuffle partitions; with fewer, a downstream join would shuffle again.
    return max(
        count // TASK_ROWS + 1,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


@dataclass(frozen=True)
class SkewProfile:
    """Skew statistics for ``keys``: the total row ``count``, and the salt count per hot key hash in ``lanes``."""

    keys: Sequence[str]
    count: int
    lanes: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> SkewProfile:
        """Build a profile by counting rows per key. Small inputs get an empty profile."""
        if is_small(rows):
            return cls(keys, 0, {})
        counts = rows.groupBy(xxhash64(*keys).alias("key")).count()
        labeled = counts.withColumn("key", when(col("count") > LANE_ROWS, col("key")))
        sizes = labeled.rollup("key").agg(F.sum("count").alias("rows"))
        # Two rollup rows have a null key: the grand total and the subtotal of non-skewed keys.
        largest = sizes.orderBy(desc("rows")).limit(_MAX_HOT_KEYS + 2).collect()
        salt_counts = {
            key: size // LANE_ROWS + 1 for key, size in largest if key is not None
        }
        return cls(keys, largest[0]["rows"] if largest else 0, salt_counts)

    @property
    def fits_one_task(self) -> bool:
        return self.count <= TASK_ROWS

    @property
    def on(self) -> list[str]:
        return [*self.keys, SALT]

    def in_one_lane(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values. Identical rows get the same salt."""
        num_salts = self._lane_count()
        return rows.withColumn(
            SALT,
            when(num_salts > 1, pmod(F.hash(*rows.columns), num_salts)).otherwise(0),
        )

    def in_every_lane(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row for all of its key's salt values."""
        return lookup.withColumn(
            SALT, explode(sequence(lit(0), self._lane_count() - 1))
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Run a salted inner, left or anti join on the keys, spreading each hot key across tasks."""
        return (
            self.in_one_lane(rows)
            .join(self.in_every_lane(lookup), self.on, how)
            .drop(SALT)
        )

    def _lane_count(self) -> Column:
        if not self.lanes:
            return lit(1)
        key_hash = xxhash64(*self.keys)
        salt_counts = expr(
            f"map({', '.join(f'{hot_key}L, {num_salts}' for hot_key, num_salts in self.lanes.items())})"
        )
        return when(key_hash.isin(*self.lanes), salt_counts[key_hash]).otherwise(1)
