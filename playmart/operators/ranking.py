"""Per-group and global row numbering that avoids sorting a whole group or table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from playmart.operators.spread import sort_by_range
from playmart.storage.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based ``position``.

    Spark also applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)


def top_with_share(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreakers: Order,
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``value_col``, with their ``share`` of the group total."""
    totals = rows.groupBy(*group_cols).agg(F.sum(value_col).alias("_total"))
    top = top_per_group(rows, group_cols, [desc(value_col), *tiebreakers], n)
    return (
        top.join(totals, list(group_cols))
        .withColumn("share", col(value_col) / col("_total"))
        .drop("_total")
    )


def add_group_row_number(
    rows: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    bucket: Column,
    order: Order,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``bucket`` and then by ``order``.

    Only one bucket has to fit in a task: rows are numbered per bucket, then offset by the sizes of earlier buckets.
    """
    bucketed = rows.withColumn("_part", bucket)
    bucket_sizes = bucketed.groupBy(*group_cols, "_part").count()
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    )
    offsets = bucket_sizes.select(
        *group_cols, "_part", (running_total - col("count")).alias("_before")
    )
    position = col("_before") + row_number().over(
        Window.partitionBy(*group_cols, "_part").orderBy(*order)
    )
    return bucketed.join(offsets, [*group_cols, "_part"]).select(
        *rows.columns, position.alias(output_col)
    )


def add_row_number(
    rows: DataFrame,
    output_col: str,
    order: Order = (),
    first: int = 0,
    expected: int = 0,
) -> DataFrame:
    """Add consecutive ``bigint`` row numbers starting at ``first``, sorted by ``order`` if given.

    Each partition is numbered locally, then offset by the row counts of earlier partitions. The rows are
    materialized in between because range bounds are sampled and would change on recomputation.
    ``expected`` is a row count estimate that sets the sort's parallelism; it does not affect the numbering.
    """
    if order:
        rows = sort_by_range(rows, order, expected)
    with_ids = materialize(
        rows.withColumns(
            {"_task": spark_partition_id(), "_local": monotonically_increasing_id()}
        )
    )
    partition_stats = with_ids.groupBy("_task").agg(
        F.min("_local").alias("_first"), count("*").alias("_rows")
    )
    rows_before = F.sum("_rows").over(Window.orderBy("_task")) - col("_rows")
    # One row per partition regardless of table size, so the unpartitioned window and the broadcast are safe.
    offsets = partition_stats.select(
        "_task", (rows_before + first - col("_first")).alias("_shift")
    )
    numbered = with_ids.join(broadcast(offsets), "_task").withColumn(
        output_col, col("_local") + col("_shift")
    )
    return numbered.drop("_task", "_local", "_shift")
