"""Uniqueness, referential integrity and skew checks for star schema keys, which the warehouse does not enforce.

Each check pre-aggregates its tables to row counts per key value, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from playmart.functions.numbers import sum_if, sum_or_zero
from playmart.operators.joins import literal_rows, union_all
from playmart.plans.star import Star
from playmart.schema import DIMENSIONS, FACT_SONGPLAY, STAR_TABLES, Table

_KEY = ["table_name", "key_column"]


def key_counts(star: Star, table: Table, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``key_column`` and ``key_value`` (cast to string) for multiple columns in one pass."""
    df = star.plays_with(*columns) if table == FACT_SONGPLAY else star.rows(table)
    # Each grouping set groups by exactly one column, identified by grouping() == 0.
    key_column = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        key_column.alias("key_column"), count("*").alias("row_count")
    )
    key_value = coalesce(*(col(name).cast("string") for name in columns))
    return counts.select(
        lit(table.name).alias("table_name"),
        "key_column",
        key_value.alias("key_value"),
        "row_count",
    )


def primary_key_violations(star: Star) -> DataFrame:
    """Return the duplicate primary key values in each dimension."""
    return _primary_key_counts(star).filter("row_count > 1").drop("key_column")


def check_referential_integrity(star: Star) -> DataFrame:
    """Count fact rows per dimension whose foreign key is null, is orphaned or matches multiple rows."""
    foreign_keys = [table.primary_key for table in DIMENSIONS]
    fk_counts = key_counts(star, FACT_SONGPLAY, foreign_keys).selectExpr(
        "key_column", "key_value", "row_count AS plays"
    )
    pk_counts = _primary_key_counts(star).selectExpr(
        "key_column", "key_value", "row_count AS targets"
    )
    totals = (
        fk_counts.join(pk_counts, ["key_column", "key_value"], "left")
        .groupBy("key_column")
        .agg(
            F.sum("plays").alias("fact_rows"),
            sum_if(isnull("key_value"), "plays").alias("null_key_rows"),
            sum_if(isnotnull("key_value") & isnull("targets"), "plays").alias(
                "orphan_rows"
            ),
            sum_if(col("targets") > 1, "plays").alias("ambiguous_rows"),
            sum_or_zero(col("plays") * col("targets")).alias("joined_rows"),
        )
    )
    dimension_keys = [(table.name, table.primary_key) for table in DIMENSIONS]
    dimensions = literal_rows(
        totals.sparkSession, dimension_keys, ["dimension", "key_column"]
    )
    return dimensions.join(totals, "key_column", "left").drop("key_column").fillna(0)


def layout_skew(star: Star, top_n: int = 10) -> DataFrame:
    """Measure data skew for each table's layout key, and for ``user_id`` as an alternative fact table key."""
    candidate_keys = {table: [table.layout_key] for table in STAR_TABLES}
    candidate_keys[FACT_SONGPLAY].append("user_id")
    counts = union_all(
        key_counts(star, table, columns) for table, columns in candidate_keys.items()
    )
    # Group keys by row count. N rows yield fewer than sqrt(2N) distinct counts, few enough to sort in one task.
    histogram = counts.groupBy(*_KEY, col("row_count").alias("size")).agg(
        count("*").alias("keys"), count_if(isnull("key_value")).alias("null_keys")
    )
    num_larger_keys = F.sum("keys").over(
        Window.partitionBy(_KEY).orderBy(desc("size"))
    ) - col("keys")
    histogram = histogram.withColumn(
        "top_keys", greatest(least(col("keys"), top_n - num_larger_keys), lit(0))
    )

    def sum_rows(key_count_column: str) -> Column:
        return F.sum(col("size") * col(key_count_column))

    totals = histogram.groupBy(_KEY).agg(
        sum_rows("keys").alias("row_count"),
        F.sum("keys").alias("key_count"),
        sum_rows("null_keys").alias("null_rows"),
        F.max("size").alias("heaviest_rows"),
        sum_rows("top_keys").alias(f"top{top_n}_rows"),
    )
    table_keys = [
        (table.name, column)
        for table, columns in candidate_keys.items()
        for column in columns
    ]
    report = (
        literal_rows(totals.sparkSession, table_keys, _KEY)
        .join(totals, _KEY, "left")
        .fillna(0)
    )
    return report.withColumn("heaviest_share", try_divide("heaviest_rows", "row_count"))


def _primary_key_counts(star: Star) -> DataFrame:
    return union_all(
        key_counts(star, table, [table.primary_key]) for table in DIMENSIONS
    )
