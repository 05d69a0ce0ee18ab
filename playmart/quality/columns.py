"""Column profiles and truncation statistics for the staging tables.

Each table is scanned once: its columns are unpivoted into narrow rows, which are pre-aggregated by value before
the shuffle. All metrics, including exact distinct counts, are derived from those value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, octet_length

from playmart.functions.numbers import finite_or_null, sum_if
from playmart.functions.text import truncate_utf8
from playmart.operators.joins import literal_rows, union_all
from playmart.plans.star import Star
from playmart.schema import STAGING_TABLES, Field, Table

_COLUMN = ["table_name", "column_name"]


def column_profile(star: Star) -> DataFrame:
    """Return the null, empty-string and distinct counts and the finite numeric range of every staging column."""
    value_counts = union_all(
        _value_counts(star.rows(table), table, table.fields) for table in STAGING_TABLES
    )
    numeric_value = coalesce(col("whole").cast("double"), finite_or_null("real"))
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": sum_if(
            isnull("text") & isnull("whole") & isnull("real"), "count"
        ),
        "empty_count": sum_if(col("text") == "", "count"),
        "distinct_count": count("text") + count("whole") + count("real"),
    }
    profile = value_counts.groupBy(_COLUMN).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    all_columns = [
        (table.name, column) for table in STAGING_TABLES for column in table.columns
    ]
    return (
        literal_rows(profile.sparkSession, all_columns, _COLUMN)
        .join(profile, _COLUMN, "left")
        .fillna(0, list(count_exprs))
    )


def truncation_losses(events: DataFrame, records: DataFrame) -> DataFrame:
    """Report values truncated, bytes lost and cardinality lost per text column, given untruncated historical data."""
    sources = dict(
        zip(("log_events", "song_records"), zip((events, records), STAGING_TABLES))
    )
    width_rows = [
        (name, *column_width)
        for name, (_, table) in sources.items()
        for column_width in table.widths.items()
    ]
    widths = literal_rows(
        events.sparkSession, width_rows, [*_COLUMN, "width"]
    ).withColumn("width", F.expr("int(width)"))
    value_counts = union_all(
        _value_counts(
            df, table, tuple(field for field in table.fields if field.width)
        ).withColumn("table_name", lit(name))
        for name, (df, table) in sources.items()
    )
    truncated = (
        value_counts.filter("text IS NOT NULL")
        .join(widths, _COLUMN)
        .withColumn("kept", truncate_utf8("text", "width"))
    )
    bytes_lost = octet_length("text") - octet_length("kept")
    truncated_value_stats = truncated.groupBy(*_COLUMN, "kept").agg(
        sum_if(bytes_lost > 0, "count").alias("values_cut"),
        F.sum(bytes_lost * col("count")).alias("bytes_lost"),
        F.max(octet_length("text")).cast("bigint").alias("max_bytes"),
        count("*").alias("originals"),
    )
    report = truncated_value_stats.groupBy(_COLUMN).agg(
        F.sum("values_cut").alias("values_cut"),
        F.sum("bytes_lost").alias("bytes_lost"),
        F.max("max_bytes").alias("max_bytes"),
        F.sum("originals").alias("distinct_before"),
        count("*").alias("distinct_after"),
    )
    count_columns = ["values_cut", "bytes_lost", "distinct_before", "distinct_after"]
    return widths.join(report, _COLUMN, "left").fillna(0, count_columns)


def _value_counts(df: DataFrame, table: Table, fields: tuple[Field, ...]) -> DataFrame:
    """Count rows per column and value. Each value goes in ``text``, ``whole`` or ``real``, depending on its type."""

    def build_value_exprs(field: Field) -> str:
        target_type = "bigint" if field.type == "int" else field.type
        exprs_by_type = {
            dtype: f"`{field.name}`" if dtype == target_type else "NULL"
            for dtype in ("string", "bigint", "double")
        }
        return ", ".join(
            f"CAST({expr} AS {dtype})" for dtype, expr in exprs_by_type.items()
        )

    stack_args = ", ".join(
        f"{index}, {build_value_exprs(field)}" for index, field in enumerate(fields)
    )
    unpivoted = df.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (column_no, text, whole, real)"
    )
    column_name = lit([field.name for field in fields])[col("column_no")]
    counts = unpivoted.groupBy(unpivoted.columns).count()
    return counts.withColumns(
        {"table_name": lit(table.name), "column_name": column_name}
    ).drop("column_no")
