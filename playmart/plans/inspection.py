"""Post-load warehouse inspection: row counts, table definitions, sample rows and ad hoc SQL."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, to_json

from playmart.operators.joins import union_all
from playmart.operators.ranking import add_row_number
from playmart.schema import WAREHOUSE_TABLES, Table
from playmart.session import run_concurrently
from playmart.storage.tables import LOAD_NO
from playmart.storage.warehouse import Warehouse

# The warehouse tables store timestamps with second precision.
_PREVIEW_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each warehouse table, as committed at call time."""
    return union_all(
        warehouse.table(table)
        .read_loads()
        .selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table in WAREHOUSE_TABLES
    )


def load_growth(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return each table's ``rows_added`` by the given load and its total ``row_count``."""

    def count_rows(table: Table) -> DataFrame:
        stored = warehouse.table(table)
        load_no = (stored.commit_of(load_id) or {}).get("number")
        return stored.read_traced().select(
            lit(table.name).alias("table_name"),
            count_if(col(LOAD_NO) == lit(load_no)).alias("rows_added"),
            count("*").alias("row_count"),
        )

    return union_all(map(count_rows, WAREHOUSE_TABLES))


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement that can reference the warehouse tables by unqualified name."""
    for stored in map(warehouse.table, WAREHOUSE_TABLES):
        if stored.exists():
            stored.publish()
    catalog = warehouse.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(warehouse.database)
    try:
        return warehouse.spark.sql(statement)
    finally:
        catalog.setCurrentDatabase(previous_database)


def describe(warehouse: Warehouse) -> DataFrame:
    """Return each warehouse table's columns and keys from its stored metadata, with its ``row_count``."""

    def describe_table(table: Table) -> DataFrame:
        stored = warehouse.table(table)
        rows = stored.read()
        definition = stored.definition() if stored.exists() else {}
        return rows.select(
            lit(table.name).alias("table_name"),
            lit(",".join(rows.columns) if definition else None)
            .cast("string")
            .alias("column_names"),
            *(
                lit(definition.get(key)).cast("string").alias(key)
                for key in ("primary_key", "layout_key")
            ),
            count("*").alias("row_count"),
        )

    return union_all(map(describe_table, WAREHOUSE_TABLES))


def load_status(warehouse: Warehouse) -> DataFrame:
    """Return each table's total and distinct row counts, and the attempt that committed its latest load."""

    def get_status(table: Table) -> DataFrame:
        stored = warehouse.table(table)
        attempt = (stored.journal.latest() or {}).get("attempt")
        occurrence_counts = stored.read_loads().groupBy(table.given_columns).count()
        return occurrence_counts.select(
            lit(table.name).alias("table_name"),
            expr("coalesce(sum(count), 0)").alias("row_count"),
            count("*").alias("distinct_rows"),
            lit(attempt).cast("int").alias("loaded_in_run"),
        )

    return union_all(map(get_status, WAREHOUSE_TABLES))


def preview(warehouse: Warehouse, limit: int | None = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows per warehouse table (all rows if None) as numbered JSON objects."""

    def preview_table(table: Table) -> DataFrame:
        json_rows = (
            warehouse.table(table)
            .read_loads()
            .select(to_json(struct("*"), _PREVIEW_JSON).alias("row_json"))
        )
        numbered = (
            add_row_number(json_rows, "row_no", first=1)
            if limit is None
            else _fetch_first_rows(json_rows, limit)
        )
        return numbered.selectExpr(
            f"'{table.name}' AS table_name", "row_no", "row_json"
        )

    return union_all(
        run_concurrently(
            warehouse.spark,
            [partial(preview_table, table) for table in WAREHOUSE_TABLES],
        )
    )


def _fetch_first_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Collect and number the first rows. A collected limit stops scanning early; one inside a plan opens every file."""
    arrow_table = rows.limit(limit).toArrow()
    row_numbers = pa.array(range(1, arrow_table.num_rows + 1), pa.int32())
    return rows.sparkSession.createDataFrame(
        arrow_table.append_column("row_no", row_numbers)
    )
