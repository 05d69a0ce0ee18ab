"""Decode raw JSON text into typed staging rows, with a validation result for every record.

Spark's JSON reader is too permissive for a load: it keeps the first of two objects on a line, accepts single
quotes, and turns ``"39"`` into a null integer. Instead, every field is parsed as a string and converted
explicitly. All processing runs in the JVM, and each record is parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from playmart.functions.numbers import to_number
from playmart.functions.text import truncate_utf8
from playmart.operators.joins import lookup_join
from playmart.schema import LOAD_ERRORS, STAGING_EVENTS, STAGING_SONGS, Table
from playmart.sources.path_list import JsonPath, parse_path

GOOD = "good"
BLANK = "blank"
NOT_OBJECT = "not_object"
BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "end of record"


@dataclass(frozen=True)
class Delivery:
    """Decoded records from one source, to be loaded into one staging table.

    ``rows`` has one row per line or file: its source metadata, its ``verdict`` and the table's columns. ``place`` is
    the source location, which lets a restarted load check that it has the same input.
    """

    source: str
    table: Table
    rows: DataFrame
    place: str = ""

    def good(self, *metadata_cols: str) -> DataFrame:
        """Return valid rows with the staging columns followed by ``metadata_cols``, such as ``file_path``."""
        return self.rows.filter(col("verdict") == GOOD).select(
            *self.table.columns, *metadata_cols
        )

    def bad(self) -> DataFrame:
        """Return the rejected records in the ``LOAD_ERRORS`` schema."""
        rejected_df = self.rows.filter(is_bad_record())
        if "line_no" not in self.rows.columns:
            rejected_df = _with_line_no(rejected_df, self.rows)
        errors_df = rejected_df.withColumns(
            {"source": lit(self.source), "reason": col("verdict")}
        )
        return errors_df.select(*LOAD_ERRORS.columns)


def is_bad_record() -> Column:
    return expr(f"verdict NOT IN ('{GOOD}', '{BLANK}')")


def decode_log(
    df: DataFrame,
    path_list: Sequence[str | None],
    truncate: bool = True,
    place: str = "",
) -> Delivery:
    """Decode log lines, mapping the nth path in ``path_list`` to the nth staging column."""
    if len(path_list) != len(STAGING_EVENTS.fields):
        raise ValueError(
            f"The path list has {len(path_list)} paths for {len(STAGING_EVENTS.fields)} columns"
        )
    if "line_no" not in df.columns:
        df = df.withColumn("scan_position", monotonically_increasing_id())
    paths = [parse_path(path) for path in path_list]
    return Delivery(
        "log", STAGING_EVENTS, _decode(df, STAGING_EVENTS, paths, truncate), place
    )


def decode_songs(df: DataFrame, truncate: bool = True, place: str = "") -> Delivery:
    """Decode song files, each holding one record whose keys are the staging column names."""
    paths = [JsonPath(name) for name in STAGING_SONGS.columns]
    df = df.withColumn("line_no", lit(1).cast("bigint"))
    return Delivery(
        "song", STAGING_SONGS, _decode(df, STAGING_SONGS, paths, truncate), place
    )


def with_json_object(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Add ``object``: the top-level values of ``text`` as strings, or null unless it is exactly one JSON object.

    With ``keys`` the result is a struct of their values, named ``v0``, ``v1`` and so on. Otherwise it is a map of
    all top-level fields.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is parsed as the first
    of two array elements; the second is a sentinel holding the text's hash, which the input cannot forge.
    """
    if keys is None:
        element_type = MapType(StringType(), StringType())
        sentinel_field = _SENTINEL_KEY
        target_type = ArrayType(element_type)
    else:
        element_type = StructType(
            [StructField(key, StringType()) for key in [*keys, _SENTINEL_KEY]]
        )
        sentinel_field = "seal"
        # Rename fields by position, since keys may differ only in case and Spark's field lookup is case-insensitive.
        target_type = f"array<struct<{''.join(f'v{index}: string, ' for index in range(len(keys)))}seal: string>>"
    text_hash = xxhash64("text").cast("string")
    wrapped = concat(
        lit("["), "text", lit(f',{{"{_SENTINEL_KEY}":"'), text_hash, lit('"}]')
    )
    parsed = from_json(wrapped, ArrayType(element_type), _STRICT_JSON).cast(target_type)
    json_object = expr(
        f"IF(size(parsed) = 2 AND get(parsed, 1)['{sentinel_field}'] = seal, get(parsed, 0), NULL)"
    )
    return (
        _with_optimizer_barrier(df, {"parsed": parsed, "seal": text_hash})
        .withColumn("object", json_object)
        .drop("parsed", "seal")
    )


def _decode(
    raw_df: DataFrame, table: Table, paths: Sequence[JsonPath | None], truncate: bool
) -> DataFrame:
    """Return each row's source metadata, validation result and table columns. Only bad records keep their raw text."""
    validated_df = _with_validation_result(
        _with_typed_values(_with_raw_values(raw_df, table, paths), table, truncate),
        table,
        truncate,
    )
    metadata_cols = [name for name in raw_df.columns if name != "text"]
    result_df = validated_df.withColumn("raw_text", when(is_bad_record(), col("text")))
    return result_df.selectExpr(
        *metadata_cols, "verdict", "column_name", "raw_text", *table.columns
    )


def _with_raw_values(
    raw_df: DataFrame, table: Table, paths: Sequence[JsonPath | None]
) -> DataFrame:
    """Add ``is_object`` and, for each table column, its raw string value as ``sent_<column>``."""
    keys = list(dict.fromkeys(path.key for path in paths if path))
    raw_values = {
        f"sent_{name}": _extract_raw_value(path, keys)
        for name, path in zip(table.columns, paths)
    }
    return with_json_object(raw_df, keys).withColumns(
        {"is_object": isnotnull("object"), **raw_values}
    )


def _with_typed_values(df: DataFrame, table: Table, truncate: bool) -> DataFrame:
    """Add the table's typed columns. Values that fail numeric conversion become null."""

    def to_text(name: str) -> Column:
        return (
            truncate_utf8(f"sent_{name}", table.widths[name])
            if truncate
            else col(f"sent_{name}")
        )

    numeric_values = {
        field.name: to_number(f"sent_{field.name}", field.type)
        for field in table.fields
        if not field.width
    }
    return _with_optimizer_barrier(
        _with_optimizer_barrier(df, {name: to_text(name) for name in table.widths}),
        numeric_values,
    )


def _with_validation_result(
    typed_df: DataFrame, table: Table, truncate: bool
) -> DataFrame:
    """Add ``verdict`` and ``column_name``: the first invalid numeric column, else the first oversized text column."""
    numeric_cols = [name for name in table.columns if name not in table.widths]
    max_widths = {} if truncate else table.widths
    bad_number = _first_invalid_column(
        {name: f"`{name}` IS NULL AND trim(sent_{name}) != ''" for name in numeric_cols}
    )
    too_long = _first_invalid_column(
        {
            name: f"octet_length(`{name}`) > {width}"
            for name, width in max_widths.items()
        }
    )
    verdict_sql = rf"""
        CASE WHEN NOT is_object THEN IF(text RLIKE r'[^ \t\r\n]', '{NOT_OBJECT}', '{BLANK}')
             WHEN bad_number IS NOT NULL THEN '{BAD_NUMBER}'
             WHEN too_long IS NOT NULL THEN '{TOO_LONG}'
             ELSE '{GOOD}' END AS verdict"""
    checked_df = typed_df.withColumns({"bad_number": bad_number, "too_long": too_long})
    return checked_df.selectExpr(
        "*", verdict_sql, "coalesce(bad_number, too_long) AS column_name"
    )


def _with_optimizer_barrier(df: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
    """Add columns through a generator so that the optimizer cannot inline them into downstream operators.

    If they were inlined, a later filter would re-parse each record for every field it references, and the generated
    code would be one method too large for the JVM to compile.
    """
    return df.select("*", inline(array(struct(*new_cols.values()))).alias(*new_cols))


def _extract_raw_value(path: JsonPath | None, keys: list[str]) -> Column:
    if path is None:
        return lit(None).cast("string")
    value = expr(f"object.v{keys.index(path.key)}")
    return get_json_object(value, f"${path.steps}") if path.steps else value


def _first_invalid_column(error_conditions: dict[str, str]) -> Column:
    """Return the name of the first column whose SQL error condition is true, or null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in error_conditions.items()
    )
    return expr(f"CASE {cases} END" if error_conditions else "CAST(NULL AS string)")


def _with_line_no(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to ``subset_df``, using the line count of each file split in ``all_lines_df``.

    This avoids sending a whole file through one task, and only the requested lines take part in the join.
    """
    block_keys = ["file_path", "block_start"]
    blocks_df = all_lines_df.groupBy(block_keys).agg(
        F.min("scan_position").alias("first"), count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    ) - col("lines")
    offsets_df = blocks_df.select(
        *block_keys, (lines_before + 1 - col("first")).alias("shift")
    )
    return lookup_join(subset_df, offsets_df, block_keys).withColumn(
        "line_no", col("scan_position") + col("shift")
    )
