"""Source data checks for JSON schema drift and late-arriving or duplicate events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    regexp_replace,
)

from playmart.behaviour.events import EVENT_KEY, get_keyed_events
from playmart.functions.epoch import utc_day
from playmart.schema import STAGING_SONGS
from playmart.sources.path_list import parse_path
from playmart.sources.records import with_json_object

_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def profile_json_keys(
    log_lines: DataFrame, path_list: Sequence[str | None], song_files: DataFrame
) -> DataFrame:
    """Report every top-level JSON key and value type in both sources, and whether the key is mapped to a column."""
    log_keys = [path.key for path in map(parse_path, path_list) if path]
    return _count_json_keys(log_lines, "log", log_keys).unionByName(
        _count_json_keys(song_files, "song", STAGING_SONGS.columns)
    )


def late_arrival_stats(events: DataFrame) -> DataFrame:
    """Report the number of duplicate rows and the arrival delay of new events for each log date."""
    grouped_events = get_keyed_events(events).groupBy(
        *EVENT_KEY, utc_day("ts").alias("event_date")
    )
    days_late = datediff("log_date", "event_date")
    new_event_stats = (
        grouped_events.agg(F.min("log_date").alias("log_date"))
        .groupBy("log_date")
        .agg(
            count("*").alias("new_events"),
            count_if(isnull("event_date")).alias("undated_events"),
            count_if(days_late > 0).alias("late_events"),
            count_if(days_late > 7).alias("late_over_week"),
            greatest(F.max(days_late), lit(0)).alias("max_days_late"),
        )
    )
    row_counts = events.groupBy("log_date").agg(count("*").alias("delivered_rows"))
    return (
        row_counts.join(new_event_stats, "log_date", "left")
        .fillna(0)
        .selectExpr(
            "log_date",
            "delivered_rows",
            "new_events",
            "delivered_rows - new_events AS repeated_rows",
            "undated_events",
            "late_events",
            "late_over_week",
            "max_days_late",
        )
    )


def _count_json_keys(
    raw_df: DataFrame, source: str, mapped_keys: Sequence[str]
) -> DataFrame:
    # "1" and 1 are indistinguishable once parsed as text. Prefix every JSON string (key or value) with "s"
    # so that a value's type can be inferred from its first character.
    prefixed = raw_df.select(
        "file_path", regexp_replace("text", _JSON_STRING, '"s$1"').alias("text")
    )
    entries = with_json_object(prefixed).selectExpr(
        "file_path",
        "map_keys(object) AS keys",
        "posexplode(object) AS (place, key, value)",
    )
    json_type = """
        CASE WHEN value IS NULL THEN 'null'
             WHEN startswith(value, 's') THEN 'string'
             WHEN startswith(value, '{') THEN 'object'
             WHEN startswith(value, '[') THEN 'array'
             WHEN value IN ('true', 'false') THEN 'boolean'
             ELSE 'number' END AS json_type"""
    typed_entries = entries.filter("array_position(keys, key) = place + 1").selectExpr(
        "file_path", "key", json_type
    )
    counts = typed_entries.groupBy("key", "json_type").agg(
        count("*").alias("records"), count_distinct("file_path").alias("files")
    )
    json_key = expr("substring(key, 2)")
    return counts.select(
        lit(source).alias("source"),
        json_key.alias("json_key"),
        "json_type",
        "records",
        "files",
        json_key.isin(list(mapped_keys)).alias("mapped"),
    )
