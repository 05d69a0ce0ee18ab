"""Session analytics: per-session summaries and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from playmart.behaviour.events import (
    EVENT_KEY,
    SESSION,
    filter_valid_events,
    is_error,
    is_song_start,
    get_keyed_events,
)
from playmart.functions.epoch import time_from_millis
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import Timeline


def session_summary(events: DataFrame) -> DataFrame:
    """Return the start time, duration, event counts, and entry and exit pages of each signed-in session.

    The first and last events come from min and max aggregates, which avoids collecting and sorting each session.
    """
    order_columns = ["ts", "iteminsession", "page"]
    deduped = (
        get_keyed_events(events, *SESSION, "ts")
        .select(*EVENT_KEY, *SESSION, *order_columns, "status")
        .distinct()
    )
    return deduped.groupBy(
        col("userid").alias("user_id"), col("sessionid").alias("session_id")
    ).agg(
        time_from_millis(F.min("ts")).alias("started_at"),
        (F.max("ts") - F.min("ts")).alias("duration_ms"),
        count("*").alias("events"),
        count_if(is_song_start()).alias("song_events"),
        count_if(is_error()).alias("error_events"),
        F.min(struct(order_columns))["page"].alias("entry_page"),
        F.max(struct(order_columns))["page"].alias("exit_page"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Compute page-to-page transition counts and probabilities. A null ``to_page`` marks the end of a session."""
    page_views = filter_valid_events(events, "sessionid", "ts", "page").select(
        "sessionid", "ts", "iteminsession", "page"
    )
    transitions = Timeline(["sessionid"], ties=["iteminsession", "page"]).with_next(
        page_views, ["page"]
    )
    counts = transitions.groupBy(
        col("page").alias("from_page"), col("next.page").alias("to_page")
    ).agg(count("*").alias("transitions"))
    totals = counts.groupBy("from_page").agg(F.sum("transitions").alias("total"))
    return lookup_join(counts, totals, "from_page", "inner").selectExpr(
        "from_page", "to_page", "transitions", "transitions / total AS probability"
    )
