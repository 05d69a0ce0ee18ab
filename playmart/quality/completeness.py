"""Completeness checks that distinguish events missing from the log from events logged with a missing field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    least,
    sequence,
    struct,
    zeroifnull,
)

from playmart.behaviour.events import EVENT_KEY, filter_valid_events, get_keyed_events
from playmart.functions.epoch import MILLIS_PER_HOUR, utc_day
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import Timeline
from playmart.storage.scratch import materialize

# An event with no session id can fill a gap only if it is within this interval of an event adjacent to the gap.
_GAP_TOLERANCE_MILLIS = MILLIS_PER_HOUR


def lost_events(events: DataFrame) -> DataFrame:
    """Count damaged and lost events by session start date.

    The app numbers each session's events from 0, so every missing sequence number below the maximum was sent. It counts
    as damaged if the log has a sessionless event with that number, close to the gap in time and with no conflicting
    user id, or if the session has a distinct unnumbered event to account for it. The rest count as lost.
    Events lost from the end of a session cannot be detected. Undated sessions are grouped under a null date.
    """
    numbered = filter_valid_events(events, "sessionid").filter("iteminsession >= 0")
    items = numbered.groupBy(
        "sessionid", col("iteminsession").cast("bigint").alias("item")
    )
    items = materialize(
        items.agg(F.min("ts").alias("ts"), F.max("userid").alias("userid"))
    )
    sessions = items.groupBy("sessionid").agg(
        F.min("ts").alias("began"),
        (F.max("item") + 1).alias("sent"),
        expr("max(item) + 1 - count(*) AS absent"),
    )
    incomplete = lookup_join(
        items, sessions.filter("absent > 0"), "sessionid", "left_semi"
    )
    matched_counts = _match_orphans_to_gaps(
        get_keyed_events(events, "iteminsession", "ts").filter("sessionid IS NULL"),
        _find_sequence_gaps(incomplete),
    )
    unnumbered = get_keyed_events(events, "sessionid").filter(
        "iteminsession IS NULL OR iteminsession < 0"
    )
    unnumbered = unnumbered.groupBy("sessionid").agg(
        count_distinct(*EVENT_KEY).alias("unnumbered")
    )

    session_stats = sessions.join(matched_counts, "sessionid", "left").join(
        unnumbered, "sessionid", "left"
    )
    damaged_count = least("absent", zeroifnull("placed") + zeroifnull("unnumbered"))
    lost_count = col("absent") - damaged_count
    return session_stats.groupBy(utc_day("began").alias("session_date")).agg(
        count("*").alias("sessions"),
        count_if(lost_count > 0).alias("incomplete_sessions"),
        F.sum("sent").alias("events_sent"),
        F.sum(damaged_count).alias("events_damaged"),
        F.sum(lost_count).alias("events_lost"),
        (F.sum(lost_count) / F.sum("sent")).alias("loss_rate"),
    )


def _find_sequence_gaps(items: DataFrame) -> DataFrame:
    """Return each sequence gap, ``first`` to ``last``, with the ``times`` and ``users`` of the adjacent events."""
    with_previous = Timeline(["sessionid"], time="item").with_previous(
        materialize(items), ["item", "ts", "userid"]
    )
    return with_previous.selectExpr(
        "sessionid",
        "coalesce(previous.item + 1, 0) AS first",
        "item - 1 AS last",
        "array_compact(array(previous.ts, ts)) AS times",
        "array_distinct(array(previous.userid, userid, NULL)) AS users",
    ).filter("first <= last")


def _match_orphans_to_gaps(orphans: DataFrame, gaps: DataFrame) -> DataFrame:
    """Match each sessionless event to its nearest eligible gap, and count filled positions per session as ``placed``."""
    boundaries = gaps.withColumn("beside", explode("times")).withColumn(
        "userid", explode("users")
    )
    # Wrap the user id in a struct to make the join key null-safe.
    boundaries = boundaries.withColumns(
        {
            "user": struct("userid"),
            "period": floor(col("beside") / _GAP_TOLERANCE_MILLIS),
        }
    )
    time_bucket = floor(col("ts") / _GAP_TOLERANCE_MILLIS)
    bucketed_orphans = orphans.select(
        *EVENT_KEY,
        "iteminsession",
        "ts",
        struct("userid").alias("user"),
        explode(sequence(time_bucket - 1, time_bucket + 1)).alias("period"),
    )
    time_diff = F.abs(col("ts") - col("beside"))
    candidates = bucketed_orphans.join(boundaries, ["user", "period"]).filter(
        "iteminsession BETWEEN first AND last"
    )
    matches = candidates.filter(time_diff <= _GAP_TOLERANCE_MILLIS).groupBy(
        *EVENT_KEY, "iteminsession"
    )
    matches = matches.agg(
        F.min(struct(time_diff, "sessionid"))["sessionid"].alias("sessionid")
    )
    return matches.groupBy("sessionid").agg(
        count_distinct("iteminsession").alias("placed")
    )
