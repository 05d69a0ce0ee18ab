"""Growth metrics: active users, retention and conversion.

The log is aggregated to one row per user and day or week before any sort, so each window partition holds at
most one row per calendar day, regardless of the user's event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    when,
)

from playmart.behaviour.events import filter_valid_events, is_song_start
from playmart.functions.epoch import MILLIS_PER_DAY, utc_day, week_start
from playmart.functions.numbers import sum_if
from playmart.operators.joins import lookup_join


def active_users(
    events: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling active-user counts and new-user counts for each day with activity.

    A user counts toward a window if their latest active day falls within it, which makes the counts additive.
    Users are aggregated by active day and by how long it remains their latest, and only these aggregates,
    not the user rows, are exploded over the following days.
    """
    max_window_size = max(window_sizes)
    user_window = Window.partitionBy("userid").orderBy("day")
    user_days = (
        filter_valid_events(events, "userid", "ts")
        .select("userid", utc_day("ts").alias("day"))
        .distinct()
    )
    intervals = user_days.select(
        "day",
        least(
            datediff(lead("day").over(user_window), "day"), lit(max_window_size)
        ).alias("lasts"),
        lag("day").over(user_window).isNull().alias("is_first"),
    )
    exploded = (
        intervals.groupBy(intervals.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
    )
    age = col("age")
    daily_counts = exploded.groupBy(date_add("day", age).alias("activity_date")).agg(
        *(sum_if(age < size, "count").alias(f"users_{size}d") for size in window_sizes),
        sum_if((age == 0) & col("is_first"), "count").alias("new_users"),
        F.min(age).alias("youngest"),
    )
    return daily_counts.filter("youngest = 0").drop("youngest")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that starts a song in each week from then on."""
    song_week = when(is_song_start(), week_start(utc_day("ts"))).alias("week")
    user_weeks = (
        filter_valid_events(events, "userid")
        .groupBy("userid", song_week)
        .agg(F.min("registration").alias("joined"))
    )
    user_window = Window.partitionBy("userid")
    signup_date = date_from_unix_date(
        floor(F.min("joined").over(user_window) / MILLIS_PER_DAY).cast("int")
    )
    cohort_activity = user_weeks.withColumn(
        "cohort_week", week_start(signup_date)
    ).filter("cohort_week IS NOT NULL")
    cohort_sizes = cohort_activity.groupBy("cohort_week").agg(
        count_distinct("userid").alias("cohort_users")
    )
    active_counts = (
        cohort_activity.filter("week >= cohort_week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "*", "active_users / cohort_users AS retention"
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute the funnel from free use through the upgrade page to paid use, by week of first free use."""
    valid_events = filter_valid_events(events, "userid", "ts")
    funnel_entries = (
        valid_events.filter("level = 'free'")
        .groupBy("userid")
        .agg(F.min("ts").alias("entered"))
    )
    flagged_events = valid_events.selectExpr(
        "userid", "ts", "level = 'paid' AS paid", "page = 'Upgrade' AS viewed"
    )
    step_times = (
        lookup_join(
            flagged_events.filter("paid OR viewed"), funnel_entries, "userid", "inner"
        )
        .groupBy("userid")
        .agg(
            expr("min(ts) FILTER (WHERE viewed AND ts >= entered) AS first_view"),
            expr("min(ts) FILTER (WHERE paid AND ts > entered) AS first_paid"),
            expr("max(ts) FILTER (WHERE paid) AS last_paid"),
        )
    )
    users = funnel_entries.join(step_times, "userid", "left")
    return users.groupBy(week_start(utc_day("entered")).alias("entry_week")).agg(
        count("*").alias("free_users"),
        count("first_view").alias("viewed_upgrade"),
        count("first_paid").alias("converted"),
        count_if(col("last_paid") > col("first_view")).alias("converted_after_view"),
        (avg(col("first_paid") - col("entered")) / MILLIS_PER_DAY).alias(
            "mean_days_to_convert"
        ),
    )
