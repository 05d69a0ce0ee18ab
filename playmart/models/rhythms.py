"""User segmentation and load forecasting based on daily and weekly listening patterns."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    try_divide,
    zeroifnull,
)

from playmart.behaviour.events import get_listens
from playmart.functions.epoch import (
    SECONDS_PER_HOUR,
    day_no,
    period_index,
    time_from_seconds,
)
from playmart.storage.scratch import materialize

HOURS_PER_WEEK = 168
SHARE_COLUMNS = ["share_00", "share_06", "share_12", "share_18"]

Centroids = list[list[float]]


def listener_segments(
    events: DataFrame,
    min_listens: int = 10,
    max_iterations: int = 20,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each user's share of listens per quarter of the UTC day, and a k-means segment based on the shares.

    Centroids are initialised as one-hot vectors, one per quarter, rather than randomly. This keeps segment
    labels stable across runs, and the clusters at least as compact as grouping users by their busiest quarter.
    """
    quarter = pmod(period_index("ts", 6 * SECONDS_PER_HOUR), lit(len(SHARE_COLUMNS)))
    shares = (
        avg((quarter == index).cast("int")).alias(name)
        for index, name in enumerate(SHARE_COLUMNS)
    )
    profiles = (
        get_listens(events)
        .groupBy(col("userid").alias("user_id"))
        .agg(count("*").alias("listens"), *shares)
    )
    users = materialize(profiles.filter(col("listens") >= min_listens).drop("listens"))

    centroids = [
        [float(name == seed_column) for name in SHARE_COLUMNS]
        for seed_column in SHARE_COLUMNS
    ]
    for _ in range(max_iterations):
        mean_rows = (
            users.groupBy(_nearest_centroid(centroids)).avg(*SHARE_COLUMNS).collect()
        )
        means = {segment: mean for segment, *mean in mean_rows}
        previous, centroids = centroids, [
            means.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ]
        if max(map(math.dist, previous, centroids)) <= tolerance:
            break
    return users.withColumn("segment", _nearest_centroid(centroids))


def forecast_listens(
    events: DataFrame,
    cutoff: date,
    hours: int = 2 * HOURS_PER_WEEK,
    half_life_weeks: float = 4.0,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` listen counts for each hour from the cutoff date.

    The forecast is the weekday's mean total multiplied by the hour's mean share of a day. Both are exponentially
    weighted means over all days before the cutoff that had listens. Pooling days smooths out the noise that a
    seasonal naive forecast would copy from the previous week.
    """
    hour_offset = (period_index("ts", SECONDS_PER_HOUR) - 24 * day_no(cutoff)).alias(
        "ahead"
    )
    hourly = materialize(get_listens(events).groupBy(hour_offset).count())
    day_offset = floor(col("ahead") / 24)
    calendar = {"weekday": pmod(day_offset, lit(7)), "hour": pmod("ahead", lit(24))}
    decay = F.pow(0.5, -day_offset / (7 * half_life_weeks))
    history = hourly.filter("ahead < 0").withColumns(
        {**calendar, "day": day_offset, "weight": decay}
    )

    weighted_sum = F.sum(col("count") * col("weight"))
    daily = history.groupBy("day", "weekday", "weight").agg(
        F.sum("count").alias("count")
    )
    weekdays = daily.groupBy("weekday").agg(
        weighted_sum.alias("listens"), F.sum("weight").alias("days")
    )
    hourly_profile = history.groupBy("hour").agg(weighted_sum.alias("in_hour"))
    hour_share = try_divide("in_hour", history.select(weighted_sum).scalar())
    # Smooth each weekday toward the overall mean with a one-day prior, which also handles unseen weekdays.
    overall_mean = weekdays.select(try_divide(F.sum("listens"), F.sum("days"))).scalar()
    day_total = (zeroifnull("listens") + overall_mean) / (zeroifnull("days") + 1)

    horizon = events.sparkSession.range(hours).toDF("ahead").withColumns(calendar)
    with_seasonality = horizon.join(weekdays, "weekday", "left").join(
        hourly_profile, "hour", "left"
    )
    return with_seasonality.join(hourly, "ahead", "left").select(
        time_from_seconds(
            (col("ahead") + 24 * day_no(cutoff)) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        zeroifnull("count").alias("actual"),
        zeroifnull(day_total * hour_share).alias("forecast"),
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to a user's shares."""
    exprs = (
        " + ".join(f"pow({name} - {x!r}d, 2)" for name, x in zip(SHARE_COLUMNS, coords))
        for coords in centroids
    )
    distances = array(*map(expr, exprs))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
