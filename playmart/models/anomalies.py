"""Detect shared or automated accounts, which distort play counts.

The baseline is the median and spread of a few features across all accounts. These are robust statistics, so
the outliers being detected cannot skew the baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from playmart.behaviour.events import LISTEN, filter_song_starts
from playmart.functions.epoch import SECONDS_PER_HOUR, period_index, utc_day
from playmart.functions.numbers import finite_or_null
from playmart.storage.scratch import materialize

FEATURE_COLUMNS = [
    "listens_per_day",
    "hours_per_day",
    "peak_streams",
    "devices_per_day",
]

# Distance from the median to the 90th percentile of a normal distribution, in standard deviations.
_P90_Z_SCORE = 1.2816
# Floor on the log-scale spread, so 25% above the median is still normal when accounts barely vary.
_MIN_SPREAD = 0.25
# Smooth each account with this many baseline days, so a single long evening does not flag it.
_PRIOR_DAYS = 2


def abnormal_accounts(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return each account's features, ``anomaly_score``, top-scoring feature and ``flagged`` status.

    The score is the largest robust z-score (standard deviations above the median) of any feature, shrunk
    toward zero for accounts with few active days.
    """
    accounts = materialize(build_account_features(events))
    baselines = accounts.select(
        *(percentile_approx(log(name), [0.5, 0.9]) for name in FEATURE_COLUMNS)
    ).first()

    def score_feature(name: str, baseline: list[float] | None) -> Column:
        median, p90 = baseline or (0.0, 0.0)
        spread = max((p90 - median) / _P90_Z_SCORE, _MIN_SPREAD)
        confidence = col("active_days") / (col("active_days") + _PRIOR_DAYS)
        score = confidence * (log(name) - median) / spread
        return struct(score.alias("score"), lit(name).alias("trait"))

    highest = greatest(*map(score_feature, FEATURE_COLUMNS, baselines))
    return accounts.withColumns(
        {
            "anomaly_score": highest["score"],
            "main_trait": highest["trait"],
            "flagged": highest["score"] > threshold,
        }
    )


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute each account's listens, active hours and devices per active day, and its peak concurrency.

    ``peak_streams`` is the maximum hours of music started within one hour, with a floor of 1. A device is
    identified by user agent and location.
    """
    seconds = when(finite_or_null("length") > 0, least("length", lit(SECONDS_PER_HOUR)))
    listens = (
        filter_song_starts(events)
        .groupBy(LISTEN)
        .agg(
            F.max(seconds).alias("seconds"),
            F.max(xxhash64("useragent", "location")).alias("device"),
        )
    )
    with_periods = listens.withColumns(
        {"day": utc_day("ts"), "hour": period_index("ts", SECONDS_PER_HOUR)}
    )
    user_day = ["userid", "day"]
    stats = with_periods.groupingSets(
        [[*user_day, "hour"], [*user_day, "device"]], *user_day, "hour", "device"
    ).agg(count("*").alias("listens"), F.sum("seconds").alias("seconds"))
    is_hourly = isnotnull("hour")
    totals = stats.groupBy(col("userid").alias("user_id")).agg(
        F.sum(when(is_hourly, col("listens"))).alias("listens"),
        count_distinct("day").alias("active_days"),
        count("hour").alias("hours"),
        count("device").alias("devices"),
        F.max(when(is_hourly, col("seconds"))).alias("peak_seconds"),
    )
    return totals.selectExpr(
        "user_id",
        "listens",
        "active_days",
        "listens / active_days AS listens_per_day",
        "hours / active_days AS hours_per_day",
        f"greatest(peak_seconds / {SECONDS_PER_HOUR}, 1) AS peak_streams",
        "devices / active_days AS devices_per_day",
    )
