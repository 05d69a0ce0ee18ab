"""Allocation of monthly subscription revenue to artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, trunc

from playmart.operators.joins import lookup_join
from playmart.plans.star import Star
from playmart.reports import measures
from playmart.storage.scratch import materialize


def artist_payout_shares(star: Star) -> DataFrame:
    """Compute each artist's monthly revenue share under two common payout models. Each sums to 1 per month.

    ``pro_rata_share`` weights all paid plays equally, so one shared or automated account can distort payouts.
    ``user_centric_share`` weights all paying users equally and splits each user's share by their play counts.
    """
    paid_plays = (
        star.plays_with("start_time", "user_id", "artist_id", "level")
        .filter("level = 'paid'")
        .dropna()
    )
    month = trunc(to_date("start_time"), "month").alias("month_start")
    user_month_keys = ["month_start", "user_id"]
    play_counts = materialize(
        paid_plays.groupBy(month, "user_id", "artist_id").agg(measures.plays())
    )
    user_totals = play_counts.groupBy(user_month_keys).agg(
        F.sum("plays").alias("account_plays")
    )
    monthly_totals = user_totals.groupBy("month_start").agg(
        F.sum("account_plays").alias("month_plays"), count("*").alias("month_users")
    )
    artist_totals = (
        lookup_join(play_counts, user_totals, user_month_keys)
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("paid_plays"),
            count("*").alias("paying_listeners"),
            F.sum(col("plays") / col("account_plays")).alias("subscriptions"),
        )
    )
    return lookup_join(artist_totals, monthly_totals, "month_start").selectExpr(
        "month_start",
        "artist_id",
        "paid_plays",
        "paying_listeners",
        "paid_plays / month_plays AS pro_rata_share",
        "subscriptions / month_users AS user_centric_share",
    )
