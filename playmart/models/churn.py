"""Predict churn for recently active users.

Features are point-in-time snapshots that use only activity before an as-of date. A logistic regression is
trained on several earlier snapshots, whose labels are known by the cutoff, and then scores the snapshot for
the cutoff date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    log,
    log1p,
    max_by,
    unix_date,
    when,
)

from playmart.behaviour.events import filter_valid_events
from playmart.functions.epoch import MILLIS_PER_DAY, utc_day
from playmart.storage.scratch import materialize

# A user is recently active with an event in the last ACTIVE_DAYS, and churned with none in the next ABSENCE_DAYS.
ACTIVE_DAYS = 28
ABSENCE_DAYS = 14


def predict_churn(
    events: DataFrame, cutoff: date, training_weeks: int = 4
) -> DataFrame:
    """Return each recently active user's ``churn_score`` as of the cutoff date and actual ``churned`` label.

    The classifier is fitted on ``training_weeks`` earlier weekly snapshots of the users.
    """
    training_dates = [
        cutoff - timedelta(days=ABSENCE_DAYS, weeks=week)
        for week in range(training_weeks)
    ]
    snapshots = materialize(build_churn_features(events, [cutoff, *training_dates]))
    examples = snapshots.withColumns(
        {"features": array_to_vector("features"), "label": expr("double(churned)")}
    )
    training = examples.filter(col("as_of") < cutoff)
    current = examples.filter(col("as_of") == cutoff)

    num_examples, num_churned = training.agg(count("*"), count_if("churned")).first()
    if 0 < num_churned < num_examples:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
        current = model.transform(current)
        score = vector_to_array("probability")[1]
    else:
        # Fitting needs both classes, so fall back to the Laplace-smoothed churn rate.
        score = lit((num_churned + 1) / (num_examples + 2))
    return current.select("user_id", "churned", score.alias("churn_score"))


def build_churn_features(events: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Build historical ``features`` and a future ``churned`` label per ``as_of`` date and recently active user."""
    valid_events = filter_valid_events(events, "userid", "ts")
    daily = valid_events.groupBy(
        col("userid").alias("user_id"), utc_day("ts").alias("day")
    ).agg(
        F.max("ts").alias("last_ts"),
        bool_or(col("level").eqNullSafe("paid")).alias("paid"),
    )
    exploded = daily.withColumn("as_of", explode(lit(list(as_of_dates)))).withColumn(
        "ago", datediff("as_of", "day")
    )
    days_ago = col("ago")

    def mask_future(value: Column) -> Column:
        return when(days_ago > 0, value)

    history = exploded.groupBy("user_id", "as_of").agg(
        (
            unix_date("as_of") - F.max(mask_future(col("last_ts"))) / MILLIS_PER_DAY
        ).alias("idle"),
        count_if(days_ago > 0).alias("visits"),
        count_if(days_ago.between(1, ACTIVE_DAYS)).alias("recent_visits"),
        F.sum(mask_future(F.pow(0.5, days_ago / 7))).alias("momentum"),
        (F.max(mask_future(days_ago)) - F.min(mask_future(days_ago))).alias("span"),
        max_by("paid", mask_future(-days_ago)).alias("paying"),
        (count_if(days_ago.between(1 - ABSENCE_DAYS, 0)) == 0).alias("churned"),
    )
    # Inactivity is a stronger signal for a daily user than for one who visits every other week.
    visit_rate = col("visits") / (col("span") + 7)
    visits_missed = visit_rate * col("idle")
    log_inputs = [
        col("idle"),
        visits_missed,
        col("visits"),
        col("recent_visits"),
        col("momentum"),
    ]
    features = array(
        *map(log1p, log_inputs),
        col("idle"),
        log(visit_rate),
        col("paying").cast("double"),
    )
    return history.filter("recent_visits > 0").select(
        "user_id", "as_of", "churned", features.alias("features")
    )
