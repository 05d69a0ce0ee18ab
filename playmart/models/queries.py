"""Entry points that run the models on the event log in a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import anomalies, churn, recommendations, rhythms, similarity
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse

# Predictive models train on data before this date; the following weeks are held out for evaluation.
DEFAULT_CUTOFF = date(2019, 1, 7)


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed songs per user and write them to a snapshot table."""
    top_tracks = recommendations.recommend(
        Dataset(spark, data_dir).log_events(), cutoff
    )
    return (
        Warehouse.temporary(spark)
        .snapshot(recommendations.RECOMMENDATIONS)
        .replace(top_tracks)
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the next two weeks."""
    return churn.predict_churn(Dataset(spark, data_dir).log_events(), cutoff)


def forecast_hourly_listens(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return two weeks of forecast and actual hourly listen counts."""
    return rhythms.forecast_listens(Dataset(spark, data_dir).log_events(), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the time of day at which they listen."""
    return rhythms.listener_segments(Dataset(spark, data_dir).log_events())


def similar_songs_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ten nearest neighbours."""
    return similarity.similar_songs(Dataset(spark, data_dir).log_events())


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who play largely the same songs."""
    return similarity.similar_listeners(Dataset(spark, data_dir).log_events())


def detect_abnormal_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account and flag the outliers."""
    return anomalies.abnormal_accounts(Dataset(spark, data_dir).log_events())
