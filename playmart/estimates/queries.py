"""Entry points that run the approximate aggregations on the event log in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.estimates import audience, distributions
from playmart.sources.dataset import Dataset
from playmart.storage.warehouse import Warehouse


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners for each artist."""
    return audience.artist_listeners(Dataset(spark, data_dir).log_events())


def approx_period_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's listeners, and estimate longer periods from the sketches."""
    warehouse = Warehouse.temporary(spark)
    audience.add_daily_audience(warehouse, Dataset(spark, data_dir).log_events())
    return audience.estimate_period_listeners(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of paid and free sessions."""
    return distributions.session_quantiles(Dataset(spark, data_dir).log_events())


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent songs (heavy hitters) in the log."""
    return distributions.heavy_songs(Dataset(spark, data_dir).log_events())
