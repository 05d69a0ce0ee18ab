"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playmart.session import is_local
from playmart.storage.filesystem import FileSystem, escape_glob


def _shared_folder(spark: SparkSession) -> str:
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    parent = _shared_folder(spark)
    return FileSystem(spark, parent).new_temporary_folder(parent, f"playmart-{label}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to scratch Parquet files and reading it back.

    This truncates the lineage like ``checkpoint()``, but later steps can also prune columns, and the optimizer
    chooses join strategies from the actual data size rather than an estimate.
    """
    return _materialize(scratch_folder(df.sparkSession, "step"), df)


def iterate(
    state_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` returns true, materializing each state and then deleting the previous one."""
    spark = state_df.sparkSession
    state_df = _materialize(folder := scratch_folder(spark, "state"), state_df)
    while not is_done(state_df):
        previous_folder = folder
        folder = scratch_folder(spark, "state")
        state_df = _materialize(folder, step(state_df))
        FileSystem(spark, previous_folder).remove_own(previous_folder)
    return state_df


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Persist the DataFrames to executor memory or disk within the ``with`` block. Lost partitions are recomputed."""
    newly_cached_dfs = [df.persist() for df in dfs if not df.is_cached]
    try:
        yield
    finally:
        for df in newly_cached_dfs:
            df.unpersist()


def _materialize(folder: str, df: DataFrame) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(f"{folder}/rows"))
