"""SparkSession setup for the CLI, plus parallelism and concurrency helpers for any session."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings only affect performance and output readability, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_REJECT_CORE_CONFS_KEY = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session on the same SparkContext with ``settings`` overridden, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    inherited_conf.pop(_REJECT_CORE_CONFS_KEY, None)
    # A builder can add core configs (e.g. the checkpoint directory) that ``conf.set`` rejects, so disable that check.
    for key, value in {
        _REJECT_CORE_CONFS_KEY: "false",
        **inherited_conf,
        **settings,
    }.items():
        new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return cores
    # With dynamic allocation, the core count stays low until pending tasks trigger a scale-up.
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small jobs can use the cores that a large job leaves idle."""
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
