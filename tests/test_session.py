"""Test the helpers that configure and run jobs on the caller's SparkSession."""

import pytest

from playmart.session import run_concurrently, with_settings
from tests.support import SimulatedCrash, settings

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_new_session_inherits_settings_and_isolates_overrides(spark):
    with settings(
        spark, {"fs.example.endpoint": "somewhere", "spark.sql.shuffle.partitions": "3"}
    ):
        new_session = with_settings(spark, {OPEN_COST_KEY: "1k"})
    assert (
        new_session.conf.get("fs.example.endpoint"),
        new_session.conf.get("spark.sql.shuffle.partitions"),
    ) == ("somewhere", "3")
    assert (
        new_session.conf.get(OPEN_COST_KEY),
        spark.conf.get(OPEN_COST_KEY, None),
    ) == ("1k", None)


def test_new_session_inherits_checkpoint_dir_set_after_startup(spark, tmp_path):
    config_key = "spark.checkpoint.dir"
    original_dir = spark.conf.get(config_key)
    try:
        new_session = with_settings(
            spark.builder.config(config_key, str(tmp_path)).getOrCreate(), {}
        )
    finally:
        spark.builder.config(config_key, original_dir).getOrCreate()
    assert new_session.conf.get(config_key) == str(tmp_path)


def test_run_concurrently_returns_results_in_submission_order(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]


def test_run_concurrently_waits_for_other_jobs_before_raising(spark):
    def fail():
        raise SimulatedCrash

    results = []
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, [fail, lambda: results.append(spark.range(5).count())])
    assert results == [5]
