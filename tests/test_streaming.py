"""Test streaming jobs with out-of-order input, restarts between batches and mid-batch failures."""

import json
import os
import random
from itertools import takewhile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from playmart.plans import dimensions
from playmart.schema import FACT_SONGPLAY, STAGING_EVENTS
from tests.support import (
    SimulatedCrash,
    make_event,
    make_events_df,
    rows,
)


def make_snapshot_reader(table):
    return lambda warehouse: warehouse.snapshot(table).read()


def split_randomly(items, num_splits: int) -> list[list]:
    shuffled = random.Random(4).sample(list(items), len(items))
    return [shuffled[start::num_splits] for start in range(num_splits)]


def crash_after(write_fn):
    def write_and_crash(*args, **kwargs):
        write_fn(*args, **kwargs)
        raise SimulatedCrash("after a write, before the batch is done")

    return write_and_crash


def count_shuffled_rows(spark, job) -> int:
    """Run the job and return the total number of shuffle records written across its stages."""
    spark_context = spark.sparkContext._jsc.sc()

    def list_stages():
        spark_context.listenerBus().waitUntilEmpty()
        store = spark_context.statusStore()
        empty_filter = spark._jvm.java.util.ArrayList()
        return store.stageList(
            empty_filter,
            False,
            False,
            getattr(store, "stageList$default$4")(),
            empty_filter,
        )

    spark.range(1).count()
    baseline_stage_id = list_stages().head().stageId()
    job()
    stages_desc = list_stages()
    job_stages = takewhile(
        lambda stage: stage.stageId() > baseline_stage_id,
        map(stages_desc.apply, range(stages_desc.size())),
    )
    return sum(stage.shuffleWriteRecords() for stage in job_stages)


@pytest.mark.parametrize(
    "stored_users", [1, 50_000], ids=["into the table", "with each other"]
)
def test_user_changes_are_compacted_periodically(
    spark, warehouse, monkeypatch, stored_users
):
    monkeypatch.setattr(dimensions, "_BATCHES_PER_FOLD", 3)
    template_df = make_events_df(spark, [make_event(ts=5)])
    dimensions.upsert_users(
        warehouse,
        template_df.withColumn(
            "userid", expr(f"explode(sequence(1L, {stored_users}))")
        ),
    )
    for ts, level in [(7, "paid"), (3, "free"), (6, "free"), (4, "free")]:
        dimensions.append_user_changes(
            warehouse,
            make_events_df(spark, [make_event(userid=1, ts=ts, level=level)]),
            str(ts),
        )
    assert len(warehouse.table(dimensions.USER_CHANGES).parts()) == 2
    assert warehouse.snapshot(dimensions.CURRENT_USERS).journal.latest()["number"] == (
        2 if stored_users == 1 else 1
    )
    assert rows(dimensions.current_users(warehouse).filter("user_id = 1")) == [
        (1, "Ann", "Lee", "F", "paid", 7, 3)
    ]
