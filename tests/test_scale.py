"""Test the query plan properties that let jobs scale to large data with a hot key."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nullif, spark_partition_id

from playmart.operators import spread
from playmart.operators.joins import lookup_join, prefilter_stored_rows
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import Timeline
from playmart.plans.exports import assign_sequential_play_ids
from playmart.plans.star import Star
from playmart.reports.periods import plays_calendar_rollup
from playmart.schema import FACT_SONGPLAY
from playmart.storage.scratch import materialize
from tests.support import assert_tables_equal, executed_plan, rows, settings

NUM_ROWS = 60_000

# Disable automatic broadcast joins and lower the size thresholds so that thousands of rows behave like billions.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
    # Use Spark's defaults instead of the CLI's tuned values.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def hot(spark) -> Star:
    """Build a skewed dataset in which a third of the events share the same song, artist, user and session."""
    keyed_df = spark.range(NUM_ROWS, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 2000) AS key"
    )
    events_df = keyed_df.selectExpr(
        *(
            f"string(key) AS {name}"
            for name in ("artist", "song", "location", "useragent")
        ),
        *("key AS userid", "key AS sessionid", "'free' AS level", "id * 61001 AS ts"),
    )
    song_columns = ("artist_name", "title", "song_id", "artist_id")
    return Star(
        events_df,
        spark.range(2000).selectExpr(
            *(f"string(id) AS {name}" for name in song_columns)
        ),
    )


def test_fact_build_uses_skew_join_for_hot_song(hot):
    assert "SortMergeJoin(skew=true)" in executed_plan(hot.plays)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the target rows per task while configuring Spark with only two shuffle partitions."""
    for name, value in {"TASK_ROWS": 3_000, "LANE_ROWS": 500, "SMALL_BYTES": 0}.items():
        monkeypatch.setattr(spread, name, value)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def count_rows_per_partition(df) -> list[int]:
    return [
        count
        for _, count in rows(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


def test_fact_join_is_balanced_regardless_of_shuffle_partitions(hot, small_tasks):
    counts = count_rows_per_partition(hot.plays)
    assert sum(counts) == NUM_ROWS and max(counts) < NUM_ROWS / 10


def test_large_fact_join_scans_and_shuffles_events_once(spark, hot, small_tasks):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert executed_plan(hot.plays).count(f"Range (0, {NUM_ROWS},") == 1


def test_simultaneous_plays_of_song_aliases_are_deduplicated(hot, small_tasks):
    events_df = hot.events.union(
        hot.events.filter("userid < 5").withColumn("song", lit("alias"))
    )
    songs_df = hot.records.union(
        hot.records.filter("int(title) < 5").withColumn("title", lit("alias"))
    )
    with_null_id_df = songs_df.withColumn("song_id", nullif("song_id", lit("3")))
    assert (
        Star(
            events_df.union(events_df), with_null_id_df.union(with_null_id_df)
        ).plays.count()
        == NUM_ROWS
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(hot):
    first_seen_df = hot.events.groupBy("userid").agg(F.min("ts").alias("first"))
    ages_df = (
        lookup_join(hot.events, first_seen_df, "userid")
        .groupBy("userid")
        .agg(expr("max(ts - first)"))
    )
    assert "SortMergeJoin(skew=true)" in executed_plan(ages_df)


def test_skewed_bucket_write_is_split_across_tasks(hot, warehouse, tmp_path):
    stored_df = warehouse.table(FACT_SONGPLAY).append(hot.plays)
    assert stored_df.select("songplay_id").distinct().count() == NUM_ROWS
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < NUM_ROWS / 10
    )


def test_skewed_session_sort_is_split_across_tasks(hot):
    transitions_df = (
        Timeline(["sessionid"])
        .with_next(hot.events, ["ts"])
        .withColumn("task", spark_partition_id())
    )
    assert (
        max(
            count
            for _, count in rows(transitions_df.groupBy("task").agg(F.count("next")))
        )
        < NUM_ROWS / 10
    )


def test_prefilter_avoids_shuffling_table_for_small_batch(hot):
    candidates_df = prefilter_stored_rows(
        hot.events, hot.events.filter("ts < 10 * 61001")
    )
    assert (
        "hashpartitioning" not in executed_plan(candidates_df)
        and candidates_df.count() == 10
    )


def test_top_per_group_applies_limit_before_shuffle(hot):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(top_per_group(hot.events, ["userid"], ["ts"], 3)),
    )


def test_fact_build_prunes_columns_and_pushes_down_filters(spark, sample_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(Star.of_history(spark, sample_data).plays)
    assert sorted(
        len(schema.split(","))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [4, 8]
    assert "PushedFilters: [IsNotNull(artist), IsNotNull(song)]" in plan


def test_skew_profile_join_splits_hot_key_across_tasks(spark, hot, small_tasks):
    lookup_df = spark.range(1000).selectExpr("id AS userid", "-id AS found")
    joined_df = spread.SkewProfile.of(hot.events, ["userid"]).join(
        hot.events, lookup_df
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"},
    ):
        task_counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(F.count("found"))
        )
        assert max(count for _, count in rows(task_counts_df)) < NUM_ROWS / 10
    assert_tables_equal(joined_df, hot.events.join(lookup_df, "userid", "left"))


def test_unskewed_session_sort_parallelism_scales_with_row_count(hot, small_tasks):
    counts = count_rows_per_partition(
        Timeline(["sessionid"]).with_next(hot.events.filter("sessionid > 0"), ["ts"])
    )
    assert max(counts) < NUM_ROWS / 10


def test_prefilter_avoids_shuffling_table_for_batch_above_broadcast_limit(
    hot, monkeypatch
):
    monkeypatch.setattr("playmart.operators.joins.MAX_BROADCAST_HASHES", 100)
    batch_df = hot.events.withColumn("ts", expr("IF(ts < 10 * 61001, ts, ts + 1)"))
    candidates_df = prefilter_stored_rows(hot.events, batch_df)
    assert (
        "hashpartitioning" not in executed_plan(candidates_df)
        and candidates_df.count() == 10
    )


def test_play_id_assignment_parallelism_scales_with_row_count(
    hot, small_tasks, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("playmart.operators.ranking.materialize", materialize_spy)
    numbered_df = (
        assign_sequential_play_ids(hot).orderBy("start_time").select("songplay_id")
    )
    assert numbered_df.toArrow()["songplay_id"].to_pylist() == list(range(NUM_ROWS))
    assert (
        max(count for _, count in rows(materialized_dfs[0].groupBy("_task").count()))
        < NUM_ROWS / 10
    )


def test_calendar_rollup_shuffles_users_per_month_instead_of_per_day(spark, capsys):
    num_users, num_days = 500, 31

    class DailyListenersStub(Star):
        def plays_with(self, *columns):
            return spark.range(num_users * num_days, numPartitions=2).selectExpr(
                f"make_timestamp_ntz(2019, 1, int(id % {num_days}) + 1, 0, 0, 0) AS start_time",
                f"id DIV {num_days} AS user_id",
                "'hit' AS song_id",
            )

    result_df = plays_calendar_rollup(DailyListenersStub(None, None))
    actual = list(map(tuple, result_df.collect()))
    result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .* rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 4 * num_users
    rollup_periods = [("all", None, None), ("year", 2019, None), ("month", 2019, 1)]
    expected = [
        (*period, None, num_users * num_days, num_users, 1) for period in rollup_periods
    ]
    expected += [
        ("day", 2019, 1, day + 1, num_users, num_users, 1) for day in range(num_days)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
