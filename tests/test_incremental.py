"""Test that incremental loads are idempotent: replaying a batch or restarting after a failure gives the same result."""

import json

import pytest

from playmart.operators import days, joins
from playmart.plans import dimensions
from playmart.plans.star import songplays, times
from playmart.schema import DIM_SONGS, DIM_TIME, FACT_SONGPLAY, STAGING_EVENTS
from tests.support import (
    make_event,
    make_events_df,
    millis,
    rows,
    make_song,
    make_songs_df,
)

MONDAY, TUESDAY, FRIDAY = (millis(f"2019-01-{day}T12:00") for day in (14, 15, 18))


def make_plays_df(spark, *timestamps):
    return songplays(
        make_events_df(spark, [make_event(ts=ts, userid=None) for ts in timestamps]),
        make_songs_df(spark, [make_song()]),
    )


def parquet_files(directory):
    return {(file, file.stat().st_mtime_ns) for file in directory.rglob("*.parquet")}


@pytest.fixture(params=["small delivery", "too large to broadcast"])
def either_way(request, monkeypatch):
    if request.param != "small delivery":
        monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)


def test_late_arriving_event_does_not_overwrite_newer_record(spark, warehouse):
    def upsert(**overrides):
        merged_df = dimensions.upsert_users(
            warehouse, make_events_df(spark, [make_event(**overrides)])
        )
        return rows(merged_df.select("level", "as_of_ts", "first_seen_ts", "action"))

    assert upsert(ts=TUESDAY) == [("free", TUESDAY, TUESDAY, "inserted")]
    assert upsert(ts=FRIDAY, level="paid") == [("paid", FRIDAY, TUESDAY, "updated")]
    assert upsert(ts=MONDAY) == [("paid", FRIDAY, MONDAY, "unchanged")]
