"""Test that approximate queries match exact results within their documented error bounds."""

import pytest

from playmart.estimates import audience, distributions, queries
from playmart.sources.dataset import Dataset
from tests.support import assert_tables_equal, query_expected, rows


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_artist_listeners(spark, data_dir):
    exact_sql = """
        SELECT artist, count(*), count(DISTINCT userid) FROM log_events
        WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL GROUP BY 1"""
    assert sorted(rows(queries.approx_artist_listeners(spark, data_dir))) == [
        (artist, count, pytest.approx(users, rel=0.05, abs=1))
        for artist, count, users in sorted(rows(query_expected(data_dir, exact_sql)))
    ]


def test_period_listeners(spark, data_dir):
    exact_sql = """
        SELECT grain, coalesce(date_trunc(nullif(grain, 'all'), min(day))::DATE, min(day)), count(DISTINCT day),
               count(DISTINCT userid)
        FROM logged_events, unnest(['day', 'week', 'month', 'all']) grains(grain)
        WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL
        GROUP BY grain, date_trunc(nullif(grain, 'all'), day)"""
    assert sorted(rows(queries.approx_period_listeners(spark, data_dir))) == [
        (*period, pytest.approx(users, rel=0.05, abs=1))
        for *period, users in sorted(rows(query_expected(data_dir, exact_sql)))
    ]


def test_sketches_merged_from_overlapping_batches_match_full_load(
    spark, warehouse, awkward_data
):
    events_df = Dataset(spark, awkward_data).log_events()
    for condition in ("log_date > '2018-12-24'", "log_date < '2019-01-02'"):
        audience.add_daily_audience(warehouse, events_df.filter(condition))
    assert_tables_equal(
        audience.estimate_period_listeners(warehouse),
        queries.approx_period_listeners(spark, awkward_data),
    )


def test_session_quantiles(spark, data_dir):
    exact_sql = """
        SELECT tier, list(duration ORDER BY duration) FROM (
            SELECT CASE WHEN bool_or(level = 'paid') THEN 'paid' ELSE 'free' END AS tier, max(ts) - min(ts) AS duration
            FROM logged_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
            GROUP BY userid, sessionid
        ) GROUP BY 1"""
    durations = dict(rows(query_expected(data_dir, exact_sql)))
    actual = rows(queries.approx_session_quantiles(spark, data_dir))
    expected_keys = [
        (tier, percentile) for tier in sorted(durations) for percentile in (50, 90, 99)
    ]
    assert sorted(row[:2] for row in actual) == expected_keys
    for tier, percentile, count, duration in actual:
        assert count == len(durations[tier])
        ranks = [
            rank for rank, value in enumerate(durations[tier], 1) if value == duration
        ]
        assert any(
            abs(rank - count * percentile / 100) <= 0.002 * count + 1 for rank in ranks
        )


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[tuple, int]) -> None:
    total = sum(exact_counts.values())
    assert {
        track for track, count in exact_counts.items() if count > 0.002 * total
    } <= {row[:2] for row in actual}
    for artist, song, estimate, reported_total in actual:
        assert reported_total == total and exact_counts[artist, song] >= 0.001 * total
        assert abs(estimate - exact_counts[artist, song]) <= 0.001 * total


def test_heavy_hitter_songs(spark, data_dir):
    exact_sql = "SELECT artist, song, count(*) FROM log_events WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL"
    counts = {
        (artist, song): count
        for artist, song, count in rows(query_expected(data_dir, exact_sql))
    }
    assert_heavy_hitters(rows(queries.approx_heavy_songs(spark, data_dir)), counts)


def test_heavy_hitter_songs_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 495 = 0 THEN 'just heavy' WHEN id % 1010 = 1 THEN 'just light' ELSE string(id) END"
    events_df = spark.range(300_000, numPartitions=5).selectExpr(
        "'1:a' AS artist", f"{title_expr} AS song"
    )
    counts = {
        (artist, song): count
        for artist, song, count in rows(events_df.groupBy("artist", "song").count())
    }
    assert_heavy_hitters(rows(distributions.heavy_songs(events_df)), counts)
