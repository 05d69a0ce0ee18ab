"""Evaluate the models against simple baselines on held-out weeks, and on synthetic logs with known patterns."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.models import (
    anomalies,
    churn,
    queries,
    recommendations,
    rhythms,
    similarity,
)
from playmart.sources.dataset import Dataset
from tests.support import (
    assert_tables_equal,
    make_event,
    make_events_df,
    query_expected,
    millis,
    rows,
)

CUTOFF = millis("2019-01-07")
HOUR = 3_600_000
DAY = 24 * HOUR

REALISTIC_DATASETS = ["sample_data", "large_data"]
parametrize_datasets = pytest.mark.parametrize(
    "data", [*REALISTIC_DATASETS, "awkward_data", "empty_data"]
)


@pytest.fixture
def data_dir(request, data):
    return request.getfixturevalue(data)


def tracks_by_user(data_dir: str, condition: str) -> dict[int, set]:
    user_tracks = defaultdict(set)
    for user, *track in rows(
        query_expected(
            data_dir, f"SELECT userid, artist, song FROM listens WHERE {condition}"
        )
    ):
        user_tracks[user].add(tuple(track))
    return user_tracks


@parametrize_datasets
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data, data_dir
):
    train = tracks_by_user(data_dir, f"ts < {CUTOFF}")
    holdout = tracks_by_user(data_dir, f"ts >= {CUTOFF}")
    listener_counts = Counter(track for tracks in train.values() for track in tracks)
    popular = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    recommended = defaultdict(list)
    for user, position, artist, song, score in sorted(
        rows(queries.recommend_songs(spark, data_dir))
    ):
        assert position == len(recommended[user]) + 1 and 0 < score <= (
            recommended[user][-1][1] if recommended[user] else 1
        )
        recommended[user].append(((artist, song), score))

    assert recommended.keys() <= train.keys()
    hits = baseline_hits = 0
    for user, seen in train.items():
        tracks = {track for track, _ in recommended[user]}
        assert (
            len(tracks) == len(recommended[user]) == min(10, len(popular) - len(seen))
        )
        assert not tracks & seen and all(track in listener_counts for track in tracks)
        hits += bool(tracks & holdout[user])
        baseline_hits += bool(
            holdout[user].intersection(
                [t for t in popular[: len(seen) + 10] if t not in seen][:10]
            )
        )
    assert data not in REALISTIC_DATASETS or hits > 1.5 * baseline_hits


def test_recommends_all_unseen_tracks_when_few_remain(spark):
    events = [make_event(userid=1, song=title) for title in "abc"] + [
        make_event(userid=2, song="a")
    ]
    result_df = recommendations.recommend(
        make_events_df(spark, events), queries.DEFAULT_CUTOFF
    )
    assert sorted(rows(result_df.select("user_id", "position", "song"))) == [
        (2, 1, "b"),
        (2, 2, "c"),
    ]


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores, dtype=float)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


@parametrize_datasets
def test_churn_scores_beat_recency_baseline(spark, data, data_dir):
    expected_sql = f"""
        SELECT userid, count(*) FILTER (ts >= {CUTOFF} AND ts < {CUTOFF + 14 * DAY}) = 0,
               {CUTOFF} - max(ts) FILTER (ts < {CUTOFF}) AS idle
        FROM logged_events WHERE userid IS NOT NULL GROUP BY 1 HAVING idle <= {28 * DAY}"""
    expected = sorted(rows(query_expected(data_dir, expected_sql)))
    actual = sorted(rows(queries.predict_churn(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(0 <= score <= 1 for *_, score in actual)
    if data in REALISTIC_DATASETS:
        _, churned, idle_millis = zip(*expected)
        assert area_under_curve(churned, [row[2] for row in actual]) > area_under_curve(
            churned, idle_millis
        )


@parametrize_datasets
def test_segment_inertia_does_not_exceed_peak_daypart_baseline(spark, data, data_dir):
    dayparts = enumerate(rhythms.SHARE_COLUMNS)
    share_exprs = ", ".join(
        f"avg((hour(start_time) // 6 = {index})::INT) AS {name}"
        for index, name in dayparts
    )
    expected_sql = f"SELECT userid AS user_id, {share_exprs} FROM listens GROUP BY 1 HAVING count(*) >= 10"
    actual = queries.listener_segments(spark, data_dir).toArrow()
    assert_tables_equal(
        actual.drop_columns("segment"), query_expected(data_dir, expected_sql)
    )
    points = np.array(rows(actual.select(rhythms.SHARE_COLUMNS))).reshape(-1, 4)
    segments = actual["segment"].to_numpy()

    def compute_inertia(labels) -> float:
        return sum(
            ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
            for label in set(labels)
        )

    assert set(segments) <= {0, 1, 2, 3} and compute_inertia(
        segments
    ) <= compute_inertia(points.argmax(1))


@parametrize_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, data, data_dir):
    expected_sql = f"SELECT floor((epoch_ms(start_time) - {CUTOFF}) / {HOUR})::BIGINT, count(*) FROM listens GROUP BY 1"
    hourly_listens = Counter(dict(rows(query_expected(data_dir, expected_sql))))
    hours, actual, forecast = zip(
        *sorted(rows(queries.forecast_hourly_listens(spark, data_dir)))
    )
    assert [millis(hour.isoformat()) for hour in hours] == list(
        range(CUTOFF, CUTOFF + 14 * DAY, HOUR)
    )
    assert list(actual) == [hourly_listens[hour] for hour in range(336)]
    assert all(0 <= value < math.inf for value in forecast)
    last_week = [hourly_listens[hour % 168 - 168] for hour in range(336)]
    assert data not in REALISTIC_DATASETS or math.dist(
        actual, forecast
    ) < 0.9 * math.dist(actual, last_week)


@pytest.mark.parametrize(
    "model, outcome",
    [
        (recommendations.recommend, []),
        (churn.predict_churn, ["churned"]),
        (rhythms.forecast_listens, ["actual"]),
    ],
)
def test_holdout_data_does_not_leak_into_training(spark, sample_data, model, outcome):
    events_df = Dataset(spark, sample_data).log_events()
    input_dfs = (events_df, events_df.filter(f"ts < {CUTOFF}"))
    full_result, train_result = (
        sorted(rows(model(df, queries.DEFAULT_CUTOFF).drop(*outcome)))
        for df in input_dfs
    )
    assert full_result == [(*row, pytest.approx(score)) for *row, score in train_result]


def test_similar_songs_beat_popularity_baseline_on_holdout_sessions(spark, large_data):
    train_df = Dataset(spark, large_data).log_events().filter(f"ts < {CUTOFF}")
    neighbours = set(
        rows(
            similarity.similar_songs(train_df).select(
                "artist", "song", *similarity.NEIGHBOUR_COLUMNS
            )
        )
    )
    popular_sql = f"SELECT artist, song FROM listens WHERE ts < {CUTOFF} GROUP BY ALL ORDER BY count(*) DESC LIMIT 11"
    top_track, *popular = rows(query_expected(large_data, popular_sql))
    holdout_sql = f"SELECT artist, song, next_artist, next_song FROM listens WHERE ts >= {CUTOFF} AND song <> next_song"
    # Exclude the top track: it follows every song in this log, so predicting it says nothing about similarity.
    transitions = [
        row
        for row in rows(query_expected(large_data, holdout_sql))
        if row[2:] != top_track
    ]
    assert sum(row in neighbours for row in transitions) > 2 * sum(
        row[2:] in popular for row in transitions
    )


def test_similar_songs_stay_within_genre_despite_outlier_account(spark):
    rng = random.Random(2)
    events = [
        make_event(
            userid=user,
            ts=step * 200_000,
            artist=f"genre {user % 3}",
            song=str(rng.randrange(6)),
        )
        for user in range(60)
        for step in range(12)
    ]
    events += [
        make_event(userid=99, ts=step * 200_000, artist=f"genre {step % 2}", song="0")
        for step in range(1000)
    ]
    actual = rows(
        similarity.similar_songs(make_events_df(spark, events), count=5).select(
            "artist", "similar_artist"
        )
    )
    assert len(actual) == 3 * 6 * 5 and all(
        genre == neighbour_genre for genre, neighbour_genre in actual
    )


def test_flags_only_bots_and_shared_accounts(spark):
    rng = random.Random(6)
    events = [
        make_event(
            userid=user, sessionid=day, ts=day * DAY + user % 20 * HOUR + step * 200_000
        )
        for user in range(100)
        for day in range(rng.randrange(1, 8))
        for step in range(rng.randrange(3, 25))
    ]
    events += [make_event(userid=500, ts=step * 200_000) for step in range(1500)]
    events += [
        make_event(
            userid=501,
            sessionid=location_id,
            location=f"Town {location_id}, ST",
            ts=day * DAY + step * 200_000,
        )
        for day in range(6)
        for location_id in range(8)
        for step in range(2)
    ]
    accounts_df = anomalies.abnormal_accounts(make_events_df(spark, events))
    flagged = dict(rows(accounts_df.filter("flagged").select("user_id", "main_trait")))
    assert flagged.keys() == {500, 501} and flagged[501] == "devices_per_day"


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_scores_are_finite_on_edge_case_data(spark, data, data_dir):
    accounts_df = queries.detect_abnormal_accounts(spark, data_dir)
    expected_sql = (
        "SELECT userid AS user_id, count(*) AS listens FROM listens GROUP BY 1"
    )
    assert_tables_equal(
        accounts_df.select("user_id", "listens"), query_expected(data_dir, expected_sql)
    )
    assert all(
        math.isfinite(score) for (score,) in rows(accounts_df.select("anomaly_score"))
    )
    assert all(
        0 < value <= 1
        for (value,) in rows(
            queries.similar_songs_learned(spark, data_dir).select("similarity")
        )
    )
