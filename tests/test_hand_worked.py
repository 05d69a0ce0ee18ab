"""Test reports, analyses and data quality checks against hand-computed results for a small synthetic log."""

from collections import Counter
from datetime import date, datetime

import pytest

from playmart.registry import QUERIES
from tests.support import make_event, millis, rows, make_song, write_dataset

MONDAY = date(2018, 12, 31)
TUESDAY = date(2019, 1, 1)
SUNDAY = date(2019, 1, 13)
NEXT_MONDAY = date(2019, 1, 7)
FIRST = datetime(2018, 12, 31, 10)
SECOND = datetime(2018, 12, 31, 10, 1)
THIRD = datetime(2019, 1, 1, 10)
FOURTH = datetime(2019, 1, 13, 23, 59)

ANN = {
    "userid": 1,
    "registration": float(millis("2018-12-26")),
    "length": 180.0,
    "log_date": MONDAY,
}
BEN = {
    "userid": 2,
    "registration": float(millis("2018-12-27")),
    "gender": "M",
    "sessionid": 3,
}
BEN |= {"location": "Elsewhere", "useragent": None, "log_date": date(2019, 1, 22)}
BETA = {"artist": "Band B", "song": "Beta"}
NO_SONG = {"artist": None, "song": None}

# Ann plays two songs, visits the Upgrade page and converts to paid a day later; her first event is duplicated. Ben's events
# arrive nine days late, and his second references an unknown song. The last event has a null user, session and timestamp.
EVENTS = [
    make_event(**ANN, ts=millis("2018-12-31T10:00:00.250")),
    make_event(**ANN | {"log_date": TUESDAY}, ts=millis("2018-12-31T10:00:00.250")),
    make_event(**ANN, **BETA, ts=millis("2018-12-31T10:01"), iteminsession=1),
    make_event(
        **ANN,
        **NO_SONG,
        ts=millis("2018-12-31T10:02"),
        iteminsession=2,
        page="Upgrade",
        status=404,
    ),
    make_event(
        **ANN | {"log_date": TUESDAY},
        ts=millis("2019-01-01T10:00:00.250"),
        sessionid=2,
        level="paid",
    ),
    make_event(**BEN, ts=millis("2019-01-13T23:59"), length=60.0),
    make_event(
        **BEN,
        ts=millis("2019-01-13T23:59:30"),
        length=45.0,
        iteminsession=1,
        song="Gamma",
    ),
    make_event(**BETA, userid=None, sessionid=None, ts=None, log_date=TUESDAY),
]
SONGS = [
    *[
        make_song(
            song_id="SA", duration=180.0, artist_latitude=-0.1, artist_longitude=12.0
        )
    ]
    * 2,
    make_song(song_id="SA", duration=360.0, year=1999),
    make_song(
        song_id="SB",
        title="Beta",
        artist_id="AR2",
        artist_name="Band B",
        duration=720.0,
        year=0,
    ),
    make_song(
        song_id="SC",
        title="Unheard",
        artist_id="AR3",
        artist_name="Band B",
        artist_latitude=91.0,
        year=2009,
    ),
]

EXPECTED_RESULTS = {
    "top_songs": [
        (1, "SA", "AR1", "Alpha", "Band A", 3, 2),
        (2, "SB", "AR2", "Beta", "Band B", 2, 1),
    ],
    "plays_by_artist": [
        ("AR1", "Band A", 3, 1, 2, 1, FIRST, FOURTH),
        ("AR2", "Band B", 2, 0, 1, 1, SECOND, SECOND),
        ("AR3", "Band B", 0, 0, 0, 0, None, None),
    ],
    "plays_by_gender_level": [
        ("F", "free", 2, 1, 0.4),
        ("F", "paid", 1, 1, 0.2),
        ("M", "free", 1, 1, 0.2),
        (None, "free", 1, 0, 0.2),
    ],
    "plays_by_weekday_hour": [
        (1, 10, 2, 0, 1, 1),
        (2, 10, 1, 1, 1, 1),
        (0, 23, 1, 0, 1, 1),
    ],
    "plays_calendar_rollup": [
        ("day", 2018, 12, 31, 2, 1, 2),
        ("day", 2019, 1, 1, 1, 1, 1),
        ("day", 2019, 1, 13, 1, 1, 1),
        ("month", 2018, 12, None, 2, 1, 2),
        ("month", 2019, 1, None, 2, 2, 1),
        ("year", 2018, None, None, 2, 1, 2),
        ("year", 2019, None, None, 2, 2, 1),
        ("all", None, None, None, 4, 2, 2),
    ],
    "weekly_song_chart": [
        (MONDAY, 1, "SA", 2, None, 1),
        (MONDAY, 2, "SB", 1, None, 1),
        (NEXT_MONDAY, 1, "SA", 1, 1, 2),
    ],
    "top_artists_by_state": [
        ("ST", 1, "AR1", "Band A", 2, 0.5),
        ("ST", 2, "AR2", "Band B", 2, 0.5),
    ],
    "plays_by_release_decade": [(2000, 2, 1, 3, 0.3), (None, 1, 1, 2, 0.4)],
    "plays_by_platform": [
        ("Browser", "System", 4, 1, 1),
        ("unknown", "unknown", 1, 0, 1),
    ],
    "plays_by_artist_origin": [(-5, 10, 1, 1, 3), (None, None, 2, 1, 2)],
    "user_listening_summary": [
        (1, 3, 1, 2, 2, 2, 2, FIRST, THIRD, "AR1"),
        (2, 1, 0, 1, 1, 1, 1, FOURTH, FOURTH, "AR1"),
    ],
    "session_summary": [
        (
            1,
            1,
            FIRST.replace(microsecond=250_000),
            119_750,
            3,
            2,
            1,
            "NextSong",
            "Upgrade",
        ),
        (1, 2, THIRD.replace(microsecond=250_000), 0, 1, 1, 0, "NextSong", "NextSong"),
        (2, 3, FOURTH, 30_000, 2, 2, 0, "NextSong", "NextSong"),
    ],
    "active_users_rolling": [
        (MONDAY, 1, 1, 1, 1),
        (TUESDAY, 1, 1, 1, 0),
        (SUNDAY, 1, 1, 2, 1),
    ],
    "cohort_retention": [
        (date(2018, 12, 24), 1, 1, 2, 0.5),
        (date(2018, 12, 24), 2, 1, 2, 0.5),
    ],
    "free_to_paid_conversion": [
        (MONDAY, 1, 1, 1, 1, 1.0),
        (NEXT_MONDAY, 1, 0, 0, 0, None),
    ],
    "page_transitions": [
        ("NextSong", "NextSong", 2, 0.4),
        ("NextSong", "Upgrade", 1, 0.2),
        ("NextSong", None, 2, 0.4),
        ("Upgrade", None, 1, 1.0),
    ],
    "next_song_transitions": [
        ("Band A", "Alpha", 1, "Band A", "Gamma", 1, 0.5),
        ("Band A", "Alpha", 2, "Band B", "Beta", 1, 0.5),
    ],
    "song_skip_rate": [("Band A", "Alpha", 2, 1, 0.5)],
    "peak_concurrent_listens": [
        (FIRST, 2, SECOND),
        (THIRD, 1, THIRD),
        (datetime(2019, 1, 13, 23), 2, FOURTH.replace(second=30)),
        (datetime(2019, 1, 14), 1, datetime(2019, 1, 14)),
    ],
    "primary_key_violations": [
        ("dim_users", "1", 2),
        ("dim_songs", "SA", 2),
        ("dim_artists", "AR1", 2),
    ],
    "star_reference_check": [
        ("dim_users", 5, 1, 0, 3, 7),
        ("dim_songs", 5, 0, 0, 3, 8),
        ("dim_artists", 5, 0, 0, 3, 8),
        ("dim_time", 5, 1, 0, 0, 4),
    ],
    "join_fanout": [("Alpha", "Band A", 4, 3, 1, 12)],
    "unmatched_songs": [("Band A", "Gamma", 1, 1, "unknown_song")],
    "daily_load_reconciliation": [
        (MONDAY, 4, 3, 3, 0, 7, 2),
        (TUESDAY, 1, 1, 1, 0, 3, 1),
        (SUNDAY, 2, 2, 1, 1, 3, 1),
        (None, 1, 1, 1, 0, 1, 1),
    ],
    "late_and_repeated_events": [
        (MONDAY, 3, 3, 0, 0, 0, 0, 0),
        (TUESDAY, 3, 2, 1, 1, 0, 0, 0),
        (date(2019, 1, 22), 2, 2, 0, 0, 2, 2, 9),
    ],
    "layout_key_skew": [
        ("fact_songplay", "artist_id", 5, 2, 0, 3, 5, 0.6),
        ("fact_songplay", "user_id", 5, 3, 1, 3, 5, 0.6),
        ("dim_users", "user_id", 3, 2, 0, 2, 3, 2 / 3),
        ("dim_songs", "artist_id", 4, 3, 0, 2, 4, 0.5),
        ("dim_artists", "artist_id", 4, 3, 0, 2, 4, 0.5),
        ("dim_time", "start_time", 6, 6, 0, 1, 6, 1 / 6),
    ],
    "artist_identity_groups": [("AR1", "AR1", 1), ("AR2", "AR2", 2), ("AR3", "AR2", 2)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: Counter(
        rows(QUERIES[name](spark, write_dataset(tmp_path / name, **tables)))
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_results(run, name):
    assert run(name, log_events=EVENTS, song_records=SONGS) == Counter(
        EXPECTED_RESULTS[name]
    )


def test_distinguishes_lost_events_from_malformed_and_duplicate_events(run):
    def make_session(day: int, *middle_overrides: dict) -> list[dict]:
        """Build a session with intact items 0 and 2, plus one variant of item 1 per entry in ``middle_overrides``."""
        defaults = {
            "sessionid": day,
            "userid": day,
            "ts": millis(f"2019-01-0{day}T12:00"),
            "iteminsession": 1,
        }
        return [
            make_event(**defaults | overrides)
            for overrides in (
                {"iteminsession": 0},
                *middle_overrides,
                {"iteminsession": 2},
            )
        ]

    null_item = {"iteminsession": None}
    null_session = {"sessionid": None}
    sessions = [
        make_session(1),
        make_session(2, {}, {}),
        make_session(3, null_item),
        make_session(4, null_session),
        make_session(5, null_session | {"userid": None}),
        make_session(6, null_session | {"userid": 99}),
        make_session(7, null_session | {"ts": millis("2019-01-07T15:00")}),
        make_session(8, null_item, null_item, {"iteminsession": 4}),
    ]
    actual = run(
        "lost_events_by_day", log_events=[row for events in sessions for row in events]
    )
    assert {
        day.day: (sent, malformed, lost)
        for day, _, _, sent, malformed, lost, _ in actual
    } == {
        1: (3, 0, 1),
        2: (3, 0, 0),
        3: (3, 1, 0),
        4: (3, 1, 0),
        5: (3, 1, 0),
        6: (3, 0, 1),
        7: (3, 0, 1),
        8: (5, 1, 1),
    }


def test_artist_co_listening_requires_three_shared_sessions(run):
    sessions = enumerate(["AAB", "ABC", "ABC", "A", "D"])
    events = [
        make_event(sessionid=session_id, artist=name, ts=ts)
        for session_id, artists in sessions
        for ts, name in enumerate(artists)
    ]
    assert run("artist_co_listening", log_events=events) == Counter(
        [("A", "B", 3, 4, 3, 1.25)]
    )


def test_high_volume_user_skews_only_pro_rata_share(run):
    events = [
        *(make_event(userid=1, level="paid", ts=1000 * n) for n in range(3)),
        make_event(**BETA, level="paid", ts=0),
    ]
    assert run(
        "artist_payout_shares",
        log_events=[*events, make_event(ts=0)],
        song_records=SONGS,
    ) == Counter(
        [
            (date(1970, 1, 1), "AR1", 3, 1, 0.75, 0.5),
            (date(1970, 1, 1), "AR2", 1, 1, 0.25, 0.5),
        ]
    )


def test_reports_truncation_data_loss_and_false_matches(run):
    long_title = "a" * 49 + "é one"
    colliding_title = "a" * 49 + "ü other"
    events = [
        make_event(song=title)
        for title in (long_title, long_title, colliding_title, "", None)
    ]
    tables = {"log_events": events, "song_records": [make_song(title=colliding_title)]}
    assert ("log_events", "song", 50, 3, 20, 57, 3, 2) in run(
        "truncation_report", **tables
    )
    assert run("truncation_false_matches", **tables) == Counter(
        [("Band A", long_title, "Band A", colliding_title, 2, 1)]
    )
    profile = run("staging_column_profile", **tables)
    assert ("staging_events", "song", 5, 1, 1, 2, None, None) in profile and len(
        profile
    ) == 28
    assert ("staging_songs", "year", 1, 0, 0, 1, 2001.0, 2001.0) in profile


def test_json_key_census_counts_top_level_keys_of_valid_objects(run):
    texts = [
        '{"ts": 1, "TS": [1], "more": {"ts": "x"}}',
        '{"ts": "2"}',
        '{"ts": 3}',
        '{"ts": 4} {}',
    ]
    lines = [
        {"file_path": f"f{i // 2}", "line_no": i, "line_text": text}
        for i, text in enumerate(texts)
    ]
    assert run("json_key_census", log_lines=lines) == Counter(
        [
            ("log", "ts", "number", 2, 2, True),
            ("log", "ts", "string", 1, 1, True),
            ("log", "TS", "array", 1, 1, False),
            ("log", "more", "object", 1, 1, False),
        ]
    )
