"""A small synthetic dataset of edge-case values, including malformed JSON.

The value pools are small so that ties, duplicates and collisions after truncation are common.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import LOG_KEYS, make_event, millis, make_song

LONG_TITLE = "A title that is the same for all of its first 50 bytes"
ARTISTS = [
    "Band A",
    "band a",
    " Band  A",
    "Bánd",
    "Bánd",
    "é" * 30,
    "é" * 25,
    "",
    "12:B",
    "￮",
    "🎶",
]
TITLES = [
    "Alpha",
    "ALPHA ",
    "Alpah",
    "Alphabet",
    "Al",
    "",
    "x🎶" * 11,
    "x🎶" * 10,
    LONG_TITLE + " one",
    LONG_TITLE + " two",
]
PAGES = ["NextSong"] * 9 + [
    "NextSong!",
    "nextsong",
    "Home",
    "Upgrade",
    "Submit Upgrade",
]
LEVELS = ["free"] * 4 + ["paid"] * 3 + ["paid+", "Paid", ""]
LOCATIONS = [
    "Town, ST",
    "A, B,  ST ",
    "Port, st",
    "Nowhere",
    "Edge,",
    "Tab,\tST",
    "y" * 255 + "é, ZZ",
]
AGENTS = [
    "Fox/1 (Sys 2; phone)",
    " Fox /2 ( Sys 2 )",
    "no marks",
    "/1 ()",
    "Odd (a/b",
    "A/1 (x\ny) (z)",
]
DOUBLES = [
    0.0,
    -0.0,
    0.5,
    1.0,
    100.0,
    150.0,
    200.0,
    4000.9,
    86400.0,
    86400.5,
    -3.0,
    math.nan,
    math.inf,
    -math.inf,
]
COORDINATES = [
    0.0,
    -0.0,
    -0.1,
    5.0,
    44.9,
    90.0,
    -90.0,
    91.0,
    180.0,
    -181.0,
    math.nan,
    math.inf,
]
# Around the epoch, a DST transition in the test time zone, New Year and the models' cutoff.
BASE_TIMESTAMPS = [
    0,
    *map(
        millis,
        [
            "2018-03-11T02:30",
            "2018-11-04T06:00",
            "2018-12-24",
            "2018-12-31",
            "2019-01-07",
        ],
    ),
]
OFFSETS = [
    0,
    0,
    1,
    -1,
    999,
    -1500,
    50_000,
    100_000,
    1_800_000,
    1_800_001,
    3_600_001,
    -3_600_000,
    86_400_000,
]
OUT_OF_RANGE_TIMESTAMPS = [
    2**63 - 1,
    -(2**63),
    253_402_300_800_000,
    -62_135_596_800_001,
]
MALFORMED_LINES = [
    "",
    " \t\r",
    "plain text",
    "[1]",
    "null",
    '{"ts": 1',
    '{"ts": 1}{"ts": 2}',
    '{"ts": 1}] }',
    "{}",
]
RAW_NUMERIC_VALUES = [
    " 7 ",
    "+7",
    "",
    "  ",
    "7.0",
    "1e2",
    "x9",
    "2147483648",
    "NaN",
    "1e999",
    7.5,
    True,
    [7],
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def inject_nulls(row: dict, required_column: str = "") -> dict:
        return {
            name: None if name != required_column and rng.random() < 0.05 else value
            for name, value in row.items()
        }

    def make_random_event() -> dict:
        ts = (
            rng.choice(OUT_OF_RANGE_TIMESTAMPS)
            if rng.random() < 0.03
            else rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS)
        )
        row = make_event(
            artist=rng.choice(ARTISTS),
            song=rng.choice(TITLES),
            page=rng.choice(PAGES),
            level=rng.choice(LEVELS),
            location=rng.choice(LOCATIONS),
            useragent=rng.choice(AGENTS),
            gender=rng.choice(["F", "M", "Nonbinary", "é"]),
            lastname=rng.choice(["Lee", "lee", "ß" * 26]),
            length=rng.choice(DOUBLES),
            registration=rng.choice(
                [*map(float, BASE_TIMESTAMPS[1:]), math.nan, -math.inf, 1e30]
            ),
            iteminsession=rng.randrange(3),
            status=rng.choice([200, 399, 400, 404]),
            userid=rng.choice([1, 1, 2, 2, -3, 2**40, rng.randrange(5, 30)]),
            sessionid=rng.randrange(4),
            ts=ts,
            log_date=date(2018, 12, 24) + timedelta(days=rng.choice([0, 1, 7, 8, 15])),
        )
        return inject_nulls(row, required_column="log_date")

    def make_random_song() -> dict:
        row = make_song(
            artist_id=rng.choice(
                [f"AR{rng.randrange(25)}", "AR1", "", "A" * 18 + rng.choice("xy")]
            ),
            song_id=rng.choice(
                [f"SO{rng.randrange(40)}"] * 4 + ["", "S" * 18 + rng.choice("xy")]
            ),
            artist_name=rng.choice([*ARTISTS[:-1], f"Solo {rng.randrange(9)}"]),
            title=rng.choice(TITLES),
            artist_location=rng.choice(["", "East", "West"]),
            artist_latitude=rng.choice(COORDINATES),
            artist_longitude=rng.choice(COORDINATES),
            duration=rng.choice(DOUBLES),
            year=rng.choice([0, -5, 7, 1999, 2000]),
        )
        return inject_nulls(row)

    def to_noisy_json(fields: dict, numeric_keys: list[str]) -> str:
        fields = {
            key: value
            for key, value in fields.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        random_value = rng.random()
        if random_value < 0.08:
            return rng.choice(MALFORMED_LINES)
        if random_value < 0.3:
            fields[rng.choice(numeric_keys)] = rng.choice(RAW_NUMERIC_VALUES)
        elif random_value < 0.4:
            extra_value = rng.choice([{"ts": "x"}, ["{"], False, "true", None, 1])
            fields[rng.choice(["TS", 'quo"te\\', "é", ""])] = extra_value
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5)

    def to_log_line(row: dict) -> str:
        return to_noisy_json(
            {key: row[key.lower()] for key in LOG_KEYS}, ["userId", "status", "length"]
        )

    history = [make_random_event() for _ in range(900)]
    history += [
        {**row, "log_date": rng.choice([row["log_date"], date(2019, 1, 20)])}
        for row in history[:80]
    ]
    history += [{**row, "userid": 4} for row in history[:700] if row["userid"] == 2]
    songs = [make_random_song() for _ in range(90)]
    incoming_events = [make_random_event() for _ in range(200)] + history[:40]
    lines = [
        {
            "file_path": f"log_data/2019/02/2019-02-{i % 12:02}.json",
            "line_no": i // 12 + 1,
            "line_text": text,
        }
        for i, text in enumerate(map(to_log_line, incoming_events))
    ]
    valid_line = json.dumps(
        {key: make_event(userid=77)[key.lower()] for key in LOG_KEYS}
    )
    lines += [
        {"file_path": "log_data/blank.json", "line_no": 1, "line_text": " "},
        {
            "file_path": "log_data/a b+c%20é[1].json",
            "line_no": 1,
            "line_text": valid_line.replace(",", ",\r", 1) + "\r",
        },
    ]
    files = [
        {
            "file_path": f"song_data/{rng.choice('AB1')}/{rng.choice('AB')}/C/TR{i}.json",
            "modified_at": datetime(2019, 2, rng.randrange(1, 4)),
            "file_text": to_noisy_json(
                make_random_song(), ["year", "duration"]
            ).replace(", ", rng.choice([", ", ",\n"])),
        }
        for i in range(60)
    ]
    files.append(
        {
            "file_path": "song_data/A/A/C/TREMPTY.json",
            "modified_at": datetime(2019, 2, 1),
            "file_text": "",
        }
    )
    return {
        "log_events": history,
        "song_records": songs + songs[:10],
        "log_lines": lines,
        "song_files": files,
    }
