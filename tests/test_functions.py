import random
from datetime import date, datetime

import pytest

from playmart.functions.epoch import calendar_parts, start_time, utc_day, week_start
from playmart.functions.numbers import to_number
from playmart.functions.text import truncate_utf8, normalize_text
from tests.support import make_df, millis, rows, settings


def test_truncate_utf8_respects_character_boundaries(spark):
    rng = random.Random(1)
    cases = [
        ("".join(rng.choices("aé€🎶 ", k=rng.randrange(9))), rng.randrange(1, 13))
        for _ in range(500)
    ]
    result_df = make_df(spark, "text width", [*cases, (None, 3)]).select(
        truncate_utf8("text", "width")
    )
    assert rows(result_df) == [
        (text.encode()[:width].decode(errors="ignore"),) for text, width in cases
    ] + [(None,)]


def test_start_time_truncates_millis_toward_zero_and_is_null_out_of_range(spark):
    cases = {
        1541106106796: datetime(2018, 11, 1, 21, 1, 46),
        -1500: datetime(1969, 12, 31, 23, 59, 59),
        -999: datetime(1970, 1, 1),
        millis("2018-03-11T02:30"): datetime(2018, 3, 11, 2, 30),
        -62135596800000: datetime(1, 1, 1),
        253402300799999: datetime(9999, 12, 31, 23, 59, 59),
        -62135596800001: None,
        253402300800000: None,
        None: None,
    }
    assert (
        dict(rows(make_df(spark, "ts", zip(cases)).select("ts", start_time("ts"))))
        == cases
    )


def test_calendar_has_iso_weeks_calendar_years_and_sunday_as_zero(spark):
    timestamps_df = make_df(
        spark,
        "ts",
        zip(map(millis, ["2018-11-04T00:00", "2018-12-31T23:00", "2021-01-03T12:00"])),
    )
    assert rows(
        timestamps_df.select(
            *calendar_parts(start_time("ts")).values(), week_start(utc_day("ts"))
        )
    ) == [
        (0, 4, 44, 11, 2018, 0, date(2018, 10, 29)),
        (23, 31, 1, 12, 2018, 1, date(2018, 12, 31)),
        (12, 3, 53, 1, 2021, 0, date(2020, 12, 28)),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "type_name, accepted, refused",
    [
        (
            "int",
            {"39": 39, " +007 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "12.0", "1e2", "1\n", "١", "1L"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "x9", "- 1"],
        ),
        (
            "double",
            {"1e2": 100.0, "-.5": -0.5, "3.": 3.0},
            ["NaN", "Infinity", "1e999", "1.5d", "0x1p3", "3:41", "."],
        ),
    ],
)
def test_to_number_parses_strictly(spark, ansi, type_name, accepted, refused):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result_df = make_df(spark, "text", zip([*accepted, *refused])).select(
            "text", to_number("text", type_name)
        )
        assert dict(rows(result_df)) == {**accepted, **dict.fromkeys(refused)}


def test_normalizes_case_spacing_and_unicode_form(spark):
    texts_df = make_df(spark, "text", zip(["  CAFÉ   Noir ", "a\tb", "   ", None]))
    assert rows(texts_df.select(normalize_text("text"))) == [
        ("café noir",),
        ("a\tb",),
        ("",),
        (None,),
    ]
