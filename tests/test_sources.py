"""Test reading source directories and decoding records. The malformed JSON here is synthetic test data."""

import gzip
import json
import os

import pytest
from playmart.sources.path_list import JsonPath, parse_path
from playmart.sources.records import decode_log, decode_songs
from tests.support import PATH_LIST, make_df, rows, make_song


def make_lines_df(spark, lines):
    return make_df(
        spark,
        "file_path line_no text",
        [("f", line_no, line) for line_no, line in enumerate(lines, 1)],
    )


def test_record_must_be_single_json_object(spark):
    lines_by_verdict = {
        "blank": ["", " \t\r"],
        "good": [
            "{}",
            ' {"ts": 1}\r',
            '{"ts": null}',
            '{"userId": "  "}',
            '{"other": {"ts": "x"}}',
            '{"TS": "x"}',
        ],
        "bad_number": [
            '{"userId": "x9"}',
            '{"ts": "1541106106796.0"}',
            '{"status": 200.5}',
            '{"length": true}',
        ],
        "not_object": [
            *[
                "plain text",
                "null",
                "1",
                '"text"',
                "[]",
                '[{"ts": 1}]',
                '{"ts": 1',
                "{'ts': 1}",
                '{"ts": 1,}',
            ],
            *[
                '{"ts": 1}{"ts": 2}',
                '{"ts": 1},{"ts": 2}',
                '{"ts": 1} x',
                '{"ts": 1}]',
                '{"ts": 01}',
                '{"a": NaN}',
            ],
            '{"ts": 1},{"end of record": "1"}]',
        ],
    }
    lines = [line for group in lines_by_verdict.values() for line in group]
    decoded_df = decode_log(make_lines_df(spark, lines), PATH_LIST).rows.select(
        "line_no", "verdict"
    )
    assert {lines[line_no - 1]: verdict for line_no, verdict in rows(decoded_df)} == {
        line: verdict for verdict, group in lines_by_verdict.items() for line in group
    }


def test_rejected_record_reports_first_invalid_column_and_raw_text(spark):
    line = '{"userId": "x", "status": "OK"} '
    rejected_df = decode_log(make_lines_df(spark, [line]), PATH_LIST).bad()
    assert rows(rejected_df) == [("log", "f", 1, "bad_number", "status", line)]


def test_path_list_maps_json_keys_to_columns(spark):
    paths = ["$['song']", "$['Song']", "$.who.names[1]", "not a path", *PATH_LIST[4:]]
    record = json.dumps(
        {"song": "lower", "Song": "upper", "who": {"names": ["a", "b"]}, "gender": "F"}
    )
    valid_df = decode_log(make_lines_df(spark, [record]), paths).good()
    result_df = valid_df.select("artist", "auth", "firstname", "gender", "song")
    assert rows(result_df) == [("lower", "upper", "b", None, "lower")]


def test_rejects_path_list_of_wrong_length(spark):
    with pytest.raises(ValueError, match="17 paths for 18 columns"):
        decode_log(make_lines_df(spark, ["{}"]), PATH_LIST[1:])


@pytest.mark.parametrize(
    "path, parsed",
    [
        ("$['user id']", JsonPath("user id")),
        ('$["a.b"]', JsonPath("a.b")),
        ("$['a']['b'][0]", JsonPath("a", "['b'][0]")),
        ("userId", None),
        (None, None),
    ],
)
def test_parses_json_path_notations(path, parsed):
    assert parse_path(path) == parsed


def test_oversized_text_is_truncated_or_rejected(spark):
    files_df = make_df(
        spark,
        "file_path text",
        [("f", json.dumps(make_song(title="é" * 30), indent=2))],
    )
    assert rows(decode_songs(files_df).good().select("title")) == [("é" * 25,)]
    assert rows(
        decode_songs(files_df, truncate=False).bad().select("reason", "column_name")
    ) == [("too_long", "title")]
