"""Tests for column expressions against Python's built-in string, datetime and JSON handling."""

import json
import sys
import unicodedata
from datetime import UTC, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelsync.functions import json_text, names, timestamps
from reelsync.marks import compute_cutoffs, instant_from_micros, parse_instant
from reelsync.schemas import FILM
from tests.support import parse_utc

fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)
naive_datetime_lists = st.lists(
    st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), min_size=40, max_size=80
)


def evaluate(spark, expression, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def test_stripped_matches_python_for_whitespace_and_control_characters(spark):
    blank_chars = [
        character
        for character in map(chr, range(sys.maxunicode + 1))
        if character.isspace()
        or unicodedata.category(character) in ("Zs", "Zl", "Zp", "Cc", "Cf")
    ]
    texts = [f"{char} a{char}b {char}{char}" for char in blank_chars] + blank_chars
    assert evaluate(spark, names.stripped, texts) == [text.strip() for text in texts]


def test_normalized_name_normalizes_case_unicode_form_and_whitespace(spark):
    texts = [
        "  RENE\N{COMBINING ACUTE ACCENT}\t",
        "ΟΔΥΣΣΕΥΣ",
        "Й\N{NO-BREAK SPACE}\x1fЁ",
        "𐐀",
        "Straße",
        " ",
    ]
    expected = [
        " ".join(unicodedata.normalize("NFC", f"{text} {text}".lower()).split())
        for text in texts
    ]
    assert evaluate(
        spark, lambda text: names.normalized_name(text, text), [*texts, None]
    ) == [*expected, ""]


@fast_settings
@given(naive_datetime_lists)
@example(
    [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 4, 0, 0, 100),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
)
def test_utc_text_and_date_match_python(spark, naive_datetimes):
    instants = [dt.replace(tzinfo=UTC) for dt in naive_datetimes]
    assert evaluate(spark, timestamps.utc_text, instants, "TIMESTAMP") == list(
        map(str, instants)
    )
    assert evaluate(spark, timestamps.utc_date, instants, "TIMESTAMP") == [
        instant.date() for instant in instants
    ]


@fast_settings
@given(naive_datetime_lists, st.integers(-17 * 60, 17 * 60))
def test_parses_timestamps_with_utc_offset(spark, naive_datetimes, offset_minutes):
    instants = [
        dt.replace(tzinfo=timezone(timedelta(minutes=offset_minutes)))
        for dt in naive_datetimes
    ]
    assert (
        evaluate(spark, timestamps.offset_instant, list(map(str, instants))) == instants
    )


@fast_settings
@given(naive_datetime_lists)
@example(
    [
        datetime(2014, 10, 26, 1, 30),
        datetime(2011, 3, 27, 2, 30),
        datetime(2010, 10, 31, 2, 59, 59),
    ]
)
def test_parses_local_timestamps_with_historical_timezone_rules(spark, naive_datetimes):
    zone = ZoneInfo(timestamps.LOCAL_ZONE)
    expected = [
        dt.replace(tzinfo=zone, fold=0).astimezone(UTC) for dt in naive_datetimes
    ]
    assert (
        evaluate(spark, timestamps.local_instant, list(map(str, naive_datetimes)))
        == expected
    )
    assert [parse_instant(str(dt)) for dt in naive_datetimes] == expected


def test_is_json_object_rejects_truncated_and_malformed_json(spark):
    # Synthetic test data: a response truncated at every position, plus other invalid inputs.
    valid_json = json.dumps(
        {
            "items": [{"index": {"_id": 'a"}', "error": None}}, {"n": [1.5, True]}],
            "reached": True,
        }
    )
    invalid_inputs = [valid_json[:length] for length in range(len(valid_json))]
    invalid_inputs += [
        valid_json + "}",
        valid_json + valid_json,
        valid_json + " x",
        f"[{valid_json}]",
        "{'a': 1}",
        '{"a": tru}',
        "null",
        "1",
        None,
    ]
    invalid_inputs += [
        valid_json + suffix
        for suffix in (',"x":1', ',"x":{}', ',"text":{}', ',"reached":true}', ",", ",1")
    ]
    assert (
        evaluate(
            spark, json_text.is_json_object, [valid_json, f" {valid_json}\r", "{}"]
        )
        == [True] * 3
    )
    assert evaluate(spark, json_text.is_json_object, invalid_inputs) == [False] * len(
        invalid_inputs
    )


def test_watermarks_preserve_microsecond_precision():
    assert instant_from_micros(1_717_200_000_000_001) == parse_utc(
        "2024-06-01 00:00:00.000001"
    )
    assert compute_cutoffs({FILM: parse_instant("2024-06-01 06:00:00+03:00")}) == {
        FILM: parse_utc("2024-06-01 00:00")
    }


def test_rejects_negative_lookback():
    with pytest.raises(ValueError):
        compute_cutoffs({}, timedelta(seconds=-1))
