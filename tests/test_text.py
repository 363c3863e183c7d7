import random

import pytest

from chicane.functions.durations import clock_seconds, duration_micros, format_duration
from chicane.functions.text import (
    flag,
    forward_slashes,
    extract_json_number,
    number,
    whole_number,
)
from tests.support import create_df, values

# The malformed inputs in these cases are synthetic.
CASES = {
    number: {
        **{"7": 7.0, " -1.5\t": -1.5, "+03.25\r\n": 3.25},
        **dict.fromkeys(
            [None, "", "R", "nan", "1d", "1e3", "21,5", ".5", "5.", "٧", "1 2"]
        ),
    },
    whole_number: {
        **{
            "7": 7,
            "07": 7,
            "7.00": 7,
            "-3": -3,
            "999999999": 999_999_999,
            "0000000001": 1,
        },
        **dict.fromkeys([None, "7.5", "1000000000", "x"]),
    },
    flag: {
        **dict.fromkeys(["YES", " y ", "t", "1", "True\r\n"], True),
        **dict.fromkeys([None, "", "1.0", "on", "No", "yes please"], False),
    },
    duration_micros: {
        "0 days 00:01:30.250000": 90_250_000,
        "\t00:01:30.25\r\n": 90_250_000,
        " 1 days 00:00:00 ": 86_400_000_000,
        "-1 days +23:59:59": -1_000_000,
        "9999 days 99:59:59.999999": 864_273_599_999_999,
        **dict.fromkeys(
            [None, "", "NaT", "1:31.204", "0 days", "00:60:00", "00:00:60"]
        ),
        **dict.fromkeys(
            ["-1 days 23:59:59", "1 days +00:00:00", "00:00:01.1234567", "00:00:01."]
        ),
    },
    clock_seconds: {
        **{"1:30.250": 90.25, " 90.25 ": 90.25, "01:05": 65.0},
        **dict.fromkeys([None, "", "-", "nan", "DNF", "1:", ":5", "1:02:03", "-1:30"]),
    },
    forward_slashes: {
        r"a\b": "a/b",
        r"a\\b": "a/b",
        r"a\\\b": "a//b",
        "a//b": "a//b",
        None: None,
    },
}


def parse_texts(spark, parse, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(values(df.withColumn("value", parse("text")), "text", "value"))


@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parses_valid_text_and_tolerates_malformed_text(spark, parse):
    assert parse_texts(spark, parse, CASES[parse]) == CASES[parse]


def test_extract_json_number_requires_valid_json_and_numeric_value(spark):
    expected = {
        '{"a": {"b": 0.25}}': 0.25,
        ' {"a": {"b": 0}}\n': 0.0,
        '{"a": {"b": -5e-1}}': -0.5,
        '{"a": {"b": "0.25"}}': None,
        '{"a": {"b": true}}': None,
        '{"a": {"b": null}}': None,
        '{"a": [{"b": 1}]}': None,
        '{"a": {"b": 0.25}, "c": ': None,
        '{"a": {"b": 0.25}} and more': None,
        '{"a": {"b": 0.25}}, {}': None,
        "{'a': {'b': 0.25}}": None,
        "": None,
        None: None,
    }
    assert (
        parse_texts(spark, lambda column: extract_json_number(column, "a.b"), expected)
        == expected
    )


def test_duration_round_trips_with_microsecond_precision(spark):
    rng = random.Random(1)
    samples = [rng.randrange(-(10**n), 10**n) for n in range(3, 15) for _ in range(200)]
    micros_df = create_df(spark, "us bigint", [(us,) for us in (0, -1, 1, *samples)])
    formatted_df = micros_df.withColumn("text", format_duration("us"))
    assert formatted_df.where(
        ~duration_micros("text").eqNullSafe(formatted_df.us)
    ).isEmpty()


def test_format_duration_truncates_to_microseconds(spark):
    df = create_df(spark, "us double", [(90_250_000.5,), (-1e6,), (None,)])
    assert values(df.select(format_duration("us").alias("text")), "text") == [
        None,
        "-1 days +23:59:59.000000",
        "0 days 00:01:30.250000",
    ]
