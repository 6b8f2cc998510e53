from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gatelag.functions.csv_text import field_count, split_fields
from gatelag.functions.labels import delay_class, max_delay_class
from gatelag.functions.parsing import parse_clock_minutes, parse_integer
from gatelag.sources.tables import create_small_dataframe
from tests.support import session_setting

# The malformed inputs are synthetic test data.
INTEGER_PARSE_CASES = {
    "-7": -7,
    "+5": 5,
    " 12\n": 12,
    "12.7": 12,
    "-3.9": -3,
    ".5": 0,
    "-.5": 0,
    "5.": 5,
    "0" * 30 + "5": 5,
}
INTEGER_PARSE_CASES |= {
    "2147483647.99": 2**31 - 1,
    "-2147483648": -(2**31),
    "0." + "9" * 30: 0,
}
INTEGER_PARSE_CASES |= dict.fromkeys(
    [
        "1e2",
        "2147483648",
        "NA",
        "",
        ".",
        "-",
        "+",
        "1 2",
        "1.2.3",
        "５",
        "\x015",
        "5\x7f",
        None,
    ]
)
HHMM_TO_MINUTES_CASES = {
    "0": 0,
    "5": 5,
    "45": 45,
    "930": 570,
    "0930": 570,
    "2359": 1439,
    "2400": 1440,
    "2530": 1530,
    "1275": 795,
}
HHMM_TO_MINUTES_CASES |= dict.fromkeys(
    [
        "NA",
        "",
        "12345",
        "00930",
        "9:30",
        "-30",
        "+30",
        "930.",
        " 930",
        "930\n",
        "９",
        None,
    ]
)


def evaluate(spark, expression, inputs, data_type="string") -> dict:
    return dict(
        create_small_dataframe(spark, [[value] for value in inputs], f"x {data_type}")
        .select("x", expression)
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_is_independent_of_ansi_mode(spark, ansi):
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        assert (
            evaluate(spark, parse_integer("x"), INTEGER_PARSE_CASES)
            == INTEGER_PARSE_CASES
        )
        assert (
            evaluate(spark, parse_clock_minutes("x"), HHMM_TO_MINUTES_CASES)
            == HHMM_TO_MINUTES_CASES
        )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0189.+- \t\x0b\x1ce٣", max_size=6), min_size=100, max_size=200)
)
def test_parse_integer_matches_reference_parser_on_arbitrary_text(spark, texts):
    def parse_with_regex(text):
        match = re.fullmatch(r"\s*([+-]?)(?=\.?\d)(\d*)\.?\d*\s*", text, re.ASCII)
        return match and int(f"{match[1]}0{match[2]}")

    assert evaluate(spark, parse_integer("x"), texts) == {
        text: parse_with_regex(text) for text in texts
    }


@pytest.mark.parametrize(
    ("width", "classes"),
    [
        (10, [0, 0, 1, 1, 2, 18, 18, 18, 19, 19]),
        (15, [0, 0, 1, 1, 1, 12, 12, 12, 13, 13]),
        (7, [0, 0, 1, 2, 2, 25, 26, 26, 26, 26]),
        (1, [0, 0, 2, 10, 11, 175, 176, 180, 181, 181]),
        (200, [0, 0, 1, 1, 1, 1, 1, 1, 1, 1]),
    ],
)
def test_class_boundaries(spark, width, classes):
    expected = dict(
        zip([-5, 0, 1, 9, 10, 174, 175, 179, 180, 2**31 - 1], classes)
    ) | {None: None}
    assert evaluate(spark, delay_class("x", width), expected, "int") == expected
    assert max_delay_class(width) == classes[-1]


def test_delay_class_handles_fractional_predictions(spark):
    expected = {-0.1: 0, 0.1: 1, 9.999: 1, 10.0: 2, 1e12: 19}
    assert evaluate(spark, delay_class("x"), expected, "double") == expected


@pytest.mark.parametrize("width", [0, -10, 2.5])
def test_class_width_must_be_a_positive_integer(width):
    with pytest.raises(ValueError, match="class width"):
        delay_class("x", width)


def test_quoted_commas_are_not_delimiters(spark):
    expected = {
        'a,"b,c",d': ["a", "b,c", "d"],
        "a,": ["a", ""],
        '"",""': ["", ""],
        'a"b,c"d': ['a"b', 'c"d'],
    }
    assert evaluate(spark, split_fields(col("x")), expected) == expected
    assert evaluate(spark, field_count(col("x")), expected) == {
        line: len(fields) for line, fields in expected.items()
    }
