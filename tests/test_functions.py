"""Tests for column functions: feed parsing, rounding, time bands and name normalization. Malformed inputs are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from coachyard.functions import feed, times
from coachyard.functions.names import fold_name
from coachyard.functions.numbers import rounded_percent, rounded_quotient
from tests.support import create_df, rows


def evaluate_expression(spark, expression, values, data_type="string"):
    return dict(
        rows(
            create_df(spark, f"value {data_type}", zip(values)).select(
                "value", expression
            )
        )
    )


def test_missing_tokens_are_matched_exactly(spark):
    missing = [None, *feed.MISSING_TOKENS]
    present = ["na", " ", "NA ", "Null", "NONE", "0"]
    expected = dict.fromkeys(missing, True) | dict.fromkeys(present, False)
    assert evaluate_expression(spark, feed.is_missing("value"), expected) == expected


def test_names_are_measured_in_code_points_and_not_trimmed(spark):
    expected = {
        "🚌🚌🚌": "🚌🚌🚌",
        " a ": " a ",
        "ñandú": None,
        "abc ": None,
        "NA": None,
    }
    assert evaluate_expression(spark, feed.parse_name("value", 3), expected) == expected


def test_timestamps_are_parsed_day_first_without_time_zone(spark_at_scale):
    expected = {
        "1/12/2024 6:05": datetime(2024, 12, 1, 6, 5),
        "01/12/2024 06:5": datetime(2024, 12, 1, 6, 5),
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "10/10/1582 0:0": datetime(1582, 10, 10),
        "29/02/2023 10:00": None,
        "01/12/0000 10:00": None,
        "1/12/24 6:05": None,
        "01/12/2024 24:00": None,
        "01/12/2024 06:05:00": None,
        "01/12/2024 06:05\n": None,
        "01/12/2024  06:05": None,
        "2024-12-01 06:05": None,
    }
    assert (
        evaluate_expression(spark_at_scale, feed.parse_time("value"), expected)
        == expected
    )


def test_timestamp_parsing_matches_reference_for_single_character_edits(spark):
    def parse_time_reference(text):
        match = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d?)", text, re.ASCII)
        try:
            return match and datetime(*(int(match[group]) for group in (3, 2, 1, 4, 5)))
        except ValueError:
            return None

    variants = {
        text[:position] + character + text[position + num_removed :]
        for text in ("30/11/2024 23:50", "1/2/2024 3:4")
        for position, character, num_removed in product(
            range(len(text) + 1), ["", *"0136 /:-+TZ٣"], (0, 1)
        )
    }
    assert evaluate_expression(spark, feed.parse_time("value"), variants) == {
        text: parse_time_reference(text) for text in variants
    }


def test_counts_round_half_away_from_zero_and_must_fit_int32(spark):
    valid = {
        "12.0": 12,
        "12.5": 13,
        "-2.5": -3,
        "-0.4": 0,
        "007": 7,
        "0" * 50 + "1": 1,
        "0.4" + "9" * 50: 0,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2147483647.5",
        "-2147483648.5",
        "9" * 50,
        "+5",
        "1e3",
        "5.",
        ".5",
        " 5",
        "5\n",
        "1,5",
        "-",
        "٣",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, feed.parse_count("value"), expected) == expected


def test_quotients_are_rounded_exactly(spark):
    rng = Random(0)
    pairs = [*product(range(-9, 10), range(-4, 5))]
    pairs += [
        (rng.randrange(-(2**61), 2**61), rng.randrange(1, 2**40)) for _ in range(100)
    ]

    def divide_and_round(dividend, divisor):
        quotient = Fraction(dividend, divisor)
        return int(quotient + Fraction(1 if quotient > 0 else -1, 2))

    result_df = create_df(spark, "a bigint, b bigint", pairs).select(
        "*", rounded_quotient(F.col("a"), F.col("b"))
    )
    assert rows(result_df) == [
        (a, b, divide_and_round(a, b) if b else None) for a, b in pairs
    ]


def test_percentages_round_ties_without_floating_point_error(spark):
    shares_df = create_df(
        spark,
        "part bigint, whole bigint",
        [(23, 160), (-23, 160), (23 * 10**16, 160 * 10**16), (1, 0)],
    )
    assert rows(shares_df.select(rounded_percent("part", "whole"))) == [
        (14.38,),
        (-14.38,),
        (14.38,),
        (None,),
    ]


@pytest.mark.parametrize(
    ("ranges", "peak_hours"),
    [(times.PEAK_HOURS, {6, 7, 8, 9, 16, 17, 18, 19}), ([(23, 23)], {23}), ([], set())],
)
def test_peak_hour_ranges_are_inclusive(spark, ranges, peak_hours):
    bands = evaluate_expression(
        spark, times.time_band(F.col("value"), ranges), range(24), "int"
    )
    assert bands == {
        hour: "Pico" if hour in peak_hours else "Valle" for hour in range(24)
    }


@pytest.mark.parametrize("count", [2, 500])
def test_date_filter_matches_only_selected_days(spark_at_scale, count):
    expected = {
        datetime(2024, 12, 23, 23, 59): False,
        datetime(2024, 12, 24): True,
        datetime(2024, 12, 25, 12): False,
        datetime(2024, 12, 26, 23, 59): True,
        datetime(2024, 12, 27): False,
    }
    date_filter = times.on_days(
        "value",
        [date(2024, 12, 26) - timedelta(days=2 * offset) for offset in range(count)],
    )
    assert (
        evaluate_expression(spark_at_scale, date_filter, expected, "timestamp_ntz")
        == expected
    )


def test_name_normalization_affects_only_case_spaces_and_spanish_accents(spark):
    expected = {
        "  RÁPIDO   Ñandú ": "rapido nandu",
        "Ra\u0301pido": "rapido",
        "São\tPaulo": "são\tpaulo",
    }
    assert evaluate_expression(spark, fold_name("value"), expected) == expected
