"""Tests for column expressions on edge cases that a naive implementation gets wrong."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from matchmart.functions import figures, results, text
from tests.support.rows import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, settings, request):
    """Return a function that evaluates an expression on strings, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def apply_expression(expression, values):
        df = make_df(spark, [(value,) for value in values], "text STRING")
        return dict(df.select("text", expression(col("text"))).collect())

    return apply_expression


def test_matchweek_parses_integer_after_last_hyphen(evaluate):
    expected = {
        "Regular Season - 5": 5,
        "7": 7,
        "x - -3": 3,
        "x -12 ": 12,
        "x -\t4 ": 4,
    }
    expected |= dict.fromkeys(
        ["Last 16", "x - 5.0", "", "x – 5", "x - 99999999999", None]
    )
    assert evaluate(text.matchweek, expected) == expected


def test_match_date_ignores_time_and_offset(evaluate):
    expected = {
        "2024-08-25T23:30:00-05:00": date(2024, 8, 25),
        "2024-02-29": date(2024, 2, 29),
    }
    expected |= dict.fromkeys(
        ["2023-02-30T10", "2024-8-5T10", "2024", " 2024-08-25", "0000-01-01"]
    )
    assert evaluate(text.match_date, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"2.0": 2, "-7": -7, " 3 ": 3, "2147483647": 2**31 - 1},
            ["2.5", "2147483648"],
        ),
        (
            "bigint",
            {"9007199254740993.0": 2**53 + 1},
            ["9223372036854775808", "1_0", "٣"],
        ),
        (
            "decimal(3,1)",
            {"7.25": Decimal("7.3"), " 7 ": Decimal(7)},
            ["99.95", "7,1", "NaN", "-"],
        ),
        (
            "decimal(3,1)",
            {
                "7e0000": 7,
                f"0.{'0' * 1000}7E+1001": 7,
                f"7e-{'9' * 30}": 0,
                "0e99999": 0,
            },
            ["1e1000", f"1e{'9' * 400}", "1e", "e1"],
        ),
        ("boolean", {"True": True, "fALSE": False}, ["yes", "1", "t", " true"]),
        (
            "date",
            {"2021-02-28": date(2021, 2, 28)},
            ["2021-02-30", "2021-02-28T10", "2021-2-3"],
        ),
    ],
)
def test_to_type_parses_strings_strictly(evaluate, data_type, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(lambda value: text.to_type(value, data_type), expected) == expected


def test_is_number_accepts_large_exponents(evaluate):
    assert evaluate(text.is_number, ["1e1000", "1e"]) == {"1e1000": True, "1e": False}


def test_win_rate_label_matches_python_float_formatting(spark):
    records = [(wins, played) for played in range(81) for wins in range(played + 1)]
    label = results.percent_label(results.win_rate(col("wins"), col("played")))
    labelled_df = make_df(spark, records, "wins BIGINT, played BIGINT").withColumn(
        "label", label
    )
    for wins, played, actual in labelled_df.collect():
        assert actual == f"{wins / played * 100 if played else 0:.1f}%"


def test_mean_rating_avoids_double_rounding(spark):
    ratings = [(Decimal("7.1"),)] * 100 + [(Decimal("7.0"),)] * 1901 + [(None,)]
    df = make_df(spark, ratings, "rating DECIMAL(3,1)")
    assert df.agg(figures.mean_rating("rating")).first()[0] == Decimal("7.00")
