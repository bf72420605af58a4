"""Tests for parsing raw strings into typed values. The malformed inputs are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendwatch.functions import parsing
from lendwatch.functions.values import display_name
from lendwatch.sources.scratch import create_local_dataframe


@pytest.fixture(scope="module")
def parse(spark):
    def apply_parser(parser, texts):
        df = create_local_dataframe(spark, zip(texts), "text string")
        return dict(df.select("text", parser("text")).collect())

    return apply_parser


def test_parses_numbers_with_underscores(parse):
    expected = {
        "12.5_": 12.5,
        "__10__": 10,
        "4.5e3": 4500,
        " -3 ": -3,
        "+1_0": 10,
        ".5": 0.5,
    }
    expected |= dict.fromkeys(
        [
            "_",
            "",
            "1,000",
            "1d",
            "2f",
            "0x1p3",
            "nan",
            "Infinity",
            "1e999",
            "١٢",
            "5\n",
            None,
        ]
    )
    assert parse(parsing.underscored_number, expected) == expected


def test_parses_durations_as_months(parse):
    expected = {
        "10 Years and 9 Months": 129,
        "1 Year": 12,
        "7 Months": 7,
        "2 Months and 3Years": 38,
        "4 Years (was 9 Years)": 48,
        "1.5 Years": 60,
        "3 years": 0,
        "junk": 0,
        "178956970 Years and 7 Months": 2**31 - 1,
        "178956970 Years and 8 Months": None,
        None: None,
    }
    assert parse(parsing.duration_months, expected) == expected


def test_parses_only_integers_that_fit_target_type(parse):
    expected = {"12": 12, " +12.00 ": 12, "-0": 0, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["2147483648", "12.5", "1e3", "", "NA", None])
    assert parse(lambda text: parsing.whole_number(text, "int"), expected) == expected


def test_parses_large_ids_without_precision_loss(parse):
    assert parse(parsing.whole_number, ["9007199254740993.0"]) == {
        "9007199254740993.0": 2**53 + 1
    }


def test_parses_only_valid_iso_dates(parse):
    expected = {" 2024-02-29 ": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2025-02-29", "2026-4-1", "2026-04", "2026-04-01T00", "0000-01-01", "1/4/2026"]
    )
    assert parse(parsing.calendar_day, expected) == expected


def test_missing_tokens_match_exactly(parse):
    expected = dict.fromkeys(parsing.MISSING_TOKENS) | {
        " NA": " NA",
        "na": "na",
        "_": "_",
    }
    assert parse(parsing.present_text, expected) == expected


def test_formats_display_names(parse):
    expected = {"random_forest": "Random Forest", "my_GBT_v2": "My Gbt V2"}
    assert parse(display_name, expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é😀', max_size=6), min_size=1, max_size=6), max_size=30
    )
)
def test_csv_fields_round_trip(parse, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = dict(zip(buffer.getvalue().splitlines(), records))
    assert parse(parsing.csv_fields, expected) == expected


def test_parses_very_long_fields_without_truncation(parse):
    field = 'a, "b" ' * 50_000
    line = '1,"' + field.replace('"', '""') + '",2'
    assert parse(parsing.csv_fields, [line]) == {line: ["1", field, "2"]}
    duration_text = "1" * 200_000 + " and 3 Months"
    assert parse(parsing.duration_months, [duration_text]) == {duration_text: 3}
