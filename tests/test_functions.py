"""Tests for column expressions on hand-picked values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from panelcast.functions import categories, clock, csv_text, geohash, numeric
from panelcast.sources.tables import create_literal_table


@pytest.fixture
def check(spark):
    def assert_cases(function, cases, dtype="string"):
        df = create_literal_table(
            spark, [(value,) for value in cases], f"given {dtype}"
        )
        results = [result for (result,) in df.select(function(col("given"))).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_time_slot_maps_padded_and_unpadded_times_to_quarter_hour(check):
    check(
        clock.time_slot,
        {"0:0": 0, "2:15": 9, "02:15": 9, "2:29": 9, "23:45": 95, "23:59": 95},
    )


def test_time_slot_is_null_for_invalid_time(check):
    invalid = [
        "24:0",
        "2:60",
        "7.30",
        "",
        ":",
        " 2:15",
        "2:15\n",
        "２:15",
        "+2:15",
        "2:15:0",
        None,
    ]
    check(clock.time_slot, dict.fromkeys(invalid))


def test_is_padded_detects_leading_zero_in_hour_or_minute(check):
    check(
        clock.is_padded,
        {"02:15": True, "2:00": True, "0:0": False, "10:30": False, "00": False},
    )


def test_hour_range_is_inclusive_and_wraps_around_midnight(check):
    check(
        lambda hour: clock.in_hour_range(hour, 7, 10),
        {6: 0, 7: 1, 10: 1, 11: 0, None: None},
        "int",
    )
    check(
        lambda hour: clock.in_hour_range(hour, 22, 5),
        {21: 0, 22: 1, 0: 1, 5: 1, 6: 0},
        "int",
    )


def test_periods_are_six_hours_long(check):
    check(clock.period, {0: 0, 5: 0, 6: 1, 11: 1, 12: 2, 17: 2, 18: 3, 23: 3}, "int")


def test_weekdays_start_on_day_one(check):
    check(clock.weekday, {1: 0, 7: 6, 8: 0, 48: 5, 0: None, -1: None}, "int")


def test_missing_or_invalid_geohash_digit_decodes_to_zero(check):
    cases = {
        "qp09zb": 31,
        "qp09bb": 10,
        "qp09ai": 0,
        "qp09Zb": 0,
        "qp09": 0,
        "😀p09zb": 31,
    }
    check(lambda cell: geohash.digit_value(cell, 5), cases)


def test_categories_match_exactly(check):
    check(
        lambda text: categories.equals_flag(text, "Yes"),
        {"Yes": 1, "yes": 0, "Yes ": 0, None: 0},
    )
    check(
        lambda text: categories.ordinal_encode(text, ["a", "b"]),
        {"a": 0, "b": 1, "B": -1, None: -1},
    )


def test_clip_preserves_null(check):
    check(numeric.clip, {-0.1: 0.0, 0.4: 0.4, 1.2: 1.0, None: None}, "double")


def test_lines_split_on_lf_and_crlf_but_not_bare_cr(check):
    check(
        csv_text.lines,
        {"a\r\nb\n": ["a", "b", ""], "a\rb\r": ["a\rb\r"], "\r\r\n": ["\r", ""]},
    )
    check(
        csv_text.header_line, {"\ufeffa,b\r\nc": "a,b", "a\r": "a\r", "": "", "\na": ""}
    )


def test_quoted_fields_may_contain_commas_and_quotes(check):
    cases = {
        "a, b,,": ["a", " b", "", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        ',"""",$1\\': ["", '"', "$1\\"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    check(csv_text.fields, cases)


def test_numbers_are_parsed_strictly(check):
    invalid_ints = dict.fromkeys(["4x", " 4", "4.0", "2147483648", "٤"])
    check(
        lambda text: csv_text.number(text, "int"), {"+04": 4, "-7": -7} | invalid_ints
    )
    invalid_doubles = dict.fromkeys(["inf", "1e999", "0,31", "1d", "0x1p3", ".", "1 "])
    check(
        lambda text: csv_text.number(text, "double"),
        {".5": 0.5, "5.E-1": 0.5} | invalid_doubles,
    )
