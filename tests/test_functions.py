"""Tests for date, timestamp and money column expressions."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, explode, lit

from tallyhouse.functions.dates import part_of_day, period_starts, time_slot, utc_day
from tallyhouse.functions.money import booking_rate, convert_amount, total
from tallyhouse.functions.parsing import parse_date, parse_timestamp
from tests.builders import values


def apply_column_function(
    make, function, cases: dict, data_type: str = "string"
) -> dict:
    input_df = make.frame(f"given {data_type}", [(case,) for case in cases])
    return dict(values(input_df.select("given", function(col("given")))))


def test_parse_date_accepts_partial_dates_and_time_suffixes(make):
    cases = {
        "2026-04-07": "2026-04-07",
        "2026-4-7": "2026-04-07",
        "2026-04": "2026-04-01",
        "2026": "2026-01-01",
        " 2026-04-07\t": "2026-04-07",
        "2026-04-7 ": "2026-04-07",
        "2026-04-07T99:99": "2026-04-07",
        "2026-04-07 at noon": "2026-04-07",
        "0999-01-01": "0999-01-01",
        "9999-12-31": "9999-12-31",
    }
    assert apply_column_function(make, parse_date, cases) == cases


def test_parse_date_returns_null_for_invalid_input(make):
    inputs = [
        None,
        "",
        "n/a",
        "2026-02-30",
        "202604",
        "+2026-04-07",
        "0000-01-01",
        "2026-04T1",
    ]
    cases = dict.fromkeys(
        [*inputs, "07/04/2026", "2026-04-07x", "2026-04-1\x01", "02026-4-07"]
    )
    assert apply_column_function(make, parse_date, cases) == cases


def test_parse_timestamp_assumes_utc_unless_offset_is_given(make):
    cases = {
        "2026-04-07T16:11:57": "2026-04-07T16:11:57",
        "2026-04-07 16:11:57": "2026-04-07T16:11:57",
        "2026-04-07T16:11:57.25Z": "2026-04-07T16:11:57.250000",
        "2026-04-07T16:11:57+05:30": "2026-04-07T10:41:57",
        " 2026-4-7T16:11-0400 ": "2026-04-07T20:11:00",
        "2026-04": "2026-04-01T00:00:00",
        "1969-12-31T23:59:59": "1969-12-31T23:59:59",
        # This time falls in a daylight saving gap in the session time zone.
        "2026-03-08T02:30:00": "2026-03-08T02:30:00",
    }
    assert apply_column_function(make, parse_timestamp, cases) == cases


def test_parse_timestamp_returns_null_for_invalid_input(make):
    inputs = [
        None,
        "",
        "pending",
        "now",
        "10:00",
        "2026-04-07T24:00:00",
        "2026-02-30T10:00:00",
    ]
    cases = dict.fromkeys(
        [*inputs, "2026-04-07T10:00:00 Europe/Paris", "2026-04-07T10:00:0Z"]
    )
    assert apply_column_function(make, parse_timestamp, cases) == cases


def test_days_and_time_buckets_use_utc(make):
    timestamps = ["1969-12-31T23:59:59", "1970-01-01T00:00:00", "1970-01-01T23:30:00"]

    def evaluate(function) -> list:
        return list(
            apply_column_function(make, function, timestamps, "timestamp").values()
        )

    assert evaluate(utc_day) == ["1969-12-31", "1970-01-01", "1970-01-01"]
    assert evaluate(lambda ts: time_slot(ts, timedelta(hours=1))) == [-1, 0, 23]
    assert evaluate(lambda ts: part_of_day(ts, 4)) == [3, 0, 3]


@pytest.mark.parametrize(
    ("unit", "starts"),
    [
        ("day", ["2026-01-31", "2026-02-01", "2026-02-02"]),
        ("week", ["2026-01-26", "2026-02-02"]),
        ("month", ["2026-01-01", "2026-02-01"]),
    ],
)
def test_period_starts_cover_date_range(spark, unit, starts):
    periods = period_starts(lit(date(2026, 1, 31)), lit(date(2026, 2, 2)), unit)
    assert values(spark.range(1).select(explode(periods))) == starts


def test_amounts_convert_exactly_and_round_half_away_from_zero(make):
    cases = [
        ("-0.50", "GBP", "-0.64"),
        ("0.50", "GBP", "0.64"),
        ("1.25", "INR", "0.02"),
        ("100.00", None, "100.00"),
        ("100.00", "EUR", "108.00"),
        ("100.00", "GBP", "127.00"),
        ("100.00", "JPY", "100.00"),
        ("100.00", "USD", "100.00"),
        ("10000.00", "INR", "120.00"),
        ("9999999999999999.99", "EUR", None),
        ("9999999999999999.99", "USD", "9999999999999999.99"),
    ]
    amounts_df = make.frame("amount decimal(18,2), currency string", cases)
    amount_usd = convert_amount(col("amount"), booking_rate(col("currency")))
    assert values(amounts_df.withColumn("usd", amount_usd)) == cases


def test_total_is_zero_for_empty_input(make):
    assert values(make.facts().agg(total("amount"))) == ["0.00"]
