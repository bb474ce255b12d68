"""Tests for data quality rules and the split into clean and quarantined rows."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    validate,
)
from tallyhouse.plans.ingest import ingest
from tests.builders import AS_OF, write_landing_file, line, txn, values


def test_reports_reject_reason_for_each_failed_rule(make):
    cases = [
        ({}, ""),
        ({"transaction_id": "", "customer_id": ""}, ""),
        ({"event_timestamp": "pending", "merchant_category": None}, ""),
        ({"event_date": "2026-04-30", "amount": "0.01"}, ""),
        ({"transaction_id": None}, "null_transaction_id"),
        ({"customer_id": None}, "null_customer_id"),
        ({"amount": None}, "null_amount"),
        ({"amount": "0"}, "nonpositive_amount"),
        ({"amount": "-50"}, "nonpositive_amount"),
        ({"currency": "usd"}, "bad_currency"),
        ({"currency": None}, "bad_currency"),
        ({"transaction_type": "refund"}, "bad_type"),
        ({"transaction_type": None}, "bad_type"),
        ({"event_date": "2026-02-30"}, "bad_date"),
        ({"event_date": "2026-05-01"}, "future_date"),
        ({"event_date": None, "amount": None}, "null_amount,bad_date"),
    ]
    raw_df = make.raw(
        *[txn("t", batch_id=i) | overrides for i, (overrides, _) in enumerate(cases)]
    )
    assert values(
        validate(raw_df, AS_OF), "batch_id", "reject_reasons", "is_valid"
    ) == [(i, reasons, not reasons) for i, (_, reasons) in enumerate(cases)]


def test_event_on_as_of_date_is_valid(make):
    raw_df = make.raw(txn("t", event_date="2099-01-01"))
    assert values(validate(raw_df, date(2099, 1, 1)), "is_valid") == [True]


def test_future_date_check_accepts_per_row_as_of_column(make):
    raw_df = make.raw(
        txn("a", event_date="2026-04-01"), txn("b", event_date="2026-04-02")
    )
    assert values(
        get_valid_records(validate(raw_df, col("source_day"))), "transaction_id"
    ) == ["a"]


def test_applies_custom_validation_rules(make):
    raw_df = make.raw(txn("a", amount="5000"), txn("b", amount=None), txn("c"))
    validated_df = validate(raw_df, AS_OF, {"too_large": col("amount") > 1000})
    assert values(validated_df, "transaction_id", "reject_reasons") == [
        ("a", "too_large"),
        ("b", "null_amount"),
        ("c", ""),
    ]


def test_ingest_casts_clean_rows_and_preserves_raw_lines_in_quarantine(spark, tmp_path):
    # The truncated line is synthetic test data.
    invalid_line = line("b", currency=None)
    truncated_line = line("c")[:30]
    write_landing_file(
        tmp_path,
        "2026-04-02",
        line("a", event_date="2026-4-1"),
        invalid_line,
        truncated_line,
    )
    clean_df, quarantine_df = ingest(spark, str(tmp_path), AS_OF)
    assert dict(clean_df.dtypes)["event_timestamp"] == "timestamp"
    assert values(clean_df, "transaction_id", "event_date") == [("a", "2026-04-01")]
    assert values(quarantine_df, "reject_reasons", "raw_line") == [
        ("bad_currency", invalid_line),
        ("corrupt", truncated_line),
    ]


_INVALID_FIELDS_STRATEGY = st.fixed_dictionaries(
    {},
    optional={
        "amount": st.none() | st.decimals(-5, 5, places=2),
        "currency": st.none() | st.text(max_size=3),
        "transaction_type": st.none() | st.just("deposit"),
        "event_date": st.none()
        | st.dates().map(str)
        | st.text("0129-T :", max_size=12),
        "event_timestamp": st.none() | st.text("0129-T :+Z.", max_size=25),
    },
)


@settings(max_examples=5, deadline=None, database=None)
@given(row_overrides=st.lists(_INVALID_FIELDS_STRATEGY, min_size=20, max_size=40))
def test_every_row_is_either_clean_or_quarantined(make, row_overrides):
    raw_df = make.raw(
        *[txn("t", batch_id=i) | overrides for i, overrides in enumerate(row_overrides)]
    )
    validated_df = validate(raw_df, AS_OF)
    combined_df = (
        get_valid_records(validated_df)
        .select("batch_id")
        .union(get_rejected_records(validated_df).select("batch_id"))
    )
    assert values(combined_df) == list(range(len(row_overrides)))
