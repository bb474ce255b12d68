"""Tests for deduplication, enrichment and currency conversion."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.operators.dedup import get_latest_transactions, deduplicate_customers
from tallyhouse.operators.enrich import to_facts, with_fresh_attributes
from tallyhouse.operators.fx import (
    convert_at_booking_rates,
    convert_at_market_rates,
    get_closing_rates,
)
from tallyhouse.operators.lineage import classify_duplicates
from tests.builders import customer, quote, transaction_at, txn, values

DUPLICATE_TRANSACTIONS = [
    transaction_at(
        "corrected", "2026-04-01T10:00:00", amount="9", source_day="2026-04-09"
    ),
    transaction_at("corrected", "2026-04-01T12:00:00", amount="1"),
    txn("delivered again", amount="9"),
    txn("delivered again", amount="2", source_day="2026-04-02"),
    txn("identical", amount="3"),
    txn("identical", amount="3"),
    txn("single", amount="4"),
    txn("tied", amount="1"),
    txn("tied", amount="5"),
    txn("untimed", amount="9", event_timestamp=None),
    txn("untimed", amount="6"),
]


def test_keeps_latest_transaction_regardless_of_row_order(make):
    for rows in (DUPLICATE_TRANSACTIONS, DUPLICATE_TRANSACTIONS[::-1]):
        latest_df = get_latest_transactions(make.clean(*rows))
        assert values(latest_df, "amount") == [
            "1.00",
            "2.00",
            "3.00",
            "4.00",
            "5.00",
            "6.00",
        ]


def test_classifies_duplicates_as_exact_corrected_or_ambiguous(make):
    records_df = make.clean(*DUPLICATE_TRANSACTIONS).withColumn(
        "record_id", monotonically_increasing_id()
    )
    assert values(classify_duplicates(records_df), "transaction_id", "kind") == [
        ("corrected", "corrected"),
        ("delivered again", "ambiguous"),
        ("identical", "exact"),
        ("tied", "ambiguous"),
        ("untimed", "corrected"),
    ]


def test_customer_deduplication_keeps_one_record_without_merging_fields(make):
    customers_df = make.customers(
        customer("a", "gold", name=None), customer("a", None, name="Z"), customer(None)
    )
    assert values(
        deduplicate_customers(customers_df), "customer_id", "name", "tier"
    ) == [("a", "Z", None)]


def test_enrichment_neither_adds_nor_drops_facts(make):
    clean_df = make.clean(
        txn("known", currency="EUR"), txn("unknown", customer_id="ANN")
    )
    customers_df = make.customers(
        customer("ann", "gold"), customer("ann", "bronze"), customer(None)
    )
    facts_df = to_facts(clean_df, customers_df)
    assert values(
        facts_df, "transaction_id", "customer_country", "customer_tier", "amount_usd"
    ) == [
        ("known", "GB", "gold", "10.80"),
        ("unknown", None, None, "10.00"),
    ]


def test_attribute_refresh_overwrites_with_null_and_preserves_unmatched_customers(make):
    facts_df = make.facts(
        *[txn(cid, customer_id=cid, customer_tier="gold") for cid in ("a", "b")]
    )
    refreshed_df = with_fresh_attributes(facts_df, make.customers({"customer_id": "a"}))
    assert values(refreshed_df, "customer_id", "customer_tier", "changed") == [
        ("a", None, True),
        ("b", "gold", False),
    ]


def test_conversion_accepts_custom_booking_rates(make):
    converted_df = convert_at_booking_rates(
        make.clean(txn("t", currency="CHF")), {"CHF": Decimal("1.125")}
    )
    assert values(converted_df, "amount_usd") == ["11.25"]


QUOTES = [
    quote(1, "EUR", "2026-04-03", "1.1"),
    quote(2, "EUR", "2026-04-03", "1.2"),
    quote(3, "EUR", "2026-04-03", None),
    quote(4, "EUR", "2026-04-05", "0"),
    quote(5, "EUR", "2026-04-06", "1.3"),
    quote(6, "GBP", "2026-04-08", "2"),
]


def test_market_conversion_uses_latest_valid_quote_or_falls_back_to_booking_rate(make):
    days = ["2026-04-02", "2026-04-03", "2026-04-05", "2026-04-30"]
    clean_df = make.clean(*[txn(day, currency="EUR", event_date=day) for day in days])
    converted_df = convert_at_market_rates(clean_df, make.quotes(*QUOTES))
    assert values(converted_df, "event_date", "rate_date", "amount_usd") == [
        ("2026-04-02", None, "10.80"),
        ("2026-04-03", "2026-04-03", "12.00"),
        ("2026-04-05", "2026-04-03", "12.00"),
        ("2026-04-30", "2026-04-06", "13.00"),
    ]


def test_closing_rates_ignore_later_quotes(make):
    assert values(get_closing_rates(make.quotes(*QUOTES), date(2026, 4, 5))) == [
        ("EUR", "1.200000")
    ]
