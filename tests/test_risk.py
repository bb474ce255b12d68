"""Tests for risk monitor boundary conditions and stratified audit sampling."""

from collections import Counter

from tallyhouse.analytics import risk
from tests.builders import transaction_at, txn, values


def test_detects_duplicate_charges_within_two_minutes_across_midnight(make):
    timestamps = ["01T23:59:00", "01T23:59:00", "02T00:01:00", "02T00:03:00.5"]
    charges = [
        transaction_at(f"t{n}", f"2026-04-{ts}") for n, ts in enumerate(timestamps)
    ]
    facts = make.facts(
        *charges, transaction_at("other amount", "2026-04-02T00:00:00", amount="11")
    )
    duplicates_df = risk.find_duplicate_charges(facts)
    assert values(
        duplicates_df, "transaction_id", "previous_transaction_id", "gap_seconds"
    ) == [
        ("t1", "t0", 0.0),
        ("t2", "t1", 120.0),
    ]


def test_velocity_window_includes_both_bounds_and_all_ties(make):
    times = ["10:00:00", "10:30:00", "10:45:00", "11:00:00", "11:00:00", "11:30:00.001"]
    facts = make.facts(
        *[transaction_at(f"t{n}", f"2026-04-01T{ts}") for n, ts in enumerate(times)]
    )
    assert values(risk.velocity(facts), "transaction_id", "hour_count", "hour_usd") == [
        ("t3", 5, "50.00"),
        ("t4", 5, "50.00"),
    ]


def test_outliers_are_strictly_above_upper_iqr_fence(make):
    amounts = [1, 1, 2, 2, 2, 2, 5, 6]
    facts = [
        txn(f"t{n}", amount=usd, merchant_category=None)
        for n, usd in enumerate(amounts)
    ]
    assert values(risk.find_outliers(make.facts(*facts))) == [
        ("t7", None, "6.00", "1.00", "2.00", "5.00")
    ]


def test_stratified_sample_has_exact_quotas_and_ignores_row_order(make):
    rows = [txn(f"usd{n}") for n in range(301)]
    rows += [txn(f"eur{n}", currency="EUR", amount="9999.99") for n in range(100)]
    rows += [txn(f"large{n}", amount="10000") for n in range(3)]
    rows += [txn("", currency="", amount="-1", event_timestamp=None)]
    columns = ["transaction_id", "currency", "is_large", "stratum_rows", "weight"]
    sample = values(risk.stratified_sample(make.facts(*rows)), *columns)
    assert Counter(row[1:] for row in sample) == {
        ("USD", False, 301, 75.25): 4,
        ("EUR", False, 100, 100.0): 1,
        ("USD", True, 3, 1.0): 3,
        ("", False, 1, 1.0): 1,
    }
    assert (
        values(risk.stratified_sample(make.facts(*rows[::-1]).repartition(3)), *columns)
        == sample
    )
