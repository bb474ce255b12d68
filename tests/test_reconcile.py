"""Tests for reconciling loaded facts against manifests."""

import pytest

from tallyhouse.operators import reconcile
from tallyhouse.operators.validation import validate
from tests.builders import AS_OF, entry, txn, values


@pytest.fixture
def facts(make):
    return make.facts(
        *[txn(f"t{day}", event_date=f"2026-04-0{day}") for day in (1, 2, 3, 4, 6)]
    )


@pytest.fixture
def manifest(make):
    return make.manifest(
        entry("2026-04-01", 4, 10.0, bad=2, duplicates=1),
        entry("2026-04-01", 4, 10.0, bad=2, duplicates=1),
        entry("2026-4-1", None, float("nan"), bad=None),
        entry("2026-04-02", 2, 10.0),
        entry("2026-04-03", 3, 10.0),
        entry("2026-04-04", 1, 10.005),
        entry("2026-04-05", 2, 20.0),
        entry("someday", 1, 5.0, bad=2),
    )


def test_daily_reconciliation_tolerates_one_row_delta_and_any_sum_delta(
    facts, manifest
):
    result_df = reconcile.reconcile_days(facts, manifest)
    assert values(
        result_df, "event_date", "row_delta", "sum_delta", "status", "notes"
    ) == [
        ("2026-04-01", 3, "0.00", "OK", "expected loss ~3 (bad+dupes)"),
        ("2026-04-02", 1, "0.00", "OK", "expected loss ~0 (bad+dupes)"),
        ("2026-04-03", 2, "0.00", "MISMATCH", "investigate"),
        ("2026-04-04", 0, "0.01", "OK", "expected loss ~0 (bad+dupes)"),
        ("2026-04-05", 2, "20.00", "MISMATCH", "investigate"),
    ]


def test_strict_reconciliation_requires_matching_days_counts_and_sums(facts, manifest):
    assert values(
        reconcile.reconcile_days_strictly(facts, manifest), "event_date", "status"
    ) == [
        ("2026-04-01", "OK"),
        ("2026-04-02", "ROW_MISMATCH"),
        ("2026-04-03", "ROW_MISMATCH"),
        ("2026-04-04", "SUM_MISMATCH"),
        ("2026-04-05", "MISSING_DAY"),
        ("2026-04-06", "UNEXPECTED_DAY"),
    ]


def test_report_aggregates_days_listed_in_manifest(facts, manifest):
    report_df = reconcile.build_report(reconcile.reconcile_days(facts, manifest), 2, 1)
    assert values(reconcile.summarize_report(report_df)) == [
        (12, 4, 2, 1, 5, 3, 2, "2026-04-03,2026-04-05")
    ]


def test_manifest_audit_reports_issues_ignored_by_reconciliation(manifest):
    assert values(reconcile.audit_manifest(manifest), "issue", "occurrences") == [
        ("impossible_counts", 1),
        ("missing_number", 1),
        ("repeated", 1),
        ("unusable_date", 1),
    ]


def test_batch_reconciliation_assigns_first_matching_status(make):
    raw_df = make.raw(
        *[txn(f"t{n}", batch_id=n) for n in (1, 3, 4, 5, 6, 6)], txn(None, batch_id=6)
    )
    manifest_df = make.manifest(
        entry(None, 0, 0.0, batch_id=2),
        entry(None, 2, 10.0, batch_id=3),
        entry(None, 1, 10.0, bad=1, batch_id=4),
        entry(None, 1, 9.99, batch_id=5),
        entry(None, 3, 10.0, bad=1, duplicates=1, batch_id=6),
    )
    result_df = reconcile.reconcile_batches(validate(raw_df, AS_OF), manifest_df)
    assert values(result_df, "batch_id", "status") == [
        (1, "UNLISTED"),
        (2, "NOT_RECEIVED"),
        (3, "COUNT_MISMATCH"),
        (4, "LOSS_MISMATCH"),
        (5, "SUM_MISMATCH"),
        (6, "OK"),
    ]
    assert values(reconcile.find_incomplete_batches(raw_df, manifest_df)) == [3]


def test_only_received_batches_with_expected_row_count_can_be_incomplete(make):
    raw_df = make.raw(*[txn("t", batch_id=batch_id) for batch_id in (1, 2, 3)])
    entries = [
        entry(None, row_count, None, batch_id=batch_id)
        for batch_id, row_count in ((1, 1), (2, 5), (4, 5))
    ]
    assert values(
        reconcile.find_incomplete_batches(raw_df, make.manifest(*entries))
    ) == [2]
