"""Tests for loading, versioning and repairing the SCD Type 2 customer dimension."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.integrity import audit_histories
from tallyhouse.operators.scd2 import detect_changes, merge_changes, with_change_reasons
from tallyhouse.plans import dimension as jobs
from tallyhouse.schemas import CUSTOMER_DELETION
from tests.builders import (
    LOAD_DATE,
    OPEN_END_DATE,
    change,
    customer,
    txn,
    values,
    version,
)
from tests.failures import stopped_before_publishing

MID_MONTH = date(2026, 4, 16)


@pytest.fixture
def loaded(warehouse, make):
    extract_df = make.customers(customer("ann"), customer("bo", None), customer(None))
    jobs.load_dimension(warehouse, extract_df, LOAD_DATE)
    return warehouse


def history(warehouse, customer_id: str) -> list[tuple]:
    versions_df = warehouse.dimension.read().filter(f"customer_id = '{customer_id}'")
    return values(versions_df, "effective_from", "effective_to", "is_current", "tier")


def test_initial_load_creates_one_version_per_customer_and_rejects_null_ids(loaded):
    assert history(loaded, "ann") == [("2026-04-01", OPEN_END_DATE, True, "bronze")]
    assert len(set(values(loaded.dimension.read(), "customer_sk")) - {None}) == 2
    assert values(loaded.rejected_customers.read(), "reject_reason") == [
        "null_customer_id"
    ]


def test_detects_changes_only_in_tracked_attributes(make):
    stored = [
        version(customer_id, customer_id, "silver", "2026-01-01")
        for customer_id in ("absent", "renamed", "risen")
    ]
    stored += [version("k", "filled in", None, "2026-01-01", city=None)]
    incoming = [customer("renamed", "silver", name="B"), customer("risen", "gold")]
    incoming += [customer("filled in"), customer("joined")]
    changes_df = detect_changes(make.dimension(*stored), make.customers(*incoming))
    assert values(changes_df, "customer_id", "change_type", "changed_columns") == [
        ("absent", "absent", ""),
        ("filled in", "changed", "tier,city"),
        ("joined", "new", ""),
        ("renamed", "unchanged", ""),
        ("risen", "changed", "tier"),
    ]


def test_tracked_attributes_are_configurable(make):
    dimension_df = make.dimension(version("k", "ann", "bronze", "2026-01-01"))
    changes_df = make.changes(change(1, "ann", "bronze", "2026-02-01", country="NA"))
    assert values(
        detect_changes(dimension_df, changes_df, ["country"]), "changed_columns"
    ) == ["country"]
    assert values(merge_changes(dimension_df, changes_df, ["country"]), "country") == [
        "GB",
        "NA",
    ]


def test_merge_feed_expires_and_inserts_in_one_commit_and_is_idempotent(loaded, make):
    feed_df = make.changes(
        change(2, "ann", "gold", "2026-04-10"),
        change(3, "ann", "silver", "2026-04-09"),
        change(4, "bo", "gold", "2026-04-10"),
        change(5, "cy", "gold", "2026-04-10"),
    )
    assert jobs.merge_feed(loaded, feed_df, MID_MONTH) == 2
    assert jobs.merge_feed(loaded, feed_df, MID_MONTH) == 2
    new_version = ("2026-04-16", OPEN_END_DATE, True, "gold")
    assert history(loaded, "ann") == [
        ("2026-04-01", "2026-04-15", False, "bronze"),
        new_version,
    ]
    assert history(loaded, "bo") == [
        ("2026-04-01", "2026-04-15", False, None),
        new_version,
    ]
    assert history(loaded, "cy") == [new_version]


def test_empty_feed_leaves_table_unchanged(loaded, make):
    assert jobs.merge_feed(loaded, make.changes(), MID_MONTH) == 1


def test_merge_extract_versions_each_change_and_rejects_same_day_conflict(loaded, make):
    for tier, day in (("silver", 10), ("gold", 20), ("platinum", 20)):
        jobs.merge_extract(
            loaded, make.customers(customer("ann", tier)), date(2026, 4, day)
        )
    assert history(loaded, "ann") == [
        ("2026-04-01", "2026-04-09", False, "bronze"),
        ("2026-04-10", "2026-04-19", False, "silver"),
        ("2026-04-20", OPEN_END_DATE, True, "gold"),
    ]
    assert values(loaded.rejected_customers.read(), "tier", "reject_reason") == [
        ("platinum", "overtaken")
    ]


def test_dated_feeds_are_applied_once_across_restarts(loaded, make):
    feeds_df = make.changes(
        change(1, "ann", "platinum", "2026-04-01"),
        change(2, "ann", "gold", "2026-04-05"),
        change(3, "ann", "gold", "2026-04-18", name="Only the name"),
        change(4, "ann", "bronze", "2026-04-20"),
    )
    jobs.apply_feeds(loaded, feeds_df, through=MID_MONTH)
    assert jobs.apply_feeds(loaded, feeds_df) == jobs.apply_feeds(loaded, feeds_df) == 3
    assert history(loaded, "ann") == [
        ("2026-04-01", "2026-04-04", False, "bronze"),
        ("2026-04-05", "2026-04-19", False, "gold"),
        ("2026-04-20", OPEN_END_DATE, True, "bronze"),
    ]
    assert values(loaded.rejected_changes.read(), "change_id", "reject_reason") == [
        (1, "back_dated")
    ]


def test_late_arriving_record_is_rejected_not_lost(loaded, make):
    on_time_change = change(1, "ann", "gold", "2026-04-05")
    late_change = change(2, "bo", "gold", "2026-04-05")
    with stopped_before_publishing(loaded.dimension):
        jobs.apply_feeds(loaded, make.changes(on_time_change, late_change))
    jobs.apply_feeds(loaded, make.changes(on_time_change))
    jobs.apply_feeds(loaded, make.changes(on_time_change, late_change))
    assert values(loaded.rejected_changes.read(), "change_id", "reject_reason") == [
        (2, "back_dated")
    ]


def test_change_on_start_date_replaces_version_with_new_surrogate_key(loaded, make):
    feed_df = make.changes(change(1, "ann", "gold", "2026-04-01"))
    columns = ("customer_id", "origin")
    keys_before = values(loaded.dimension.read(), "customer_id", "customer_sk")
    assert values(jobs.merge_backdated_changes(loaded, feed_df), *columns) == [
        ("ann", "feed"),
        ("bo", "stored"),
    ]
    keys_after = values(loaded.dimension.read(), "customer_id", "customer_sk")
    assert keys_after[0] != keys_before[0] and keys_after[1] == keys_before[1]
    jobs.merge_backdated_changes(loaded, feed_df)
    assert values(loaded.dimension.read(), "customer_id", "customer_sk") == keys_after
    assert "origin" not in loaded.dimension.read().columns


def test_deletion_leaves_history_gap_that_later_feeds_preserve(loaded, make):
    deletion_rows = [
        (1, "ann", "2026-04-05"),
        (2, "ann", "2026-04-06"),
        (3, "nobody", "2026-04-05"),
    ]
    deletions_df = make.frame(
        CUSTOMER_DELETION, [*deletion_rows, (4, None, "2026-04-05")]
    )
    changes_df = make.changes(
        change(1, "ann", "gold", "2026-04-05"), change(2, "ann", "bronze", "2026-04-09")
    )
    for _ in range(2):
        jobs.apply_deletions(loaded, changes_df, deletions_df)
    assert values(loaded.rejected_changes.read(), "deletion_id") == [4]
    jobs.apply_deletions(loaded, make.changes(), deletions_df.limit(0))
    columns = "customer_id", "effective_from", "effective_to", "opened_by", "closed_by"
    assert values(
        with_change_reasons(loaded.dimension.read(), LOAD_DATE), *columns
    ) == [
        ("ann", "2026-04-01", "2026-04-04", "initial", "deletion"),
        ("ann", "2026-04-09", OPEN_END_DATE, "return", None),
        ("bo", "2026-04-01", OPEN_END_DATE, "initial", None),
    ]


def test_backdated_change_is_effective_until_next_version(loaded, make):
    jobs.merge_backdated_changes(
        loaded, make.changes(change(1, "ann", "gold", "2026-03-01"))
    )
    assert history(loaded, "ann") == [
        ("2026-03-01", "2026-03-31", False, "gold"),
        ("2026-04-01", OPEN_END_DATE, True, "bronze"),
    ]


_CHANGE_FEED_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("abcd"),
        st.sampled_from([None, "gold", "Gold"]),
        st.integers(0, 6),
    ),
    min_size=15,
    max_size=40,
)


@settings(max_examples=6, deadline=None, database=None)
@given(feed=_CHANGE_FEED_STRATEGY)
def test_batch_merge_matches_applying_changes_sequentially(make, feed):
    records = [
        (customer_id, tier, LOAD_DATE + timedelta(days))
        for customer_id, tier, days in feed
    ]
    expected = []
    for (customer_id, day), tier in sorted(
        {(customer_id, day): tier for customer_id, tier, day in records}.items()
    ):
        if expected and expected[-1][0] == customer_id:
            if expected[-1][3] == tier:
                continue
            expected[-1][2] = str(day - timedelta(1))
        expected.append([customer_id, str(day), OPEN_END_DATE, tier])

    changes_df = make.changes(*[change(n, *record) for n, record in enumerate(records)])
    merged_df = merge_changes(make.dimension(), changes_df)
    actual = values(merged_df, "customer_id", "effective_from", "effective_to", "tier")
    assert actual == list(map(tuple, expected))


def test_repair_fixes_all_audit_violations_and_archives_dropped_versions(
    warehouse, make
):
    corrupt_df = make.dimension(
        version("1 overlaps", "ann", "bronze", "2026-01-01"),
        version("2 changes nothing", "ann", "bronze", "2026-01-10", "2026-01-19"),
        version("3 is inverted", "ann", "gold", "2026-02-01", "2026-01-01"),
        version("4 is sound", "ann", "silver", "2026-03-01"),
        version("5 ends early", "bo", "bronze", "2026-01-01", "2026-01-05"),
        version("6 is not flagged", "bo", "gold", "2026-01-07", is_current=False),
    )
    assert values(audit_histories(corrupt_df)) == [
        ("ann", "inverted", 1),
        ("ann", "many_current", 2),
        ("ann", "no_change", 1),
        ("ann", "overlap", 2),
        ("bo", "flag_mismatch", 1),
        ("bo", "gap", 1),
        ("bo", "no_current", 1),
    ]
    warehouse.dimension.replace(corrupt_df)
    repair_actions = dict(
        values(jobs.repair_dimension(warehouse), "customer_sk", "action")
    )
    assert list(repair_actions.values()) == [
        "adjusted",
        "dropped",
        "dropped",
        "kept",
        "adjusted",
        "adjusted",
    ]
    assert audit_histories(warehouse.dimension.read()).isEmpty()
    assert set(values(jobs.repair_dimension(warehouse), "action")) == {"kept"}
    assert warehouse.dropped_versions.read().count() == 2


def test_creates_one_inferred_member_per_unknown_customer(loaded, make):
    facts_df = make.facts(
        txn("a"),
        txn("b", customer_id="Ann"),
        txn("c", customer_id="Ann", event_date="2026-03-09"),
    )
    assert values(
        jobs.infer_customers(loaded, facts_df), "customer_id", "txn_count"
    ) == [("Ann", 2)]
    assert jobs.infer_customers(loaded, facts_df).isEmpty()
    assert history(loaded, "Ann") == [("2026-03-09", OPEN_END_DATE, True, None)]


def test_upsert_keeps_latest_record_regardless_of_arrival_order(warehouse, make):
    jobs.load_current_customers(warehouse, make.customers(customer("ann")), LOAD_DATE)
    latest_change = change(1, "ann", None, "2026-04-09", name="Newer")
    for record in (latest_change, change(2, "ann", "gold", "2026-04-05")):
        jobs.upsert_current_customers(warehouse, make.changes(record))
    assert values(
        warehouse.current_customers.read(), "name", "tier", "last_updated"
    ) == [("Newer", None, "2026-04-09")]
