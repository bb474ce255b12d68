"""Tests for the jobs that load and maintain the fact table."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tallyhouse.operators.dedup import get_latest_transactions
from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.merge import merge_actions
from tallyhouse.operators.validation import get_valid_records, validate
from tallyhouse.plans import maintenance
from tallyhouse.plans.facts import (
    LoadCounts,
    RowCountError,
    load_facts,
    load_latest,
    publish_reconciled_days,
    retract_batches,
    upsert,
)
from tallyhouse.plans.increments import load_new_days, read_load_log
from tallyhouse.plans.ingest import replay_quarantine
from tallyhouse.plans.summaries import refresh_daily_totals
from tallyhouse.sources.tables import Table
from tests.builders import (
    AS_OF,
    customer,
    entry,
    write_landing_file,
    line,
    quote,
    transaction_at,
    txn,
    values,
)
from tests.failures import stopped_before_publishing

FIRST = "2026-04-01"
SECOND = "2026-04-02"
THIRD = "2026-04-03"


@pytest.fixture
def extract(make):
    return make.customers(customer("ann", "gold"))


@pytest.fixture
def table(warehouse, make):
    warehouse.facts.replace(
        make.facts(
            transaction_at("moves", f"{FIRST}T10:00:00"),
            transaction_at("stays", f"{FIRST}T10:00:00", currency="EUR"),
            transaction_at(
                "newer", f"{THIRD}T10:00:00", currency="EUR", customer_id="bo"
            ),
        )
    )
    return warehouse.facts


@pytest.fixture
def incoming(make):
    return make.facts(
        *[
            transaction_at(txn_id, f"{SECOND}T10:00:00")
            for txn_id in ("moves", "newer", "new")
        ]
    )


def test_full_load_counts_rows_once_despite_task_retries(warehouse, make, extract):
    @udf("string")
    def fail_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")
        return value

    raw_df = make.raw(txn("a"), txn("a"), txn("b"), txn(None)).coalesce(2)
    validated_df = validate(
        raw_df.withColumn("currency", fail_first_attempt("currency")), AS_OF
    )
    counts = load_facts(warehouse, validated_df, extract)
    assert counts == LoadCounts(raw_rows=4, clean_rows=3, fact_rows=2)
    assert (counts.quarantined_rows, counts.duplicates_removed) == (1, 1)
    assert values(warehouse.facts.read(), "transaction_id") == ["a", "b"]
    assert values(warehouse.quarantine.read(), "event_date") == [FIRST]


def test_load_is_not_published_on_staged_row_count_mismatch(
    warehouse, make, extract, monkeypatch
):
    read_staged = Table.read_staged
    monkeypatch.setattr(Table, "read_staged", lambda *args: read_staged(*args).limit(1))
    with pytest.raises(RowCountError):
        load_facts(warehouse, validate(make.raw(txn("a"), txn("b")), AS_OF), extract)
    assert not warehouse.facts.exists()


def test_upsert_inserts_updates_and_ignores_stale_records(table, incoming):
    assert values(
        merge_actions(table.read(), incoming), "transaction_id", "merge_action"
    ) == [
        ("moves", "updated"),
        ("new", "inserted"),
        ("newer", "stale"),
    ]
    expected = [("moves", SECOND), ("new", SECOND), ("newer", THIRD), ("stays", FIRST)]
    for _ in range(2):
        assert table.changed_days(1, upsert(table, incoming)) == [FIRST, SECOND]
        assert values(table.read(), "transaction_id", "event_date") == expected


def test_version_diffs_report_upsert_and_restore_changes(table, incoming):
    merged_version = upsert(table, incoming)
    diff_df = maintenance.compare_versions(table, 1, merged_version)
    assert values(
        diff_df, "event_date", "rows_after", "rows_added", "rows_removed", "usd_delta"
    ) == [
        (FIRST, 1, 0, 1, "-10.00"),
        (SECOND, 2, 2, 0, "20.00"),
        (THIRD, 1, 0, 0, "0.00"),
    ]
    change_feed_df = maintenance.read_change_feed(
        table, merged_version, table.restore(1)
    )
    assert values(change_feed_df, "transaction_id", "event_date", "change_type") == [
        ("moves", FIRST, "update_after"),
        ("moves", SECOND, "update_before"),
        ("new", SECOND, "delete"),
    ]


def test_restatement_and_totals_refresh_update_only_affected_partitions(
    warehouse, table, make
):
    assert refresh_daily_totals(warehouse) == [FIRST, THIRD]
    quotes_df = make.quotes(quote(1, "EUR", "2026-03-01", "2"))
    maintenance.restate_usd_amounts(
        table, quotes_df, date(2026, 4, 2), date(2026, 4, 3)
    )
    assert refresh_daily_totals(warehouse) == [THIRD]
    assert refresh_daily_totals(warehouse) == []
    assert values(
        warehouse.daily_totals.read(), "event_date", "txn_count", "usd_sum"
    ) == [
        (FIRST, 2, "20.00"),
        (THIRD, 1, "20.00"),
    ]


def test_attribute_refresh_rewrites_only_changed_partitions(table, extract):
    assert maintenance.refresh_customer_attributes(table, extract) == [date(2026, 4, 1)]
    assert maintenance.refresh_customer_attributes(table, extract) == []
    assert values(table.read(), "customer_tier") == [None, "gold", "gold"]


def test_compaction_is_atomic_and_idempotent(table, make):
    table.append(make.facts(txn("late", event_timestamp=None, merchant_category="")))
    expected = values(table.read())
    with stopped_before_publishing(table):
        maintenance.compact(table)
    assert values(table.read()) == expected
    assert maintenance.compact(table) == [date(2026, 4, 1)]
    assert maintenance.compact(table) == []
    assert values(table.read()) == expected
    assert values(table.data_files(), "event_date") == [FIRST, THIRD]


def test_large_partition_is_compacted_into_multiple_files(warehouse, make):
    table = warehouse.facts
    facts_df = make.facts(*[txn(f"t{n}") for n in range(200)])
    table.replace(table.stage(facts_df.repartition(12), arranged=True))
    partition_bytes = sum(values(table.data_files(), "length"))
    maintenance.compact(table, target_bytes=partition_bytes // 3 + 1)
    assert table.data_files().count() == 3
    assert values(table.read()) == values(facts_df)


def test_unpartitioned_compaction_is_idempotent_and_preserves_metadata(
    warehouse, extract
):
    table = warehouse.current_customers
    for batch in range(2):
        table.append(extract, batch=batch)
    assert (
        maintenance.compact_unpartitioned(table)
        == maintenance.compact_unpartitioned(table)
        == 3
    )
    assert table.version().notes == {"batch": 1}
    assert (table.read().count(), len(table.read().inputFiles())) == (2, 1)


def test_held_partition_is_published_once_reconciled(warehouse, make):
    facts_df = make.facts(txn("a"), txn("b", event_date=SECOND))
    publish_reconciled_days(warehouse, facts_df, make.manifest(entry(FIRST, 1, 10.0)))
    assert values(warehouse.facts.read(), "transaction_id") == ["a"]
    assert values(warehouse.held_facts.read(), "transaction_id", "status") == [
        ("b", "UNEXPECTED_DAY")
    ]
    full_manifest_df = make.manifest(entry(FIRST, 1, 10.0), entry(SECOND, 1, 10.0))
    publish_reconciled_days(warehouse, facts_df, full_manifest_df)
    assert values(warehouse.facts.read(), "transaction_id") == ["a", "b"]
    assert warehouse.held_facts.read().isEmpty()


def test_batch_retraction_restores_superseded_records(warehouse, make, extract):
    valid_df = make.clean(
        txn("corrected"),
        transaction_at("corrected", f"{SECOND}T10:00:00", batch_id=2),
        txn("only there", batch_id=2),
        txn("unrelated", event_date=THIRD),
    )
    table = warehouse.facts
    table.replace(to_facts(valid_df, extract))
    new_version = retract_batches(
        table, valid_df, extract, make.frame("batch_id bigint", [(2,), (2,)])
    )
    assert values(table.read()) == values(
        to_facts(valid_df.filter("batch_id = 1"), extract)
    )
    assert table.changed_days(1, new_version) == [FIRST, SECOND]


def test_quarantine_replay_inserts_recovered_rows_once(warehouse, make, extract):
    raw_df = make.raw(
        txn("loaded"),
        txn("loaded", currency="eur", amount="99"),
        txn("padded", currency=" gbp ", transaction_type="Payment"),
        txn("hopeless", currency="usd", amount=None),
    )
    load_facts(warehouse, validate(raw_df, AS_OF), extract)
    with stopped_before_publishing(warehouse.quarantine):
        replay_quarantine(warehouse, extract, AS_OF)
    assert replay_quarantine(warehouse, extract, AS_OF).isEmpty()
    assert values(warehouse.facts.read(), "transaction_id", "amount_usd") == [
        ("loaded", "10.00"),
        ("padded", "12.70"),
    ]
    assert values(warehouse.quarantine.read(), "currency", "reject_reasons") == [
        ("usd", "null_amount")
    ]


def test_incremental_load_resumes_without_reloading_or_double_counting(
    warehouse, extract, tmp_path: Path
):
    input_dir = tmp_path / "transactions"
    write_landing_file(input_dir, FIRST, line("a"), line("b"), line(None))
    write_landing_file(
        input_dir, SECOND, line("a", amount=15, event_date=SECOND), line("c"), line("c")
    )
    write_landing_file(input_dir, THIRD, line("a", event_timestamp=None), line(None))

    def load(**options) -> list[date]:
        return load_new_days(warehouse, str(input_dir), extract, AS_OF, **options)

    load(through=date(2026, 4, 1))
    write_landing_file(
        input_dir, FIRST, line("would be loaded if the day were read again")
    )
    with stopped_before_publishing(warehouse.facts):
        load()
    assert values(read_load_log(warehouse), "source_day") == [FIRST]
    assert load() == [date(2026, 4, 2), date(2026, 4, 3)]
    assert load() == []

    assert values(read_load_log(warehouse).drop("fact_version")) == [
        (FIRST, 3, 1, 2, 0, 0, 2, "20.00"),
        (SECOND, 3, 0, 1, 1, 1, 3, "35.00"),
        (THIRD, 2, 1, 0, 0, 1, 3, "35.00"),
    ]
    fact_rows = values(warehouse.facts.read(), "transaction_id", "event_date")
    assert fact_rows == [("a", SECOND), ("b", FIRST), ("c", FIRST)]
    assert values(warehouse.quarantine.read(), "source_day") == [FIRST, THIRD]


def test_load_latest_deduplicates_and_returns_row_counts(warehouse, make):
    raw_df = make.raw(
        txn("a"), txn("a"), txn("a", amount=11), txn("b", currency="eur"), txn("c")
    )
    valid_df = get_valid_records(validate(raw_df, AS_OF))
    assert load_latest(warehouse.facts, raw_df, valid_df) == LoadCounts(5, 4, 2)
    assert values(warehouse.facts.read()) == values(get_latest_transactions(valid_df))
