"""Tests for archiving old partitions and erasing PII. All customer names are fictitious."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.validation import get_rejected_records, validate
from tallyhouse.plans.erasure import erase_customers
from tallyhouse.plans.retention import archive_days, audit_balances, read_archive
from tallyhouse.schemas import ERASURE_REQUEST
from tallyhouse.sources import files
from tallyhouse.sources.landing import decode_transactions
from tests.builders import AS_OF, txn, values, version
from tests.failures import stopped_before_publishing


def get_transaction_ids_by_store(warehouse) -> tuple[list, list]:
    stores = read_archive(warehouse), warehouse.facts.read()
    return tuple(values(store, "transaction_id") for store in stores)


@pytest.mark.parametrize("stopped_at", ["archived_facts", "forward_balances", "facts"])
def test_interrupted_archiving_does_not_lose_or_duplicate_facts(
    warehouse, make, stopped_at
):
    deposit = txn(
        "a", event_date="2026-01-31", transaction_type="deposit", amount="100"
    )
    warehouse.facts.replace(
        make.facts(deposit, txn("b", event_date="2026-02-01"), txn("c"))
    )
    retained_files = warehouse.facts.read(days=["2026-04-01"]).inputFiles()
    archive_days(warehouse, date(2026, 2, 1))
    with stopped_before_publishing(warehouse.tables()[stopped_at]):
        archive_days(warehouse, date(2026, 3, 1))
    assert get_transaction_ids_by_store(warehouse) == (["a"], ["b", "c"])

    warehouse.facts.append(make.facts(txn("late", event_date="2026-01-31")))
    assert archive_days(warehouse, date(2026, 3, 1)) == ["2026-01-31", "2026-02-01"]
    assert archive_days(warehouse, date(2026, 3, 1)) == []
    assert get_transaction_ids_by_store(warehouse) == (["a", "b", "late"], ["c"])
    assert warehouse.facts.read().inputFiles() == retained_files
    assert values(audit_balances(warehouse)) == [
        ("ann", "USD", 3, 1, "80.00", "80.00", "70.00", "70.00")
    ]


@pytest.fixture
def requests(warehouse, make):
    """Seed the warehouse and return erasure requests. Only ann, due for erasure, has "Secret"."""
    other_txn = txn("b", customer_id="bo", customer_name="Bo", event_date="2026-04-02")
    facts = make.facts(
        txn("a", customer_name="Secret", customer_tier="gold"), other_txn
    )
    warehouse.facts.replace(facts)
    warehouse.facts.replace(facts)
    warehouse.facts.stage(facts)
    versions = [
        version(name, name, "gold", "2026-01-01", name=name) for name in ("Ann", "bo")
    ]
    warehouse.dimension.replace(
        make.dimension(
            *versions, version("k", "ann", "gold", "2026-01-01", city="Secret")
        )
    )
    lines = make.lines(
        '{"customer_id": "ann", "memo": "Secret', '{"customer_id": "ann', '"anna"'
    )
    undated_df = decode_transactions(
        lines.selectExpr("raw_line", "date(NULL) AS source_day")
    )
    warehouse.quarantine.replace(get_rejected_records(validate(undated_df, AS_OF)))
    request_rows = [
        (1, "ann", "2026-04-30"),
        (2, "bo", "2026-05-01"),
        (3, None, "2026-04-01"),
    ]
    return make.frame(ERASURE_REQUEST, request_rows)


def find_files_containing_secret(warehouse) -> list[str]:
    def read_content(path: Path) -> str:
        is_json = path.suffix == ".json"
        return (
            path.read_text()
            if is_json
            else str(pq.ParquetFile(path).read().to_pylist())
        )

    return [
        str(p)
        for p in Path(warehouse.root).rglob("part-*")
        if "Secret" in read_content(p)
    ]


def test_erasure_removes_pii_from_all_files_and_preserves_other_data(
    warehouse, requests
):
    unaffected_files = warehouse.facts.read(days=["2026-04-02"]).inputFiles()
    assert erase_customers(warehouse, requests, AS_OF) == []
    assert find_files_containing_secret(warehouse) == []
    assert values(
        warehouse.facts.read(), "customer_name", "customer_tier", "amount"
    ) == [
        (None, "gold", "10.00"),
        ("Bo", None, "10.00"),
    ]
    assert values(warehouse.dimension.read(), "name") == [None, "Ann", "bo"]
    lines = values(warehouse.quarantine.read(), "raw_line")
    assert lines == [None, '"anna"', '{"customer_id": "ann']
    assert warehouse.facts.read(days=["2026-04-02"]).inputFiles() == unaffected_files

    versions = [table.version().number for table in warehouse.tables().values()]
    erase_customers(warehouse, requests, AS_OF)
    assert [table.version().number for table in warehouse.tables().values()] == versions


def test_erasure_reports_but_does_not_delete_files_from_prior_runs(
    warehouse, requests, monkeypatch
):
    monkeypatch.setattr(files, "_own_folders", set())
    files_before = find_files_containing_secret(warehouse)
    remaining_folders = erase_customers(warehouse, requests, AS_OF)
    assert sorted(find_files_containing_secret(warehouse)) == sorted(files_before)
    assert all(path.startswith(tuple(remaining_folders)) for path in files_before)
