"""Tests for streaming jobs with late data, out-of-order data and failures between writes."""

import re
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.plans.dimension import load_dimension
from tallyhouse.sources.landing import stream_transactions
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import monitors
from tallyhouse.streaming.dimension import version_customers
from tallyhouse.streaming.facts import tag_with_tiers, upsert_facts
from tallyhouse.streaming.ingest import (
    count_lateness_by_day,
    route_by_lateness,
    route_by_validity,
)
from tallyhouse.streaming.microbatch import run_available_now, read_stream
from tests.builders import (
    AS_OF,
    LOAD_DATE,
    OPEN_END_DATE,
    build_arrow_table,
    change,
    customer,
    entry,
    write_landing_file,
    line,
    transaction_at,
    txn,
    values,
)
from tests.failures import stopped_before_publishing

DAYS = [f"2026-04-{day:02}" for day in range(1, 21)]
NO_PARTITION_IO = set(), set()


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory that takes a schema and returns a file stream and a writer for its input."""

    def open_stream(schema):
        folder = tmp_path / uuid4().hex
        folder.mkdir()

        def write_rows(*rows: dict) -> None:
            pq.write_table(
                build_arrow_table(schema, rows), folder / f"{uuid4().hex}.parquet"
            )

        return read_stream(spark, str(folder), schema), write_rows

    return open_stream


def track_partition_io(job, *tables: Table) -> list[tuple[set[str], set[str]]]:
    """Run a job and return (partitions read, partitions with files removed) for each table."""

    def get_partition_values(paths) -> set[str]:
        return {re.findall("=([^/]*)", path)[-1] for path in paths}

    files_before = [set(table.read().inputFiles()) for table in tables]
    with patch.object(
        Table, "_load", autospec=True, side_effect=Table._load
    ) as load_spy:
        run_available_now(job)
    scanned_paths = [
        folder for call in load_spy.call_args_list for folder in call.args[1]
    ]
    return [
        (
            get_partition_values(
                path for path in scanned_paths if path.startswith(f"{table.root}/")
            ),
            get_partition_values(files - set(table.read().inputFiles())),
        )
        for table, files in zip(tables, files_before)
    ]


def drain_with_restart(job, table) -> None:
    with stopped_before_publishing(table):
        run_available_now(job)
    run_available_now(job)


def test_each_line_is_routed_exactly_once(spark, warehouse, tmp_path):
    folder = tmp_path / "lines"
    write_landing_file(folder, "2026-04-01", line("a"), line("a"), line("b", amount=0))
    job = route_by_validity(stream_transactions(spark, str(folder)), warehouse, AS_OF)
    drain_with_restart(job, warehouse.quarantine)
    write_landing_file(folder, "2026-04-01", line("c"), name="second.json")
    run_available_now(job)
    assert values(warehouse.clean.read(), "transaction_id") == ["a", "a", "c"]
    assert values(warehouse.quarantine.read(), "transaction_id") == ["b"]


def test_upsert_ignores_stale_record_and_moves_corrected_fact_to_new_date(
    spark, warehouse, make, inbox
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    job = upsert_facts(raw, make.customers(customer("ann")), warehouse, AS_OF)
    scratch_before = set(scratch_dir.glob("*"))
    write_raw(txn("stale later", source_day="2026-04-09"), txn("moved"))
    run_available_now(job)
    write_raw(
        txn("stale later", amount="99"),
        transaction_at("moved", "2026-04-02T00:00:00"),
        txn(None),
    )
    drain_with_restart(job, warehouse.facts)
    assert values(warehouse.facts.read(), "transaction_id", "event_date", "amount") == [
        ("moved", "2026-04-02", "10.00"),
        ("stale later", "2026-04-01", "10.00"),
    ]
    assert warehouse.quarantine.read().count() == 1
    assert set(scratch_dir.glob("*")) == scratch_before


def test_upsert_from_json_uses_source_day_as_validation_cutoff(
    spark, warehouse, make, tmp_path
):
    write_landing_file(
        tmp_path / "lines", "2026-04-01", line("a"), line("b", event_date="2026-04-02")
    )
    raw = stream_transactions(spark, str(tmp_path / "lines"))
    run_available_now(
        upsert_facts(
            raw, make.customers(customer("ann")), warehouse, as_of=raw.source_day
        )
    )
    assert values(warehouse.facts.read(), "transaction_id", "customer_tier") == [
        ("a", "bronze")
    ]
    assert values(warehouse.quarantine.read(), "reject_reasons") == ["future_date"]


def test_hourly_totals_ignore_duplicates_but_count_corrections(warehouse, inbox):
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    job = monitors.total_by_hour(raw, warehouse, AS_OF)
    write_raw(txn("a"), txn("a"), txn("untimed", event_timestamp=None))
    run_available_now(job)
    write_raw(
        txn("a", event_timestamp="2026-04-01T13:00:00+01:00"), txn("a", amount="15")
    )
    drain_with_restart(job, warehouse.counted_records)
    assert values(warehouse.hourly_totals.read()) == [
        ("2026-04-01T12:00:00", "2026-04-01T13:00:00", "USD", 2, "25.00", "15.00")
    ]


def test_watermark_uses_only_prior_days_and_survives_restarts(warehouse, inbox):
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    job = route_by_lateness(raw, warehouse, AS_OF)
    write_raw(
        transaction_at("a", "2026-04-05T12:00:00"),
        transaction_at("b", "2026-04-09T12:00:00"),
    )
    run_available_now(job)
    timestamps = ["2026-04-04T12:00:00", "2026-04-04T11:59:59", None]
    write_raw(
        *[txn("c", event_timestamp=ts, source_day="2026-04-09") for ts in timestamps]
    )
    drain_with_restart(job, warehouse.late)
    assert values(count_lateness_by_day(warehouse)) == [
        ("2026-04-05", None, 1, 0, 0, "0.00"),
        ("2026-04-09", "2026-04-04T12:00:00", 2, 1, 1, "10.00"),
    ]


def test_late_change_can_remove_one_version_and_create_another(warehouse, make, inbox):
    load_dimension(warehouse, make.customers(customer("ann")), LOAD_DATE)
    changes, write_changes = inbox(schemas.CUSTOMER_CHANGE)
    job = version_customers(changes, warehouse)
    write_changes(
        change(1, "ann", "gold", "2026-04-05"), change(2, "ann", "gold", "2026-04-09")
    )
    run_available_now(job)
    write_changes(
        change(3, "ann", "bronze", "2026-04-05"), change(4, None, "gold", "2026-04-05")
    )
    drain_with_restart(job, warehouse.dimension)
    assert values(
        warehouse.dimension.read(), "effective_from", "effective_to", "tier"
    ) == [
        ("2026-04-01", "2026-04-08", "bronze"),
        ("2026-04-09", OPEN_END_DATE, "gold"),
    ]
    assert values(warehouse.rejected_changes.read(), "change_id") == [4]


def test_late_tier_change_updates_already_tagged_transactions(warehouse, make, inbox):
    load_dimension(warehouse, make.customers(customer("ann")), LOAD_DATE)
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    changes, write_changes = inbox(schemas.CUSTOMER_CHANGE)
    job = tag_with_tiers(raw, changes, warehouse, AS_OF)
    write_raw(
        *[
            txn(day, event_date=day)
            for day in ("2026-03-31", "2026-04-04", "2026-04-05")
        ]
    )
    run_available_now(job)
    write_changes(change(1, "ann", "gold", "2026-04-05"))
    drain_with_restart(job, warehouse.tiered_transactions)
    assert values(
        warehouse.tiered_transactions.read(), "event_date", "tier_at_event"
    ) == [
        ("2026-03-31", None),
        ("2026-04-04", "bronze"),
        ("2026-04-05", "gold"),
    ]


def test_batch_rows_and_manifest_can_arrive_in_either_order(warehouse, inbox):
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    manifest, write_manifest = inbox(schemas.MANIFEST)
    job = monitors.track_batches(raw, manifest, warehouse)
    write_raw(txn("a", batch_id=1), txn("b", batch_id=3), txn(None, batch_id=4))
    write_manifest(entry(None, 2, None, batch_id=2))
    run_available_now(job)
    write_raw(txn("c", batch_id=2))
    write_manifest(
        *[
            entry(None, row_count, None, batch_id=n)
            for n, row_count in ((1, 1), (2, 2), (3, None))
        ]
    )
    drain_with_restart(job, warehouse.batch_states)
    assert values(warehouse.batch_states.read()) == [
        (1, 1, 1, "complete"),
        (2, 2, 1, "waiting"),
        (3, 0, 1, "excess"),
        (4, None, 1, "unannounced"),
    ]


def test_late_fact_merges_two_sessions_across_midnight(warehouse, inbox):
    facts, write_facts = inbox(schemas.FACT)
    job = monitors.track_sessions(facts, warehouse)
    timestamps = ["2026-04-01T23:20:00", "2026-04-02T00:20:00", "2026-04-02T00:50:01"]
    write_facts(
        *[transaction_at(ts, ts) for ts in timestamps],
        txn("untimed", event_timestamp=None),
    )
    run_available_now(job)
    assert warehouse.sessions.read().count() == 3
    write_facts(transaction_at("late", "2026-04-01T23:50:00"))
    drain_with_restart(job, warehouse.sessions)
    assert values(
        warehouse.sessions.read(), "session_start", "session_end", "txn_count"
    ) == [
        (timestamps[0], timestamps[1], 3),
        (timestamps[2], timestamps[2], 1),
    ]


def test_alerts_once_on_first_fact_to_exceed_daily_limit(warehouse, inbox):
    facts, write_facts = inbox(schemas.FACT)
    job = monitors.alert_on_daily_limit(facts, warehouse)
    transactions = [
        txn("untimed comes last", event_timestamp=None, amount="5000"),
        txn("deposit", transaction_type="deposit", amount="5000"),
        transaction_at("reaches", "2026-04-01T09:00:00", amount="2000"),
        transaction_at("crosses", "2026-04-01T10:00:00", amount="0.01"),
    ]
    for _ in range(2):
        write_facts(*transactions)
        run_available_now(job)
    assert values(warehouse.limit_alerts.read()) == [
        ("ann", "2026-04-01", "crosses", 2, "2000.01")
    ]


def test_upsert_scans_only_partition_containing_transaction_id(warehouse, make, inbox):
    warehouse.facts.replace(make.facts(*[txn(day, event_date=day) for day in DAYS]))
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    job = upsert_facts(raw, make.customers(), warehouse, AS_OF)
    write_raw(txn("first"))
    run_available_now(job)
    write_raw(txn("new", event_date=DAYS[3]))
    assert track_partition_io(job, warehouse.facts) == [NO_PARTITION_IO]
    write_raw(transaction_at(DAYS[5], "2026-04-25T00:00:00"))
    assert track_partition_io(job, warehouse.facts) == [({DAYS[5]}, {DAYS[5]})]
    assert warehouse.facts.read().count() == len(DAYS) + 2


def test_tagging_scans_only_partitions_affected_by_change_or_redelivery(
    warehouse, make, inbox
):
    load_dimension(warehouse, make.customers(*map(customer, DAYS)), LOAD_DATE)
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    changes, write_changes = inbox(schemas.CUSTOMER_CHANGE)
    job = tag_with_tiers(raw, changes, warehouse, AS_OF)
    table = warehouse.tiered_transactions
    write_raw(*[txn(day, customer_id=day, event_date=day) for day in DAYS])
    run_available_now(job)
    write_raw(txn("new"), transaction_at(DAYS[2], "2026-04-25T00:00:00"))
    tagged_io, (_, rewritten) = track_partition_io(job, table, warehouse.dimension)
    assert tagged_io == ({DAYS[2]}, {DAYS[2]}) and not rewritten
    write_changes(change(1, DAYS[18], "gold", DAYS[17]))
    assert track_partition_io(job, table) == [({*DAYS[17:], "2026-04-25"}, {DAYS[18]})]


def test_valid_change_rewrites_one_bucket_and_rejected_change_none(
    spark, tmp_path, make, inbox
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "streamed")
    load_dimension(warehouse, make.customers(*map(customer, DAYS)), LOAD_DATE)
    changes, write_changes = inbox(schemas.CUSTOMER_CHANGE)
    job = version_customers(changes, warehouse)
    tables = (warehouse.dimension, warehouse.change_log)
    write_changes(
        *[change(n, customer_id, "gold", DAYS[4]) for n, customer_id in enumerate(DAYS)]
    )
    run_available_now(job)
    write_changes(change(50, DAYS[0], "silver", DAYS[9]))
    (scanned, rewritten), change_log_io = track_partition_io(job, *tables)
    assert (
        len(scanned) == 1 and rewritten == scanned and change_log_io == (scanned, set())
    )
    write_changes(change(51, None, "silver", DAYS[9]))
    assert track_partition_io(job, *tables) == [NO_PARTITION_IO, NO_PARTITION_IO]
    assert spark.table("streamed.dim_customer").count() == 2 * len(DAYS) + 1


def test_new_row_rewrites_one_batch_state_bucket(warehouse, inbox):
    raw, write_raw = inbox(schemas.DELIVERED_TRANSACTION)
    job = monitors.track_batches(raw, inbox(schemas.MANIFEST)[0], warehouse)
    write_raw(*[txn("t", batch_id=n) for n in range(100)])
    run_available_now(job)
    write_raw(txn("t", batch_id=7))
    (scanned, rewritten), states_io = track_partition_io(
        job, warehouse.batch_tallies, warehouse.batch_states
    )
    assert len(scanned) == 1 and not rewritten and states_io == (set(), scanned)
    assert values(warehouse.batch_states.read(), "count(*)", "sum(received_rows)") == [
        (100, 101)
    ]


def test_late_fact_scans_only_partitions_its_session_can_span(warehouse, inbox):
    facts, write_facts = inbox(schemas.FACT)
    job = monitors.track_sessions(facts, warehouse)
    times = [f"{hour:02}:{minute}:00" for hour in range(24) for minute in (10, 40)]
    long_session_rows = [
        transaction_at("t", f"{day}T{ts}", customer_id="bo")
        for day in DAYS[8:11]
        for ts in times
    ]
    write_facts(
        *long_session_rows, *[transaction_at("t", f"{day}T12:00:00") for day in DAYS]
    )
    run_available_now(job)
    write_facts(
        transaction_at("t", f"{DAYS[1]}T12:10:00"),
        transaction_at("t", f"{DAYS[2]}T15:00:00"),
    )
    assert track_partition_io(job, warehouse.sessions) == [(set(DAYS[1:5]), {DAYS[1]})]
    write_facts(transaction_at("t", f"{DAYS[8]}T03:00:00", customer_id="bo"))
    assert track_partition_io(job, warehouse.sessions) == [
        (set(DAYS[8:11]), {DAYS[10]})
    ]
    sessions = warehouse.sessions.read().filter("customer_id = 'bo'")
    assert values(sessions, "txn_count") == [len(long_session_rows) + 1]
