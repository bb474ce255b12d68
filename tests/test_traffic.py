"""Tests for the volume of transactions shuffled when automatic broadcast joins are disabled."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.operators import sieve
from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.merge import (
    get_changed_rows,
    count_changes_by_day,
    simulate_daily_loads,
)
from tallyhouse.plans.dimension import load_dimension
from tallyhouse.plans.facts import retract_batches
from tallyhouse.plans.full_run import RunDates
from tallyhouse.plans.incremental_run import run_increment
from tallyhouse.plans.maintenance import compare_versions
from tallyhouse.plans.publish import publish_run
from tallyhouse.queries.facts import fact_upsert, fact_version_diff
from tallyhouse.queries.inputs import Inputs
from tallyhouse.queries.runs import warehouse_full_run, warehouse_run_restart
from tallyhouse.sources import export, landing
from tallyhouse.streaming.facts import tag_with_tiers, upsert_facts
from tallyhouse.streaming.microbatch import run_available_now, read_stream
from tests.builders import (
    AS_OF,
    LOAD_DATE,
    build_arrow_table,
    change,
    customer,
    entry,
    transaction_at,
    values,
)
from tests.plans import (
    count_shuffled_transactions_in_writes,
    count_shuffled_transactions,
)

NUM_ROWS = 1000
SMALL_ROW_COUNT = NUM_ROWS // 20
DATES = RunDates(AS_OF, LOAD_DATE, AS_OF)
DAY = "2026-04-05"
EARLY, NOON, LATE = (f"{DAY}T{hour}:00:00" for hour in ("08", "12", "16"))
STORED = [transaction_at(f"old{n}", NOON, customer_id=f"c{n}") for n in range(NUM_ROWS)]
# New transactions, one correction and one stale record.
DELIVERED = [
    *[transaction_at(f"new{n}", NOON, customer_id=f"c{n}") for n in range(NUM_ROWS)],
    transaction_at("old1", LATE, amount="25", batch_id=2),
    transaction_at("old2", EARLY, amount="99"),
]


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def deliver(folder: Path, schema, rows) -> str:
    folder.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    tables = {
        "raw_transactions": (schemas.DELIVERED_TRANSACTION, DELIVERED),
        "raw_customers": (schemas.CUSTOMER, [customer("c7")]),
        "customer_changes": (schemas.CUSTOMER_CHANGE, [change(1, "c7", "gold", DAY)]),
        "source_manifest": (schemas.MANIFEST, [entry(DAY, len(DELIVERED), 10124.0)]),
        "stored_facts": (schemas.FACT_WITHOUT_CHANNEL, STORED),
    }
    for name, (schema, rows) in tables.items():
        deliver(tmp_path / f"{name}.parquet", schema, rows)
    return Inputs(spark, str(tmp_path))


def test_tagging_shuffles_new_rows_twice_and_skips_existing_rows(
    spark, warehouse, make, tmp_path
):
    raw_schema = schemas.DELIVERED_TRANSACTION
    change_schema = schemas.CUSTOMER_CHANGE
    load_dimension(warehouse, make.customers(customer("c7")), LOAD_DATE)
    transactions = read_stream(
        spark, deliver(tmp_path / "raw", raw_schema, STORED), raw_schema
    )
    changes = read_stream(
        spark, deliver(tmp_path / "feed", change_schema, []), change_schema
    )
    job = tag_with_tiers(transactions, changes, warehouse, AS_OF)
    run_available_now(job)
    deliver(tmp_path / "raw", raw_schema, DELIVERED)
    deliver(tmp_path / "feed", change_schema, [change(1, "c7", "gold", DAY)])
    assert (
        count_shuffled_transactions_in_writes(lambda: run_available_now(job))
        < 2 * NUM_ROWS + SMALL_ROW_COUNT
    )
    tagged_df = warehouse.tiered_transactions.read()
    assert values(tagged_df, "count(*)", "sum(amount)") == [(2 * NUM_ROWS, "20015.00")]
    assert values(tagged_df.filter("tier_at_event = 'gold'"), "transaction_id") == [
        "new7",
        "old7",
    ]


def test_publishing_shuffles_facts_twice(spark, inputs, tmp_path):
    args = inputs.landing_zone().root, "lean", f"{tmp_path}/out", DATES
    assert (
        count_shuffled_transactions_in_writes(lambda: publish_run(spark, *args))
        < 2 * NUM_ROWS + SMALL_ROW_COUNT
    )
    assert spark.table("lean.fact_transactions").count() == len(DELIVERED)


def test_transaction_export_writes_gzip_without_shuffle(spark, inputs, tmp_path):
    raw = inputs.transactions()
    folder = f"{tmp_path}/out"
    assert (
        count_shuffled_transactions_in_writes(
            lambda: export.export_transactions(raw, folder)
        )
        == 0
    )
    assert {path.suffix for path in Path(folder).glob("*/part-*")} == {".gz"}
    actual_df = landing.read_transactions(spark, folder)
    columns = schemas.RAW_TRANSACTION.names
    assert values(actual_df, *columns) == values(raw, *columns)


@pytest.mark.parametrize("count, suffix", [(100_000, ".json"), (100_001, ".gz")])
def test_rejects_are_gzipped_only_above_row_threshold(spark, tmp_path, count, suffix):
    export.export_rejects(spark.range(count), f"{tmp_path}/out")
    assert {path.suffix for path in tmp_path.glob("out/part-*")} == {suffix}
    assert spark.read.json(f"{tmp_path}/out", "id long").distinct().count() == count


def test_retraction_shuffles_only_transactions_in_retracted_batches(warehouse, make):
    clean_df = make.clean(*STORED, *DELIVERED)
    customers = make.customers(customer("c1"))
    table = warehouse.facts
    retracted_batches = make.frame("batch_id bigint", [(2,)])
    table.replace(to_facts(clean_df, customers))
    assert (
        count_shuffled_transactions_in_writes(
            lambda: retract_batches(table, clean_df, customers, retracted_batches)
        )
        < SMALL_ROW_COUNT
    )
    assert values(table.read()) == values(
        to_facts(clean_df.filter("batch_id = 1"), customers)
    )


def test_incremental_run_shuffles_new_rows_twice_and_skips_existing_rows(
    spark, warehouse, inputs
):
    warehouse.facts.replace(inputs.facts())
    landing_zone = inputs.landing_zone()
    daily_stats = []

    def run() -> None:
        daily_stats.extend(
            values(run_increment(spark, landing_zone.root, warehouse.root, DATES))
        )

    assert count_shuffled_transactions_in_writes(run) < 2 * NUM_ROWS + SMALL_ROW_COUNT
    assert daily_stats == [(DAY, NUM_ROWS + 1, 1)]


def test_daily_load_shuffles_only_rows_with_duplicate_ids(make):
    result_df = simulate_daily_loads(make.clean(*STORED), make.clean(*DELIVERED))
    assert count_shuffled_transactions(result_df) < SMALL_ROW_COUNT
    agg_exprs = (
        "count_if(inserts)",
        "count_if(updates)",
        "count_if(is_final)",
        "sum(usd_added)",
    )
    assert values(result_df.filter("is_new"), *agg_exprs) == [
        (NUM_ROWS, 1, NUM_ROWS + 1, "10015.00")
    ]


def test_merge_action_labelling_avoids_shuffling_new_rows_and_other_partitions(
    spark, inputs, tmp_path
):
    march_rows = [
        transaction_at(f"march{n}", "2026-03-01T12:00:00") for n in range(NUM_ROWS)
    ]
    deliver(tmp_path / "stored_facts.parquet", schemas.FACT_WITHOUT_CHANNEL, march_rows)
    merged_df = fact_upsert(spark, inputs.root)
    assert count_shuffled_transactions(merged_df) < 3 * NUM_ROWS + SMALL_ROW_COUNT
    assert values(merged_df.groupBy("merge_action").count()) == [
        ("inserted", NUM_ROWS),
        ("stale", 1),
        ("untouched", 2 * NUM_ROWS - 2),
        ("updated", 1),
    ]


def test_streaming_upsert_shuffles_new_rows_twice_and_skips_existing_rows(
    spark, warehouse, inputs
):
    warehouse.facts.replace(inputs.facts())
    folder = f"{inputs.root}/raw_transactions.parquet"
    raw = read_stream(spark, folder, schemas.DELIVERED_TRANSACTION)
    job = upsert_facts(raw, inputs.customers(), warehouse, AS_OF)
    assert (
        count_shuffled_transactions_in_writes(lambda: run_available_now(job))
        < 2 * NUM_ROWS + SMALL_ROW_COUNT
    )
    assert values(warehouse.facts.read(), "count(*)", "sum(amount)") == [
        (2 * NUM_ROWS, "20015.00")
    ]


def test_change_feed_does_not_shuffle_inserted_rows(make):
    change_feed = get_changed_rows(
        make.facts(*STORED), make.facts(*STORED[3:], *DELIVERED)
    )
    assert count_shuffled_transactions(change_feed) < 2 * NUM_ROWS + SMALL_ROW_COUNT
    assert values(change_feed.groupBy("change_type").count()) == [
        ("delete", 1),
        ("insert", NUM_ROWS),
        ("update_after", 2),
        ("update_before", 2),
    ]


def test_version_diff_counts_inserted_rows_without_shuffling_them(make):
    daily_changes = count_changes_by_day(
        make.facts(*STORED), make.facts(*STORED[3:], *DELIVERED)
    )
    assert count_shuffled_transactions(daily_changes) < 2 * NUM_ROWS + SMALL_ROW_COUNT
    assert values(daily_changes) == [
        (DAY, NUM_ROWS, 2 * NUM_ROWS - 1, NUM_ROWS, 1, 2, "10094.00")
    ]


def test_restarted_run_shuffles_facts_twice_in_total(spark, inputs):
    assert (
        count_shuffled_transactions_in_writes(
            lambda: warehouse_run_restart(spark, inputs.root)
        )
        < 2 * NUM_ROWS + SMALL_ROW_COUNT
    )


def test_full_run_shuffles_facts_twice(spark, inputs):
    assert (
        count_shuffled_transactions_in_writes(
            lambda: warehouse_full_run(spark, inputs.root)
        )
        < 2 * NUM_ROWS + SMALL_ROW_COUNT
    )


def test_new_partitions_are_not_shuffled_even_with_saturated_bitmap(
    warehouse, make, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORD_BITS", 1)
    table = warehouse.facts
    next_day_rows = [
        transaction_at(f"new{n}", "2026-04-06T12:00:00") for n in range(NUM_ROWS - 1)
    ]
    moved_row = transaction_at("old0", "2026-04-06T12:00:00")
    old_version = table.replace(make.facts(*STORED))
    new_version = table.replace(make.facts(*STORED[1:], *next_day_rows, moved_row))
    daily_changes = compare_versions(table, old_version, new_version)
    assert count_shuffled_transactions(daily_changes) < 2 * NUM_ROWS
    assert values(daily_changes) == [
        (DAY, NUM_ROWS, NUM_ROWS - 1, 0, 1, 0, "-10.00"),
        ("2026-04-06", 0, NUM_ROWS, NUM_ROWS, 0, 0, "10000.00"),
    ]


def test_large_merge_shuffles_unique_facts_only_by_customer(
    spark, inputs, large_sources
):
    daily_changes = []

    def run() -> None:
        daily_changes.extend(values(fact_version_diff(spark, inputs.root)))

    assert count_shuffled_transactions_in_writes(run) < NUM_ROWS + SMALL_ROW_COUNT
    assert daily_changes == [
        (DAY, NUM_ROWS, 2 * NUM_ROWS, NUM_ROWS, 0, 1, "10015.00", NUM_ROWS)
    ]


def test_large_full_run_shuffles_unique_facts_only_by_customer(
    spark, inputs, large_sources
):
    totals = []

    def run() -> None:
        columns = "raw_rows", "fact_rows", "fact_usd", "dim_rows", "days_ok"
        totals.extend(values(warehouse_full_run(spark, inputs.root), *columns))

    assert count_shuffled_transactions_in_writes(run) < NUM_ROWS + SMALL_ROW_COUNT
    assert totals == [(len(DELIVERED), len(DELIVERED), "10124.00", 2, 1)]


def test_all_landing_zone_files_are_gzipped(spark, inputs):
    landing_zone = inputs.landing_zone()
    paths = spark.read.load(
        landing_zone.root, "binaryFile", recursiveFileLookup=True
    ).inputFiles()
    assert {Path(path).suffix for path in paths} == {".gz"}
    for actual_df, expected_df in (
        (landing.read_customers(spark, landing_zone.customers), inputs.customers()),
        (landing.read_changes(spark, landing_zone.changes), inputs.changes()),
        (landing.read_manifest(spark, landing_zone.manifest), inputs.manifest()),
    ):
        assert values(actual_df, *expected_df.columns) == values(expected_df)


@pytest.mark.parametrize("days", [1, 5])
def test_large_export_spreads_input_split_across_tasks(
    spark, tmp_path, large_sources, days
):
    rows = [
        transaction_at(f"t{n}", NOON, source_day=f"2026-04-0{1 + n % days}")
        for n in range(NUM_ROWS)
    ]
    rows += [
        rows[0],
        transaction_at(None, NOON),
        transaction_at("undated", NOON, source_day=None),
    ]
    raw = spark.read.parquet(
        deliver(tmp_path / "raw", schemas.DELIVERED_TRANSACTION, rows)
    )
    folder = f"{tmp_path}/out"
    export.export_transactions(raw, folder)
    task_ids = spark.read.text(folder).selectExpr(
        "split(_metadata.file_name, '-')[1] AS task"
    )
    assert max(values(task_ids.groupBy("task").count(), "count")) < NUM_ROWS / 2
    columns = [*schemas.RAW_TRANSACTION.names, "source_day"]
    assert values(landing.read_transactions(spark, folder), *columns) == values(
        raw, *columns
    )
