"""Queries that load, update and read the date-partitioned fact table."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct

from tallyhouse.analytics.volume import PRODUCT_KEYS, aggregate_totals
from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.money import total
from tallyhouse.operators.enrich import DENORMALIZED_ATTRIBUTES
from tallyhouse.operators.reconcile import find_incomplete_batches
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.operators.validation import validate
from tallyhouse.plans import maintenance, retention
from tallyhouse.plans.facts import (
    classify_existing_ids,
    load_facts,
    publish_reconciled_days,
    read_with_merge_actions,
    retract_batches,
    upsert,
)
from tallyhouse.plans.increments import load_new_days, read_load_log
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.summaries import refresh_daily_totals
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import AS_OF, FIRST_DAY_WITH_CHANNEL
from tallyhouse.schemas import FACT, TRANSACTION
from tallyhouse.sources.export import export_transactions
from tallyhouse.sources.scratch import materialize, materialized, new_scratch_path
from tallyhouse.sources.tables import Table


def fact_table_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a full refresh from JSON files and return the fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark, "tallyhouse_fact_load")
    lines, extract = run_concurrently(
        spark, inputs.landed_lines, inputs.landed_customers
    )
    load_facts(warehouse, validate(lines, as_of), extract)
    return warehouse.facts.read()


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming facts and return the table with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    table = create_warehouse(spark).facts
    with _prepare_merge(inputs, table) as incoming:
        base_version = table.ensure({"channel": "string"})
        existing_ids = materialize(
            classify_existing_ids(table.read(), incoming), "merge-actions"
        )
        new_version = upsert(table, incoming, known=existing_ids)
    return read_with_merge_actions(
        table, base_version, new_version, existing_ids
    ).select(*FACT.names, "merge_action")


def fact_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-day diff of an upsert, with daily row counts after rolling it back."""
    table = create_warehouse(spark).facts
    with _prepare_merge(Inputs(spark, data_dir), table) as incoming:
        base_version = table.version().number
        changes = maintenance.compare_versions(
            table, base_version, upsert(table, incoming)
        )
    table.restore(base_version)
    restored = changes.join(
        table.read().groupBy("event_date").count(), "event_date", "left"
    )
    return restored.withColumn("rows_restored", count_or_zero("count")).drop("count")


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows inserted or updated by an upsert, for downstream replication."""
    table = create_warehouse(spark).facts
    with _prepare_merge(Inputs(spark, data_dir), table) as incoming:
        base_version = table.version().number
        changes = maintenance.read_change_feed(
            table, base_version, upsert(table, incoming)
        )
    return changes.select(*FACT.names, "change_type")


def fact_batch_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new facts, then retract batches whose row count differs from the manifest.

    Batches that are not listed in the manifest are kept.
    """
    inputs = Inputs(spark, data_dir)
    table = create_warehouse(spark).facts
    table.replace(inputs.new_facts())
    incomplete_batches = find_incomplete_batches(
        inputs.transactions(), inputs.manifest()
    )
    retract_batches(table, inputs.clean(), inputs.customers(), incomplete_batches)
    return table.read()


def fact_daily_increments(
    spark: SparkSession, data_dir: str, stop_after: date = date(2026, 4, 15)
) -> DataFrame:
    """Run an incremental load through ``stop_after``, resume it and return the load log."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    path = new_scratch_path(spark, "transactions")
    export_transactions(inputs.transactions(), path)
    load_new_days(warehouse, path, inputs.customers(), AS_OF, through=stop_after)
    load_new_days(warehouse, path, inputs.customers(), AS_OF)
    return read_load_log(warehouse).drop("fact_version")


def fact_partition_reload(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 3, 1),
    end_date: date = date(2026, 3, 15),
) -> DataFrame:
    """Restate a date range at market rates and return daily totals for the whole table."""
    inputs = Inputs(spark, data_dir)
    table = _create_stored_fact_table(inputs)
    days = maintenance.day_range(start_date, end_date)
    booked_amounts = table.read(days=days).selectExpr(
        "transaction_id", "amount_usd AS booked_usd"
    )
    maintenance.restate_usd_amounts(table, inputs.quotes(), start_date, end_date)

    restated_counts = (
        table.read(days=days)
        .join(booked_amounts, "transaction_id")
        .groupBy("event_date")
        .agg(expr("count_if(amount_usd IS DISTINCT FROM booked_usd) AS rows_restated"))
    )
    daily_totals = (
        table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            total("amount").alias("amount_sum"),
            total("amount_usd").alias("usd_sum"),
        )
    )
    return daily_totals.join(restated_counts, "event_date", "left").fillna(
        0, "rows_restated"
    )


def fact_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts, customer counts and sums, refreshed for days an upsert changed."""
    warehouse = create_warehouse(spark)
    with _prepare_merge(Inputs(spark, data_dir), warehouse.facts) as incoming:
        refresh_daily_totals(warehouse)
        upsert(warehouse.facts, incoming)
    refresh_daily_totals(warehouse)
    return warehouse.daily_totals.read()


def fact_retention_archive(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, ...] = (date(2026, 2, 1), date(2026, 3, 1)),
) -> DataFrame:
    """Archive old partitions and return row counts and balances per customer and currency."""
    warehouse = create_warehouse(spark)
    warehouse.facts.replace(Inputs(spark, data_dir).facts())
    for cutoff in cutoffs:
        retention.archive_days(warehouse, cutoff)
    return retention.audit_balances(warehouse)


def fact_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table without ``channel``, then evolve its schema by appending rows with it."""
    predates_channel = col("source_day") < lit(FIRST_DAY_WITH_CHANNEL)
    table = create_warehouse(spark).facts
    with materialized(Inputs(spark, data_dir).latest(), "transactions") as transactions:
        table.replace(
            transactions.filter(predates_channel)
            .select(*TRANSACTION.names)
            .drop("channel")
        )
        table.append(transactions.filter(~predates_channel).select(*TRANSACTION.names))
    return table.read()


def fact_date_range_read(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2026, 3, 9),
    end_date: date = date(2026, 3, 15),
) -> DataFrame:
    """Aggregate a date range by day, currency and transaction type, using partition pruning."""
    table = _create_stored_fact_table(Inputs(spark, data_dir))
    return aggregate_totals(
        table.read(days=maintenance.day_range(start_date, end_date)),
        ["event_date", *PRODUCT_KEYS],
    )


def fact_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh denormalized customer attributes from the latest extract and flag changed facts."""
    inputs = Inputs(spark, data_dir)
    table = _create_stored_fact_table(inputs)
    maintenance.refresh_customer_attributes(table, inputs.customers())

    attributes = struct(*DENORMALIZED_ATTRIBUTES.values())
    previous_attributes = inputs.facts().select(
        "transaction_id", attributes.alias("stored")
    )
    return (
        table.read()
        .join(previous_attributes, "transaction_id")
        .select(
            "transaction_id",
            "customer_id",
            "event_date",
            "amount_usd",
            *DENORMALIZED_ATTRIBUTES.values(),
            (attributes != col("stored")).alias("changed"),
        )
    )


def fact_compaction(
    spark: SparkSession, data_dir: str, files_per_day: int = 8
) -> DataFrame:
    """Compact a fragmented table and return daily totals with file counts before and after."""
    table = create_warehouse(spark).facts
    fragmented_facts = _fragment_partitions(
        Inputs(spark, data_dir).facts(), files_per_day
    )
    table.replace(table.stage(fragmented_facts, arranged=True))
    files_before = (
        table.data_files().groupBy("event_date").agg(count("*").alias("files_before"))
    )
    maintenance.compact(table)
    files_after = (
        table.data_files().groupBy("event_date").agg(count("*").alias("files_after"))
    )
    daily_totals = aggregate_totals(table.read(), ["event_date"]).withColumnRenamed(
        "txn_count", "row_count"
    )
    return daily_totals.join(files_before, "event_date").join(files_after, "event_date")


def fact_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish and return each day's audit status with published and held totals."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    daily_audit = publish_reconciled_days(
        warehouse, inputs.new_facts(), inputs.manifest()
    )
    for prefix, table in (
        ("published", warehouse.facts),
        ("held", warehouse.held_facts),
    ):
        daily_totals = (
            table.read()
            .groupBy("event_date")
            .agg(
                count("*").alias(f"{prefix}_rows"),
                total("amount_usd").alias(f"{prefix}_usd"),
            )
        )
        daily_audit = daily_audit.join(daily_totals, "event_date", "left")
    return daily_audit.fillna(0)


def _create_stored_fact_table(inputs: Inputs) -> Table:
    table = create_warehouse(inputs.spark).facts
    table.replace(inputs.facts())
    return table


@contextmanager
def _prepare_merge(inputs: Inputs, table: Table) -> Iterator[DataFrame]:
    """Seed the table with the stored facts and yield the incoming facts, materialized for reuse."""
    with ExitStack() as stack:
        _, incoming = run_concurrently(
            inputs.spark,
            lambda: table.replace(inputs.facts()),
            lambda: stack.enter_context(materialized(inputs.new_facts(), "incoming")),
        )
        yield incoming


def _fragment_partitions(facts: DataFrame, min_files_per_day: int) -> DataFrame:
    """Spread each day across Spark partitions to simulate small files from separate loads."""
    num_partitions = max(get_shuffle_partitions(facts), min_files_per_day)
    salt_buckets = max(num_partitions // 16, min_files_per_day)
    partition_id = pmod(F.hash("event_date"), num_partitions) + pmod(
        F.hash("transaction_id"), salt_buckets
    )
    return facts.repartitionById(num_partitions, partition_id % num_partitions)
