"""Streaming queries that replay the archive in increments, restarting the job for each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tallyhouse.plans.dimension import load_dimension
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import AS_OF, EXTRACT_DATE
from tallyhouse.schemas import FACT
from tallyhouse.streaming import monitors
from tallyhouse.streaming.dimension import version_customers
from tallyhouse.streaming.facts import tag_with_tiers, upsert_facts
from tallyhouse.streaming.ingest import (
    count_lateness_by_day,
    route_by_lateness,
    route_by_validity,
)
from tallyhouse.streaming.replay import (
    create_json_backlog,
    create_parquet_backlog,
    replay,
)


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed and return each record with its route: clean or quarantine."""
    lines = create_json_backlog(Inputs(spark, data_dir).json_lines())
    warehouse = create_warehouse(spark)
    replay(route_by_validity(lines.stream, warehouse, AS_OF), lines)
    columns = ["source_day", "transaction_id", "customer_id", "amount", "currency"]
    clean_df = warehouse.clean.read().selectExpr(
        *columns, "'clean' AS route", "'' AS reject_reasons"
    )
    quarantine_df = warehouse.quarantine.read().selectExpr(
        *columns, "'quarantine' AS route", "reject_reasons"
    )
    return clean_df.unionByName(quarantine_df)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed transactions, including corrections, and return the fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    transactions = create_parquet_backlog(
        inputs.transactions(), unix_date("source_day")
    )
    replay(
        upsert_facts(transactions.stream, inputs.customers(), warehouse, AS_OF),
        transactions,
    )
    return warehouse.facts.read().select(*FACT.names)


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and sums per hour and currency, deduplicating redelivered records."""
    warehouse = create_warehouse(spark)
    transactions = create_parquet_backlog(
        Inputs(spark, data_dir).transactions(), unix_date("source_day")
    )
    replay(monitors.total_by_hour(transactions.stream, warehouse, AS_OF), transactions)
    return warehouse.hourly_totals.read()


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery day's cutoff and its on-time, late and missing-timestamp row counts."""
    warehouse = create_warehouse(spark)
    transactions = create_parquet_backlog(
        Inputs(spark, data_dir).transactions(), unix_date("source_day")
    )
    replay(route_by_lateness(transactions.stream, warehouse, AS_OF), transactions)
    return count_lateness_by_day(warehouse)


def stream_scd2_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension by applying change records in arrival order."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    changes, _ = run_concurrently(
        spark,
        lambda: create_parquet_backlog(inputs.changes(), col("change_id")),
        lambda: load_dimension(warehouse, inputs.customers(), EXTRACT_DATE),
    )
    replay(version_customers(changes.stream, warehouse), changes)
    return warehouse.dimension.read()


def stream_batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track batch completeness from interleaved manifest and transaction streams."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    transactions, manifest = run_concurrently(
        spark,
        lambda: create_parquet_backlog(inputs.transactions()),
        lambda: create_parquet_backlog(inputs.manifest()),
    )
    replay(
        monitors.track_batches(transactions.stream, manifest.stream, warehouse),
        transactions,
        manifest,
    )
    return warehouse.batch_states.read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's activity, splitting on gaps longer than 30 minutes."""
    warehouse = create_warehouse(spark)
    facts = create_parquet_backlog(
        Inputs(spark, data_dir).facts(), unix_date("event_date")
    )
    replay(monitors.track_sessions(facts.stream, warehouse), facts)
    return warehouse.sessions.read().drop("end_day")


def stream_daily_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per customer and day on the transaction that takes outflow above USD 2,000."""
    warehouse = create_warehouse(spark)
    facts = create_parquet_backlog(
        Inputs(spark, data_dir).facts(), unix_date("event_date")
    )
    replay(monitors.alert_on_daily_limit(facts.stream, warehouse), facts)
    return warehouse.limit_alerts.read()


def stream_tier_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with the tier as of the event date, including late-arriving changes."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    transactions, changes, _ = run_concurrently(
        spark,
        lambda: create_parquet_backlog(inputs.transactions(), unix_date("source_day")),
        lambda: create_parquet_backlog(inputs.changes(), col("change_id")),
        lambda: load_dimension(warehouse, inputs.customers(), EXTRACT_DATE),
    )
    replay(
        tag_with_tiers(transactions.stream, changes.stream, warehouse, AS_OF),
        transactions,
        changes,
    )
    return warehouse.tiered_transactions.read().select(
        "transaction_id",
        "customer_id",
        "event_date",
        "amount",
        "version_from",
        "tier_at_event",
    )
