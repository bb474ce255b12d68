"""Incremental batch job that preserves a warehouse's existing facts and customer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from tallyhouse.operators.dedup import deduplicate_customers
from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.feeds import rejects
from tallyhouse.operators.merge import BY_EVENT_TIME, with_ids, without_ids
from tallyhouse.operators.sieve import prefilter_by_keys
from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    validate,
    clear_valid_raw_text,
)
from tallyhouse.plans.dimension import merge_backdated_changes
from tallyhouse.plans.facts import count_load, classify_existing_ids, upsert
from tallyhouse.plans.full_run import RunDates
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.reports import write_report
from tallyhouse.schemas import CUSTOMER_VERSION, FACT, get_column_types
from tallyhouse.sources import landing
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.scratch import materialize, materialized
from tallyhouse.sources.tables import NULL_PARTITION, Table
from tallyhouse.sources.warehouse import Warehouse


def run_increment(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    dates: RunDates,
    namespace: str | None = None,
) -> DataFrame:
    """Merge a landing zone into the warehouse; return ``loaded_rows`` and ``stale_rows`` by day.

    The report reconciles only this load's records: inserted and updated facts, plus stale records
    that were delivered but skipped in favor of a newer stored row. Nothing is written if an input
    is missing or a manifest file is unreadable. Each table is updated atomically and the job is
    idempotent, so it is safe to rerun after a failure.
    """
    inputs = LandingZone(input_folder)
    inputs.require_complete(spark)
    manifest = landing.read_manifest(spark, inputs.manifest)
    warehouse = Warehouse(spark, warehouse_folder, namespace)
    daily_counts, _ = run_concurrently(
        spark,
        lambda: _merge_facts(warehouse, inputs, manifest, dates),
        lambda: _merge_customers(warehouse, inputs, dates),
    )
    return daily_counts


def _merge_facts(
    warehouse: Warehouse, inputs: LandingZone, manifest: DataFrame, dates: RunDates
) -> DataFrame:
    spark, table = warehouse.spark, warehouse.facts
    from_version = table.ensure(get_column_types(FACT))
    customers = landing.read_customers(spark, inputs.customers)
    validated = validate(
        landing.read_transactions(spark, inputs.transactions), dates.as_of
    )
    delivery_days = landing.list_delivery_days(spark, inputs.transactions) or [
        NULL_PARTITION
    ]
    with (
        materialized(clear_valid_raw_text(validated), "validated") as records,
        materialized(
            to_facts(get_valid_records(records), customers, ids_from=records),
            "incoming",
        ) as incoming,
        materialized(
            classify_existing_ids(table.read(), incoming), "known"
        ) as existing_ids,
    ):
        to_version, counts, _ = run_concurrently(
            spark,
            lambda: upsert(table, incoming, known=existing_ids),
            lambda: count_load(records, incoming),
            lambda: warehouse.quarantine.overwrite_days(
                get_rejected_records(records), delivery_days
            ),
        )
        matched = _get_rows_to_reconcile(
            with_ids(incoming, existing_ids), with_ids(table.read(), existing_ids)
        )
        inserted = _get_inserted_rows(incoming, table, from_version, to_version)
        with materialized(matched.unionByName(inserted), "brought") as batch_rows:
            write_report(warehouse, manifest, counts, batch_rows)
            daily_counts = batch_rows.groupBy("event_date").agg(
                count_if(~col("is_stale")).alias("loaded_rows"),
                count_if("is_stale").alias("stale_rows"),
            )
            return materialize(daily_counts, "load-days")


def _get_inserted_rows(
    incoming: DataFrame, table: Table, from_version: int, to_version: int
) -> DataFrame:
    """Return the date and amount of written rows whose id was not in the table before the merge."""
    days = table.changed_days(from_version, to_version)
    previous, written = (
        prefilter_by_keys(table.read(n, days), incoming).candidates
        for n in (from_version, to_version)
    )
    inserted = without_ids(written.filter("transaction_id IS NOT NULL"), previous)
    return inserted.select("event_date", "amount", lit(False).alias("is_stale"))


def _get_rows_to_reconcile(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each incoming id's stored date and amount, or its incoming values if ``is_stale``.

    Ids missing from the table are excluded so that reconciliation exposes the data loss.
    """

    def pack_columns(df: DataFrame, alias: str) -> DataFrame:
        payload = struct(struct(*BY_EVENT_TIME).alias("rank"), "event_date", "amount")
        return df.select("transaction_id", payload.alias(alias))

    is_stale = col("sent.rank") < col("held.rank")
    selected_record = when(is_stale, col("sent")).otherwise(col("held"))
    return (
        pack_columns(incoming, "sent")
        .join(pack_columns(facts, "held"), "transaction_id")
        .select(selected_record.alias("copy"), is_stale.alias("is_stale"))
        .select("copy.event_date", "copy.amount", "is_stale")
    )


def _merge_customers(
    warehouse: Warehouse, inputs: LandingZone, dates: RunDates
) -> None:
    """Merge the customer extract and change feed into the dimension.

    Extract rows are treated as changes on the extract date, with lower priority than feed records.
    """
    customers = landing.read_customers(warehouse.spark, inputs.customers)
    changes = landing.read_changes(warehouse.spark, inputs.changes)
    dated_changes = changes.withColumn(
        "change_date", coalesce("change_date", lit(dates.change_date))
    )
    snapshot = deduplicate_customers(customers).withColumn(
        "change_date", lit(dates.extract_date)
    )
    warehouse.dimension.ensure(get_column_types(CUSTOMER_VERSION))
    warehouse.rejected_customers.replace(rejects(customers))
    merge_backdated_changes(
        warehouse, dated_changes.unionByName(snapshot, allowMissingColumns=True)
    )
