"""Streaming jobs that update transaction tables as corrections and customer changes arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.dedup import get_latest_transactions, get_recency_columns
from tallyhouse.operators.enrich import customer_attributes
from tallyhouse.operators.fx import convert_at_booking_rates
from tallyhouse.operators.joins import (
    join_by_customer,
    lookup_join,
    range_join_by_customer,
)
from tallyhouse.operators.merge import with_ids
from tallyhouse.operators.sieve import overlap, prefilter_by_keys
from tallyhouse.operators.validation import (
    AsOf,
    get_valid_records,
    get_rejected_records,
    validate,
)
from tallyhouse.plans.facts import (
    collect_distinct_dates,
    stage_merge,
    stage_replacement,
)
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.schemas import DATED_FACT, get_column_types
from tallyhouse.sources.scratch import materialize, materialized
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.dimension import apply_change_batch
from tallyhouse.streaming.id_index import IdIndex
from tallyhouse.streaming.microbatch import MicroBatch, build_stream_writer

_ROW_LOCATOR_COLUMNS = ("transaction_id", "event_date")
_TIER_COLUMNS = {"version_from": "date", "tier_at_event": "string"}


def upsert_facts(
    raw_df: DataFrame, extract_df: DataFrame, warehouse: Warehouse, as_of: AsOf
) -> DataStreamWriter:
    """Quarantine invalid rows and upsert valid ones into the fact table, in any arrival order.

    The table stores each fact's delivery date, so existing and incoming duplicates are ranked
    exactly as in a full load. Each micro-batch reads only the partitions that contain its
    transaction IDs. Customer attributes are materialized once, when the job is built.
    """
    table = warehouse.facts
    table.ensure(get_column_types(DATED_FACT))
    index = IdIndex(warehouse, table, warehouse.fact_ids)
    customers_df = materialize(customer_attributes(extract_df), "customer-attributes")

    def upsert_batch(valid_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        latest_df = get_latest_transactions(valid_df, ids_from=valid_df)
        facts_df = convert_at_booking_rates(
            join_by_customer(latest_df, customers_df, valid_df)
        )
        with materialized(facts_df.select(*DATED_FACT.names), "incoming") as source_df:
            target_df = table.read(days=index.days_holding(source_df))
            staged, days = stage_merge(
                table, target_df, source_df, get_recency_columns(source_df)
            )
            index.cover(staged, source_df)
        table.overwrite_days(staged, days, **batch.notes)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_batch(get_valid_records(batch_df), batch),
            lambda: batch.append(warehouse.quarantine, get_rejected_records(batch_df)),
        )

    return build_stream_writer(
        validate(raw_df, as_of), warehouse, "upsert_facts", process_batch
    )


def tag_with_tiers(
    raw_df: DataFrame, changes_df: DataFrame, warehouse: Warehouse, as_of: AsOf
) -> DataStreamWriter:
    """Maintain the latest record per transaction, with the customer's tier as of the event date.

    A change can arrive arbitrarily long after the transactions it affects, which rules out a
    watermarked join. Instead, both streams feed one job that updates the dimension, then enriches
    new transactions and existing ones dated on or after a change to their customer.
    """
    valid_df = get_valid_records(validate(raw_df, as_of))
    table = warehouse.tiered_transactions
    table.ensure(dict(valid_df.dtypes) | _TIER_COLUMNS)
    index = IdIndex(warehouse, table, warehouse.tiered_ids)
    dimension = warehouse.bucketed(warehouse.dimension, "customer_id")
    combined_df = valid_df.withColumn("is_change", lit(False)).unionByName(
        changes_df.withColumn("is_change", lit(True)), allowMissingColumns=True
    )

    def enrich_and_upsert(
        incoming_df: DataFrame, stale_df: DataFrame, batch: MicroBatch
    ) -> None:
        existing_df = table.read(days=collect_distinct_dates(stale_df)).drop(
            *_TIER_COLUMNS
        )
        candidates_df = with_ids(existing_df, stale_df).unionByName(incoming_df)
        ids_df = stale_df.select("transaction_id").union(
            incoming_df.select("transaction_id")
        )
        with materialized(
            get_latest_transactions(candidates_df, ids_df), "retagged"
        ) as latest_df:
            enriched_df = _enrich_with_tier(
                latest_df, dimension.read(dimension.of(latest_df))
            )
            staged, days = stage_replacement(table, stale_df, enriched_df)
        index.cover(staged, incoming_df)
        table.overwrite_days(staged, days, **batch.notes)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_new_to(table):
            return
        with materialized(batch_df, "micro-batch") as materialized_df:
            incoming_df = materialized_df.filter("NOT is_change").select(
                *valid_df.columns
            )
            batch_changes_df = materialized_df.filter("is_change").select(
                *changes_df.columns
            )
            affected_df, redelivered_df = run_concurrently(
                warehouse.spark,
                lambda: _find_affected_rows(
                    table, apply_change_batch(warehouse, batch_changes_df, batch)
                ),
                lambda: _find_redelivered_rows(
                    table.read(days=index.days_holding(incoming_df)), incoming_df
                ),
            )
            with materialized(
                affected_df.union(redelivered_df), "affected"
            ) as stale_df:
                enrich_and_upsert(incoming_df, stale_df, batch)

    return build_stream_writer(combined_df, warehouse, "tag_with_tiers", process_batch)


def _enrich_with_tier(transactions_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Add the tier as of the event date. Streamed versions never overlap, so join them directly."""
    tiers_df = dimension_df.selectExpr(
        "customer_id",
        "effective_from AS version_from",
        "effective_to",
        "tier AS tier_at_event",
    )
    enriched_df = range_join_by_customer(
        transactions_df, tiers_df, "version_from", "effective_to"
    )
    return enriched_df.drop("effective_to")


def _find_redelivered_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the ID and event date of existing rows whose ID appears in ``incoming_df``."""
    existing_df, incoming_df = overlap(existing_df, incoming_df)
    ids_df = incoming_df.select("transaction_id").distinct()
    return existing_df.select(*_ROW_LOCATOR_COLUMNS).join(
        ids_df, "transaction_id", "left_semi"
    )


def _find_affected_rows(table: Table, changes_df: DataFrame) -> DataFrame:
    """Return the ID and event date of rows dated on or after a change to their customer."""
    min_date = changes_df.agg(F.min("change_date")).first()[0]
    days = [
        day
        for day in table.version().write_ids_by_day()
        if min_date and day >= str(min_date)
    ]
    existing_df, _ = prefilter_by_keys(
        table.read(days=days).select("customer_id", *_ROW_LOCATOR_COLUMNS),
        changes_df,
        "customer_id",
    )
    first_change_df = changes_df.groupBy("customer_id").agg(
        F.min("change_date").alias("changed_from")
    )
    is_affected = col("event_date") >= col("changed_from")
    affected_df = lookup_join(
        existing_df,
        first_change_df,
        ["customer_id"],
        "left_semi",
        is_affected,
        "transaction_id",
    )
    return affected_df.select(*_ROW_LOCATOR_COLUMNS)
