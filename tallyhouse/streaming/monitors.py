"""Streaming metrics and alerts. No watermarks are set, because late rows must always count."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.analytics.activity import merge_sessions, build_session_fragments
from tallyhouse.analytics.risk import find_daily_limit_breaches
from tallyhouse.analytics.volume import hourly_totals
from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.dates import to_micros, period_starts, utc_day
from tallyhouse.operators.validation import AsOf, get_valid_records, validate
from tallyhouse.plans.facts import collect_distinct_dates
from tallyhouse.schemas import MONEY_TOTAL
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.microbatch import (
    MicroBatch,
    build_stream_writer,
    reading_once,
)

# Rows that match on these columns are duplicate deliveries of the same record.
_DEDUP_KEY = ("transaction_id", "event_timestamp", "amount", "currency")
_SESSION_KEY = ["customer_id", "session_start"]
_ALERT_COLUMNS = {
    "customer_id": "string",
    "event_date": "date",
    "transaction_id": "string",
    "txns_so_far": "bigint",
    "usd_so_far": MONEY_TOTAL.simpleString(),
}


def total_by_hour(
    raw_df: DataFrame, warehouse: Warehouse, as_of: AsOf
) -> DataStreamWriter:
    """Maintain deduplicated counts and sums per UTC event hour and currency.

    Duplicates can arrive at any time, so the deduplication state is too large for a state store.
    It is kept in a table partitioned by event date, and each micro-batch reads only its own dates.
    """
    records_df = (
        get_valid_records(validate(raw_df, as_of))
        .filter("event_timestamp IS NOT NULL")
        .select(*_DEDUP_KEY, utc_day("event_timestamp").alias("event_day"))
    )
    dedup_table = warehouse.counted_records
    totals = warehouse.hourly_totals
    dedup_table.ensure(dict(records_df.dtypes))
    totals.ensure(dict(hourly_totals(records_df).dtypes))

    @reading_once
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_new_to(dedup_table):
            return
        existing_df = dedup_table.read(
            days=collect_distinct_dates(batch_df, "event_day")
        )
        # Avoid an anti-join: Spark would push it below the distinct and shuffle every duplicate.
        seen_keys_df = existing_df.select(*_DEDUP_KEY, lit(True).alias("is_counted"))
        joined_df = batch_df.distinct().join(seen_keys_df, list(_DEDUP_KEY), "left")
        staged = dedup_table.stage(
            joined_df.filter("is_counted IS NULL").drop("is_counted")
        )
        if batch.is_new_to(totals):
            totals.rewrite(
                hourly_totals(dedup_table.read_staged(staged), totals.read()),
                **batch.notes
            )
        dedup_table.append(staged, **batch.notes)

    return build_stream_writer(records_df, warehouse, "total_by_hour", process_batch)


def track_batches(
    raw_df: DataFrame, manifest_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Reconcile expected and received row counts per source batch, whichever arrives first.

    ``batch_state`` is ``unannounced``, ``waiting``, ``complete`` or ``excess``. The streams are
    unioned and aggregated instead of joined. Each micro-batch appends a count per source batch and
    distinct manifest entry, then recomputes only the buckets of those batches.
    """
    combined_df = manifest_df.withColumn("is_entry", lit(True)).unionByName(
        raw_df.select("batch_id", lit(False).alias("is_entry")),
        allowMissingColumns=True,
    )
    counts = warehouse.bucketed(warehouse.batch_tallies, "batch_id")
    states = warehouse.bucketed(warehouse.batch_states, "batch_id")
    counts.table.ensure(dict(combined_df.dtypes) | {"copies": "bigint"})
    states.table.ensure(dict(_compute_batch_states(counts.read([])).dtypes))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_new_to(states.table):
            return
        staged_counts = counts.stage(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
        )
        batch.append(counts.table, staged_counts)
        staged_states = states.stage(
            _compute_batch_states(counts.read(staged_counts.days))
        )
        states.overwrite(staged_states, staged_counts.days, **batch.notes)

    return build_stream_writer(combined_df, warehouse, "track_batches", process_batch)


def _compute_batch_states(counts_df: DataFrame) -> DataFrame:
    is_manifest_entry = col("is_entry")
    expected = F.sum(when(is_manifest_entry, count_or_zero("expected_row_count")))
    received = count_or_zero(F.sum(when(~is_manifest_entry, col("copies"))))
    state = (
        when(expected.isNull(), "unannounced")
        .when(received < expected, "waiting")
        .when(received == expected, "complete")
        .otherwise("excess")
    )
    group_columns = [name for name in counts_df.columns if name != "copies"]
    aggregated_df = counts_df.groupBy(*group_columns).agg(
        F.sum("copies").alias("copies")
    )
    return aggregated_df.groupBy("batch_id").agg(
        expected.alias("announced_rows"),
        received.alias("received_rows"),
        state.alias("batch_state"),
    )


def track_sessions(
    facts_df: DataFrame, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)
) -> DataStreamWriter:
    """Maintain a table of customer sessions, including open ones.

    The table holds the state and is partitioned by session end date. Its commit metadata tracks the
    most date boundaries any session spans, which bounds the partitions a micro-batch can affect.
    Only the batch's customers are merged, and only partitions with replaced sessions are rewritten.
    """
    table = warehouse.sessions
    table.ensure(
        dict(build_session_fragments(facts_df, gap).dtypes) | {"end_day": "date"}
    )

    @reading_once
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        max_span = table.version().notes.get("longest_span", 0)
        fragments_df = build_session_fragments(batch_df, gap)
        days = (
            _get_candidate_end_dates(fragments_df, gap, max_span)
            if batch.is_new_to(table)
            else []
        )
        if not days:
            return
        customers_df = fragments_df.select("customer_id").distinct()
        candidates_df = table.read(days=days).join(
            customers_df, "customer_id", "left_semi"
        )
        with materialized(
            _compute_session_changes(candidates_df, fragments_df, gap), "sessions"
        ) as changes_df:
            batch_max_span = F.max(datediff("end_day", utc_day("session_start")))
            days_with_deletes = collect_set(when(~col("is_new"), col("end_day")))
            batch_max_span, days = changes_df.agg(
                batch_max_span, days_with_deletes
            ).first()
            deletes_df = changes_df.filter("NOT is_new")
            inserts_df = changes_df.filter("is_new").drop("is_new")
            retained_df = table.read(days=days).join(
                deletes_df, _SESSION_KEY, "left_anti"
            )
            notes = batch.notes | {"longest_span": max(max_span, batch_max_span)}
            table.overwrite_days(retained_df.unionByName(inserts_df), days, **notes)

    # Spark does not prune columns across foreachBatch, so select them on the stream.
    projected_df = facts_df.select("customer_id", "event_timestamp", "amount_usd")
    return build_stream_writer(projected_df, warehouse, "track_sessions", process_batch)


def _get_candidate_end_dates(
    fragments_df: DataFrame, gap: timedelta, max_span: int
) -> list[date]:
    """Return the possible end dates of sessions within ``gap`` of a fragment."""

    def to_offset_date(column_name: str, offset: timedelta) -> Column:
        return utc_day(timestamp_micros(unix_micros(column_name) + to_micros(offset)))

    max_end_date = date_add(to_offset_date("session_end", gap), max_span)
    days = explode(period_starts(to_offset_date("session_start", -gap), max_end_date))
    return collect_distinct_dates(fragments_df.select(days.alias("day")), "day")


def _compute_session_changes(
    existing_df: DataFrame, fragments_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge in the fragments and return the new sessions (``is_new``) and those they replace."""
    merged_df = merge_sessions(
        existing_df.drop("end_day").unionByName(fragments_df), gap
    )
    updated_df = merged_df.withColumns(
        {"end_day": utc_day("session_end"), "is_new": lit(True)}
    )
    return (
        updated_df.unionByName(existing_df.withColumn("is_new", lit(False)))
        .groupBy(*existing_df.columns)
        .agg(F.max("is_new").alias("is_new"), count("*").alias("sides"))
        .filter("sides = 1")
        .drop("sides")
    )


def alert_on_daily_limit(
    facts_df: DataFrame, warehouse: Warehouse, limit: Decimal = Decimal(2000)
) -> DataStreamWriter:
    """Append one alert per customer and day whose outgoing USD total exceeds ``limit``.

    The transaction that breaches the limit is known only once a day is complete, so facts must
    arrive in whole days. Redelivering a day does not raise a duplicate alert for a customer.
    """
    table = warehouse.limit_alerts
    join_keys = ["customer_id", "event_date"]
    table.ensure(_ALERT_COLUMNS)

    @reading_once
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        existing_df = (
            table.read()
            .filter(col("event_date").isin(collect_distinct_dates(batch_df)))
            .select(*join_keys)
        )
        batch.append(
            table,
            find_daily_limit_breaches(batch_df, limit).join(
                existing_df, join_keys, "left_anti"
            ),
        )

    columns = [
        *join_keys,
        "event_timestamp",
        "transaction_id",
        "transaction_type",
        "amount_usd",
    ]
    return build_stream_writer(
        facts_df.select(*columns), warehouse, "alert_on_daily_limit", process_batch
    )
