"""Reconcile loaded data against the source manifests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.money import amount_or_zero, total
from tallyhouse.functions.parsing import parse_date
from tallyhouse.operators.dedup import get_recency_columns
from tallyhouse.operators.integrity import count_issues
from tallyhouse.operators.validation import typed
from tallyhouse.schemas import MONEY_TOTAL


def compute_sink_totals(facts: DataFrame, group_col: str = "event_date") -> DataFrame:
    """Compute ``sink_rows`` and ``sink_sum`` by ``group_col``, without currency conversion."""
    return facts.groupBy(group_col).agg(
        count("*").alias("sink_rows"), total("amount").alias("sink_sum")
    )


def compute_source_totals(manifest: DataFrame, group_col: Column | str) -> DataFrame:
    """Compute ``source_rows``, ``expected_loss`` and ``source_sum`` by ``group_col``.

    Duplicate entries are counted once, and missing or non-finite numbers are treated as zero.
    """
    expected_loss = count_or_zero("bad_records_injected") + count_or_zero(
        "duplicates_injected"
    )
    return (
        manifest.distinct()
        .groupBy(group_col)
        .agg(
            F.sum(count_or_zero("expected_row_count")).alias("source_rows"),
            F.sum(expected_loss).alias("expected_loss"),
            total(col("expected_sum_amount").try_cast(MONEY_TOTAL)).alias("source_sum"),
        )
    )


def _join_totals(source_df: DataFrame, sink_df: DataFrame, join_key: str) -> DataFrame:
    """Full-join source and sink totals and add their deltas, treating a missing side as zero."""
    counts = {
        name: count_or_zero(name)
        for name in ("source_rows", "expected_loss", "sink_rows")
    }
    sums = {name: amount_or_zero(name) for name in ("source_sum", "sink_sum")}
    row_delta = col("source_rows") - col("sink_rows")
    return (
        source_df.join(sink_df, join_key, "full")
        .withColumns(counts | sums | {"is_listed": isnotnull("source_rows")})
        .withColumns(
            {
                "row_delta": row_delta,
                "unexplained_rows": row_delta - col("expected_loss"),
                "sum_delta": (col("source_sum") - col("sink_sum")).cast(MONEY_TOTAL),
            }
        )
    )


def _join_daily_totals(facts: DataFrame, manifest: DataFrame) -> DataFrame:
    source_df = compute_source_totals(
        manifest, parse_date(col("manifest_date")).alias("event_date")
    )
    return _join_totals(
        source_df.filter("event_date IS NOT NULL"),
        compute_sink_totals(facts),
        "event_date",
    )


def reconcile_days(
    facts: DataFrame, manifest: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Return one row per manifest day: ``OK`` if the row loss is as expected, else ``MISMATCH``.

    The loss may differ by up to ``tolerance`` rows. Sums are reported but do not affect the status.
    """
    is_ok = F.abs("unexplained_rows") <= tolerance
    loss_note = format_string("expected loss ~%d (bad+dupes)", "expected_loss")
    manifest_days = _join_daily_totals(facts, manifest).filter("is_listed")
    return manifest_days.select(
        "event_date",
        "source_rows",
        "sink_rows",
        "row_delta",
        "expected_loss",
        "source_sum",
        "sink_sum",
        "sum_delta",
        when(is_ok, "OK").otherwise("MISMATCH").alias("status"),
        when(is_ok, loss_note).otherwise("investigate").alias("notes"),
    )


def reconcile_days_strictly(facts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Reconcile every day on either side, requiring row counts and sums to match exactly."""
    unexplained_rows = col("unexplained_rows")
    status = (
        when(~col("is_listed"), "UNEXPECTED_DAY")
        .when((col("sink_rows") == 0) & (unexplained_rows > 0), "MISSING_DAY")
        .when(unexplained_rows != 0, "ROW_MISMATCH")
        .when(col("sum_delta") != 0, "SUM_MISMATCH")
        .otherwise("OK")
    )
    return _join_daily_totals(facts, manifest).select(
        "event_date",
        "source_rows",
        "expected_loss",
        "sink_rows",
        "unexplained_rows",
        "source_sum",
        "sink_sum",
        "sum_delta",
        status.alias("status"),
    )


def compute_delivery_totals(
    validated_df: DataFrame, group_col: str, raw_df: DataFrame | None = None
) -> DataFrame:
    """Compute ``received_rows``, ``quarantined_rows`` and deduplicated :func:`compute_sink_totals`.

    ``group_col`` is ``batch_id`` or ``source_day``. Valid rows are grouped by id and rejected rows
    by delivery, and both are partially aggregated before the shuffle. If given, ``raw_df`` (the
    same rows before validation) supplies the received counts, so validation runs only once.
    """
    is_valid = col("is_valid")
    keys = when(is_valid, col("transaction_id")), when(~is_valid, col(group_col))
    latest = F.max(struct(*get_recency_columns(validated_df))).alias("latest")
    groups = (
        typed(validated_df)
        .groupBy(is_valid, *keys)
        .agg(latest, count("*").alias("rows"))
    )
    load_totals = groups.groupBy(col("latest")[group_col].alias(group_col)).agg(
        F.sum(when(~is_valid, col("rows"))).alias("quarantined_rows"),
        count_if(is_valid).alias("sink_rows"),
        F.sum(when(is_valid, col("latest.amount"))).alias("sink_sum"),
    )
    received_df = validated_df if raw_df is None else raw_df
    received_counts = received_df.groupBy(group_col).agg(
        count("*").alias("received_rows")
    )
    counts = {name: count_or_zero(name) for name in ("quarantined_rows", "sink_rows")}
    return received_counts.join(load_totals, group_col, "left").withColumns(
        counts | {"sink_sum": amount_or_zero("sink_sum")}
    )


def reconcile_batches(
    validated_df: DataFrame, manifest: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Compare the manifest with :func:`compute_delivery_totals` for every batch on either side."""
    source_df = compute_source_totals(manifest, "batch_id")
    sink_df = compute_delivery_totals(validated_df, "batch_id", raw_df)
    status = (
        when(~col("is_listed"), "UNLISTED")
        .when(isnull("received_rows"), "NOT_RECEIVED")
        .when(col("received_rows") != col("source_rows"), "COUNT_MISMATCH")
        .when(col("unexplained_rows") != 0, "LOSS_MISMATCH")
        .when(col("sum_delta") != 0, "SUM_MISMATCH")
        .otherwise("OK")
    )
    return _join_totals(source_df, sink_df, "batch_id").select(
        "batch_id",
        col("source_rows").alias("claimed_rows"),
        col("expected_loss").alias("claimed_loss"),
        col("source_sum").alias("claimed_sum"),
        count_or_zero("received_rows").alias("received_rows"),
        count_or_zero("quarantined_rows").alias("quarantined_rows"),
        col("sink_rows").alias("loaded_rows"),
        col("sink_sum").alias("loaded_sum"),
        status.alias("status"),
    )


def find_incomplete_batches(raw_df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the delivered batches whose row count differs from the manifest.

    Batches without a manifest entry have no expected count and are excluded.
    """
    source_df = compute_source_totals(manifest, "batch_id")
    sink_df = compute_sink_totals(raw_df, "batch_id")
    joined_df = _join_totals(source_df, sink_df, "batch_id")
    return joined_df.filter("is_listed AND sink_rows > 0 AND row_delta <> 0").select(
        "batch_id"
    )


def audit_manifest(manifest: DataFrame) -> DataFrame:
    """Count manifest data quality issues that reconciliation ignores, per batch and ``issue``.

    ``repeated`` counts duplicates beyond the first entry. The other issues count distinct entries
    with an ``unusable_date``, a ``missing_number`` (null or non-finite), or ``impossible_counts``
    (negative counts, or more bad and duplicate records than total records).
    """
    count_cols = ("expected_row_count", "bad_records_injected", "duplicates_injected")
    row_count, bad_count, dup_count = (col(name).cast("bigint") for name in count_cols)
    amount = col("expected_sum_amount").try_cast(MONEY_TOTAL)
    has_invalid_counts = (least(row_count, bad_count, dup_count) < 0) | (
        bad_count + dup_count > row_count
    )
    issues = {
        "repeated": F.sum(col("count") - 1),
        "unusable_date": count_if(parse_date(col("manifest_date")).isNull()),
        "missing_number": count_if(
            (row_count + bad_count + dup_count).isNull() | amount.isNull()
        ),
        "impossible_counts": count_if(has_invalid_counts),
    }
    return count_issues(manifest.groupBy(*manifest.columns).count(), "batch_id", issues)


def compute_control_totals(validated_df: DataFrame) -> DataFrame:
    """Generate one manifest entry per delivery day for a feed that has no manifest."""
    dup_count = col("received_rows") - col("quarantined_rows") - col("sink_rows")
    return compute_delivery_totals(validated_df, "source_day").select(
        col("source_day").cast("string").alias("manifest_date"),
        col("received_rows").alias("expected_row_count"),
        col("sink_sum").alias("expected_sum_amount"),
        col("quarantined_rows").alias("bad_records_injected"),
        dup_count.alias("duplicates_injected"),
    )


def build_report(
    daily_results: DataFrame, quarantined_count: int, duplicates_removed: int
) -> DataFrame:
    """Build one row of run totals, with the :func:`reconcile_days` rows nested as ``details``."""
    is_ok = col("status") == "OK"
    return daily_results.agg(
        count_or_zero(F.sum("source_rows")).alias("total_source_rows"),
        count_or_zero(F.sum("sink_rows")).alias("total_sink_rows"),
        lit(quarantined_count).cast("bigint").alias("total_quarantined"),
        lit(duplicates_removed).cast("bigint").alias("total_duplicates_removed"),
        count("*").alias("days_checked"),
        count_if(is_ok).alias("days_ok"),
        count_if(~is_ok).alias("days_mismatch"),
        sort_array(collect_list(struct(*daily_results.columns))).alias("details"),
    )


def summarize_report(report: DataFrame) -> DataFrame:
    """Return the report totals, replacing ``details`` with the comma-separated mismatched days."""
    mismatches = F.filter("details", lambda day: day["status"] != "OK")
    mismatch_days = array_join(mismatches["event_date"].cast("array<string>"), ",")
    return report.withColumn("mismatch_days", mismatch_days).drop("details")
