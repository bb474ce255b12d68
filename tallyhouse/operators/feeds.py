"""Validate customer records before they are loaded into a dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tallyhouse.domain import TRACKED_ATTRIBUTES
from tallyhouse.operators.dedup import get_latest_changes


def with_reject_reason(records: DataFrame, **rules: Column) -> DataFrame:
    """Add ``reject_reason``: a corrupt line, a missing id, the first matching rule, or null."""
    is_corrupt = (
        isnotnull("corrupt_line") if "corrupt_line" in records.columns else lit(False)
    )
    reason = when(is_corrupt, "corrupt").when(isnull("customer_id"), "null_customer_id")
    for name, condition in rules.items():
        reason = reason.when(condition, name)
    return records.withColumn("reject_reason", reason)


def rejects(records: DataFrame, **rules: Column) -> DataFrame:
    """Return the records that fail validation, each with its ``reject_reason``."""
    return with_reject_reason(records, **rules).filter("reject_reason IS NOT NULL")


def validate_changes(
    changes: DataFrame, watermark: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split dated change records into valid and rejected records.

    If ``watermark`` is given, history is closed through that date, and records dated on or before
    it are rejected.
    """
    validated = with_reject_reason(
        changes,
        undated=isnull("change_date"),
        back_dated=col("change_date") <= lit(watermark),
    )
    return (
        validated.filter("reject_reason IS NULL").drop("reject_reason", "corrupt_line"),
        validated.filter("reject_reason IS NOT NULL"),
    )


def trace_change_outcomes(
    changes: DataFrame, dimension: DataFrame, load_date: date
) -> DataFrame:
    """Return the outcome of each change record when the feeds are replayed on an initial load.

    ``fate`` is the reject reason, ``superseded`` (by a later record for the same customer and
    date), ``no_effect`` (tracked attributes unchanged), ``new_customer`` or ``new_version``.
    """
    valid, rejected = validate_changes(changes, load_date)
    latest_changes = get_latest_changes(valid, per=["customer_id", "change_date"])
    versions = dimension.unionByName(
        latest_changes.withColumnRenamed("change_date", "effective_from"),
        allowMissingColumns=True,
    )
    # A customer has at most one row per date, so window partitions stay small.
    state = struct(*TRACKED_ATTRIBUTES)
    prev_state = lag(state).over(
        Window.partitionBy("customer_id").orderBy("effective_from")
    )
    outcome = (
        when(prev_state.isNull(), "new_customer")
        .when(state == prev_state, "no_effect")
        .otherwise("new_version")
    )
    output_cols = ["change_id", "customer_id", "change_date"]
    return (
        valid.join(
            versions.select("change_id", outcome.alias("effect")), "change_id", "left"
        )
        .select(*output_cols, coalesce("effect", lit("superseded")).alias("fate"))
        .union(rejected.select(*output_cols, "reject_reason"))
    )
