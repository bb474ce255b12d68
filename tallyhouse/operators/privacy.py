"""Identify and redact the PII of customers who have requested erasure."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    sha2,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join

# Input lines are stored verbatim and may contain any customer PII.
_RAW_LINE_COLUMNS = ("raw_line", "corrupt_line")
PII_COLUMNS = (
    *("name", "email", "address", "city", "country"),
    *("customer_name", "customer_country"),
    *_RAW_LINE_COLUMNS,
)


def due_customers(requests: DataFrame, as_of: date) -> DataFrame:
    """Return each distinct ``customer_id`` with an erasure request on or before ``as_of``."""
    due_requests = requests.filter(col("request_date") <= lit(as_of))
    return due_requests.select("customer_id").dropna().distinct()


def flag_for_erasure(df: DataFrame, due_ids: DataFrame) -> DataFrame:
    """Add ``is_due``: the customer id is in ``due_ids``, or is null and a raw line quotes one."""
    hashed_df = df.withColumn("_spread", xxhash64(*df.columns))
    due_flags = due_ids.withColumn("is_due", lit(True))
    flagged_df = lookup_join(hashed_df, due_flags, ["customer_id"], spread_by="_spread")
    for line_col in (name for name in _RAW_LINE_COLUMNS if name in df.columns):
        line_hash = when(isnull("customer_id"), sha2(line_col, 256)).alias("_line")
        quoted_values = array_distinct(
            regexp_extract_all(line_col, lit('"([^"]*+)(?=")'))
        )
        candidate_ids = df.filter("customer_id IS NULL").select(
            line_hash, explode(quoted_values).alias("customer_id")
        )
        matched_lines = lookup_join(
            candidate_ids, due_ids, ["customer_id"], "left_semi", spread_by="_line"
        )
        matched_lines = matched_lines.select(
            "_line", lit(True).alias("_tells")
        ).distinct()
        flagged_df = lookup_join(
            flagged_df.select("*", line_hash),
            matched_lines,
            ["_line"],
            spread_by="_spread",
        )
        is_due = coalesce("is_due", "_tells")
        flagged_df = flagged_df.withColumn("is_due", is_due).drop("_line", "_tells")
    return flagged_df.withColumn("is_due", isnotnull("is_due")).drop("_spread")


def redact_flagged_rows(flagged_df: DataFrame) -> DataFrame:
    """Set PII columns to null in rows flagged for erasure, preserving ids, tiers and amounts."""
    pii_cols = [name for name in PII_COLUMNS if name in flagged_df.columns]
    redacted_cols = {name: when(~col("is_due"), col(name)) for name in pii_cols}
    return flagged_df.withColumns(redacted_cols).drop("is_due")
