"""Lineage of raw records: rejection reasons, deduplication outcomes and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    size,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.money import booking_rate, convert_amount, total
from tallyhouse.operators.dedup import deduplicate_by_key, get_recency_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.validation import get_valid_records
from tallyhouse.schemas import MONEY, MONEY_TOTAL, TRANSACTION


def summarize_rejections(validated_df: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Summarize rejected rows and USD amounts per delivery day and reason, including zero counts.

    A row is counted under each of its reasons; ``rows_sole`` counts rows with no other reason.
    """
    usd = convert_amount(col("amount"), booking_rate(col("currency")), MONEY_TOTAL)
    totals_by_reasons = validated_df.groupBy("source_day", "reject_reasons").agg(
        count("*").alias("row_count"), F.sum(when(~col("is_valid"), usd)).alias("usd")
    )
    reason = col("reason")
    row_count = col("row_count")
    has_reason = array_contains(split("reject_reasons", ","), reason)
    failed_count = count_or_zero(F.sum(when(has_reason, row_count)))
    sole_reason_count = count_or_zero(
        F.sum(when(col("reject_reasons") == reason, row_count))
    )
    return (
        totals_by_reasons.withColumn("reason", explode(lit(list(reasons))))
        .groupBy("source_day", "reason")
        .agg(
            F.sum(row_count).alias("rows_checked"),
            failed_count.alias("rows_failed"),
            sole_reason_count.alias("rows_sole"),
            (failed_count / F.sum(row_count)).alias("fail_rate"),
            total(when(has_reason, col("usd"))).alias("usd_failed"),
        )
    )


def with_record_id(scan_df: DataFrame) -> DataFrame:
    """Add a deterministic ``record_id`` (file path hash and row index) to a Parquet scan."""
    record_id = struct(xxhash64("_metadata.file_path"), "_metadata.row_index")
    return scan_df.withColumn("record_id", record_id)


def with_record_lineage(validated_df: DataFrame) -> DataFrame:
    """Add each row's ``fate`` and its transaction's ``fact_date`` and ``fact_batch_id``.

    ``fate`` is ``loaded``, ``duplicate`` or ``quarantined``. Requires a stable ``record_id``,
    which breaks ties between exact duplicates without shuffling them to a single task.
    """
    valid_df = get_valid_records(validated_df)
    loaded_df = deduplicate_by_key(
        valid_df, ["transaction_id"], [*get_recency_columns(valid_df), "record_id"]
    ).select(
        "transaction_id",
        col("record_id").alias("_loaded_record"),
        col("event_date").alias("fact_date"),
        col("batch_id").alias("fact_batch_id"),
    )
    load_status = (
        when(~col("is_valid"), "quarantined")
        .when(col("record_id") == col("_loaded_record"), "loaded")
        .otherwise("duplicate")
    )
    joined_df = lookup_join(
        validated_df, loaded_df, ["transaction_id"], spread_by="record_id"
    )
    return joined_df.withColumn("fate", load_status).drop("_loaded_record")


def classify_duplicates(valid_df: DataFrame) -> DataFrame:
    """Return one row per duplicated transaction. Requires a ``record_id`` column.

    ``kind`` is ``exact`` for identical records, ``corrected`` if one version is strictly the
    latest, and ``ambiguous`` if different versions share the latest timestamp.
    """
    # Duplicates are rare and can be found from the id alone, so skip comparing the other rows.
    duplicate_ids = (
        valid_df.groupBy("transaction_id").count().filter("count > 1").drop("count")
    )
    duplicates = lookup_join(
        valid_df, duplicate_ids, ["transaction_id"], "left_semi", spread_by="record_id"
    )
    versions = duplicates.groupBy(*TRANSACTION.names).agg(
        count("*").alias("copies"),
        F.min("source_day").alias("first_source_day"),
        F.max("source_day").alias("last_source_day"),
    )
    # The latest timestamp has a single version if and only if its max and min payloads are equal.
    event_micros = coalesce(unix_micros("event_timestamp"), lit(-(2**62)))
    payload = struct(*TRANSACTION.names[1:]).alias("content")
    max_payload = F.max(struct(event_micros, payload))["content"]
    min_payload = F.min(struct(-event_micros, payload))["content"]
    duplicate_kind = (
        when(count("*") == 1, "exact")
        .when(max_payload == min_payload, "corrected")
        .otherwise("ambiguous")
    )
    transactions = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_source_day").alias("first_source_day"),
        F.max("last_source_day").alias("last_source_day"),
        size(collect_set("event_date")).cast("bigint").alias("event_dates"),
        (F.max("amount") - F.min("amount")).cast(MONEY).alias("amount_spread"),
        duplicate_kind.alias("kind"),
    )
    return transactions.filter("copies > 1")


def profile_arrival_delays(valid_df: DataFrame) -> DataFrame:
    """Compute transaction counts and completeness by event date and days until first delivery."""
    event_date = F.max(struct(*get_recency_columns(valid_df)))["event_date"]
    arrivals = valid_df.groupBy("transaction_id").agg(
        event_date.alias("event_date"),
        datediff(F.min("source_day"), event_date).alias("lag_days"),
    )
    date_window = Window.partitionBy("event_date")
    cumulative_count = F.sum("txn_count").over(date_window.orderBy("lag_days"))
    return (
        arrivals.groupBy("event_date", "lag_days")
        .agg(count("*").alias("txn_count"))
        .withColumn("cumulative_count", cumulative_count)
        .withColumn(
            "completeness",
            col("cumulative_count") / F.sum("txn_count").over(date_window),
        )
    )
