"""Queries that parse, validate, deduplicate and enrich raw JSON transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.fx import convert_at_market_rates
from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    validate,
)
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import AS_OF


def json_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank lines with the declared schema, keeping the raw text of corrupt records."""
    lines = Inputs(spark, data_dir).landed_lines()
    corrupt_line = when(col("is_corrupt"), col("raw_line"))
    return lines.withColumn("corrupt_line", corrupt_line).drop("raw_line", "is_corrupt")


def validate_transactions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each incoming transaction with its parsed date and time and all rule violations."""
    return Inputs(spark, data_dir).validated(as_of)


def ingest_json_clean(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the valid records of the JSON feed as typed rows, without deduplicating."""
    return get_valid_records(validate(Inputs(spark, data_dir).landed_lines(), as_of))


def ingest_json_quarantine(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Quarantine rejected records and return them with their raw text and rejection reasons."""
    quarantine = create_warehouse(spark).quarantine
    quarantine.replace(
        get_rejected_records(validate(Inputs(spark, data_dir).landed_lines(), as_of))
    )
    return quarantine.read()


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each transaction across all deliveries."""
    return Inputs(spark, data_dir).latest()


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid transactions and enrich them with customer attributes and USD amounts."""
    inputs = Inputs(spark, data_dir)
    return to_facts(
        inputs.clean(), inputs.landed_customers(), sample_from=inputs.transactions()
    )


def fx_daily_rate_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to USD at the latest market rate on or before its event date."""
    inputs = Inputs(spark, data_dir)
    return convert_at_market_rates(inputs.latest(), inputs.quotes()).select(
        "transaction_id",
        "event_date",
        "currency",
        "amount",
        "rate_date",
        "rate_to_usd",
        "amount_usd",
    )
