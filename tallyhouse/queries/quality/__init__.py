"""Data quality and record lineage queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import integrity, lineage, profiling
from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    build_standard_rules,
    validate,
)
from tallyhouse.plans.ingest import replay_quarantine
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import AS_OF
from tallyhouse.schemas import RAW_TRANSACTION


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected row counts and USD totals per validation rule and delivery day."""
    reasons = list(build_standard_rules(AS_OF))
    return lineage.summarize_rejections(Inputs(spark, data_dir).validated(), reasons)


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts recovered from quarantine by normalizing whitespace and case in codes."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.facts.replace(inputs.new_facts()),
        lambda: warehouse.quarantine.replace(get_rejected_records(inputs.validated())),
    )
    return replay_quarantine(warehouse, inputs.customers(), AS_OF)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicated transaction as resent, corrected or conflicting."""
    records = lineage.with_record_id(Inputs(spark, data_dir).transactions())
    return lineage.classify_duplicates(get_valid_records(validate(records, AS_OF)))


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming record's outcome and the date and batch of its loaded fact."""
    records = lineage.with_record_id(Inputs(spark, data_dir).transactions())
    return lineage.with_record_lineage(validate(records, AS_OF)).select(
        "transaction_id",
        "amount",
        "source_day",
        "batch_id",
        "fate",
        "fact_date",
        "fact_batch_id",
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cumulative completeness of each event date by days of arrival delay."""
    return lineage.profile_arrival_delays(Inputs(spark, data_dir).clean())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, range and length per raw column and delivery day."""
    string_columns = [name for name in RAW_TRANSACTION.names if name != "amount"]
    raw = Inputs(spark, data_dir).transactions()
    return profiling.profile_columns(raw, "source_day", string_columns, ["amount"])


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and value types in the JSON feed with the declared schema."""
    return profiling.detect_schema_drift(
        Inputs(spark, data_dir).json_lines(), RAW_TRANSACTION
    )


def delivery_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure currency, type and category distribution drift between stored and incoming data."""
    inputs = Inputs(spark, data_dir)
    columns = ["currency", "transaction_type", "merchant_category"]
    return profiling.compute_distribution_drift(
        inputs.facts(), inputs.latest(), columns
    )


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit facts by day for missing customer versions and inconsistent times or USD amounts."""
    inputs = Inputs(spark, data_dir)
    return integrity.audit_facts(inputs.facts(), inputs.dimension())
