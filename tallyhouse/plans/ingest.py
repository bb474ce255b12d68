"""Transaction ingestion and quarantine replay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.merge import without_ids
from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    normalize_codes,
    validate,
)
from tallyhouse.schemas import FACT
from tallyhouse.sources.landing import read_transactions
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def ingest(
    spark: SparkSession, folder: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Parse day folders of JSON Lines into typed valid rows and rejected lines with reasons."""
    validated = validate(read_transactions(spark, folder), as_of)
    return get_valid_records(validated), get_rejected_records(validated)


def replay_quarantine(
    warehouse: Warehouse, customers: DataFrame, as_of: date
) -> DataFrame:
    """Normalize codes in quarantined rows and append the recovered transactions to the fact table.

    Returns the appended facts. Existing facts are never modified. Rows that are still invalid stay
    quarantined with their original values and remaining reject reasons. Facts are committed first,
    so a failure between the two commits loses no data and a rerun creates no duplicates.
    """
    facts = warehouse.facts.read()
    quarantined = warehouse.quarantine.read()
    original = struct(
        *[name for name in quarantined.columns if name != "reject_reasons"]
    )
    revalidated = validate(
        normalize_codes(quarantined.withColumn("_original", original)), as_of
    )

    lineage_cols = [
        name
        for name in facts.columns
        if name not in FACT.names and name in quarantined.columns
    ]
    recovered = materialize(
        to_facts(get_valid_records(revalidated), customers, *lineage_cols), "recovered"
    )
    existing = facts.join(
        recovered.select("transaction_id"), "transaction_id", "left_semi"
    )
    staged = warehouse.facts.stage(without_ids(recovered, existing))
    if staged.days:
        warehouse.facts.append(staged)
    warehouse.quarantine.rewrite(
        get_rejected_records(revalidated).select("_original.*", "reject_reasons")
    )
    return warehouse.facts.read_staged(staged)
