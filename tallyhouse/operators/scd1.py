"""SCD Type 1 customer table: one row per customer, overwritten by the latest record.

Captures the name, email and country changes that the versioned dimension ignores.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.dedup import deduplicate_by_key, deduplicate_customers

_AUDIT_COLUMN_RENAMES = {"change_date": "last_updated", "change_id": "last_change_id"}


def build_initial_customers(extract_df: DataFrame, load_date: date) -> DataFrame:
    """Deduplicate an extract to one row per customer, with the load date as ``last_updated``."""
    audit_cols = {
        "last_updated": lit(load_date),
        "last_change_id": lit(None).cast("bigint"),
    }
    return deduplicate_customers(extract_df).withColumns(audit_cols)


def upsert_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes, keeping the latest record per customer. Idempotent and order-independent."""
    candidates = customers.unionByName(
        changes.withColumnsRenamed(_AUDIT_COLUMN_RENAMES)
    )
    return deduplicate_by_key(
        candidates, ["customer_id"], list(_AUDIT_COLUMN_RENAMES.values())
    )
