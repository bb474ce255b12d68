"""Erase customer PII from every warehouse table that contains it."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tallyhouse.functions.columns import any_of
from tallyhouse.operators.privacy import (
    PII_COLUMNS,
    redact_flagged_rows,
    due_customers,
    flag_for_erasure,
)
from tallyhouse.plans.facts import collect_distinct_dates
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.tables import NULL_PARTITION, Table
from tallyhouse.sources.warehouse import Warehouse


def erase_customers(
    warehouse: Warehouse, requests: DataFrame, as_of: date
) -> list[str]:
    """Process the erasure requests due by ``as_of`` and return the folders still to be deleted.

    Only partitions with PII to erase are rewritten, so the operation is idempotent. Superseded and
    orphaned files may still contain the old values. Those written by this process are deleted,
    which prevents time travel to them. Files from other runs are never deleted by the library, so
    erasure is complete only once the returned folders are deleted. No other job may write to the
    warehouse concurrently.
    """
    pii_tables = [
        table for table in warehouse.tables().values() if _get_pii_columns(table)
    ]
    if not pii_tables:
        return []
    with materialized(due_customers(requests, as_of), "due-customers") as due:
        run_concurrently(
            warehouse.spark,
            *[partial(_erase_from_table, table, due) for table in pii_tables],
        )
    unused_folders = [
        folder for table in pii_tables for folder in table.unused_folders()
    ]
    return [
        folder
        for folder in unused_folders
        if not files.remove_if_owned(warehouse.spark, folder)
    ]


def _get_pii_columns(table: Table) -> list[str]:
    columns = table.version().columns
    return [
        name for name in PII_COLUMNS if name in columns and "customer_id" in columns
    ]


def _erase_from_table(table: Table, due: DataFrame) -> None:
    flagged = flag_for_erasure(table.read(), due)
    rows_to_redact = flagged.filter("is_due").filter(
        any_of(map(isnotnull, _get_pii_columns(table)))
    )
    if not table.day_column:
        if not rows_to_redact.isEmpty():
            table.rewrite(redact_flagged_rows(flagged))
        return
    partition_value = coalesce(
        col(table.day_column).cast("string"), lit(NULL_PARTITION)
    )
    if days := collect_distinct_dates(
        rows_to_redact.select(partition_value.alias("day")), "day"
    ):
        table.overwrite_days(
            redact_flagged_rows(flag_for_erasure(table.read(days=days), due)), days
        )
