"""Data retention: archive old partitions and carry their balances forward.

Three tables are updated, with the fact table acting as the commit point. It is committed last and
records the matching archive and balance versions, and reads are pinned to those versions. After a
failure at any point, every fact is therefore still in exactly one place.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.money import signed_amount, total
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

_ACCOUNT_KEY = ["customer_id", "currency"]


def archive_days(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Move facts dated before ``cutoff`` to the archive and return the archived days.

    Other partitions are not rewritten. Late-arriving facts for an archived day are moved by the
    next run.
    """
    current = warehouse.facts.version()
    days = sorted(day for day in current.write_ids_by_day() if day < str(cutoff))
    if not days:
        return []
    expired = warehouse.facts.read(current.number, days)
    balances = _sum_by_account(
        read_opening_balances(warehouse).unionByName(_select_signed_amounts(expired))
    )
    archive_version, balance_version = run_concurrently(
        warehouse.spark,
        lambda: _append_to_archive(
            warehouse.archived_facts, current.notes.get("archive_version"), expired
        ),
        lambda: warehouse.forward_balances.replace(balances),
    )
    versions = {"archive_version": archive_version, "balance_version": balance_version}
    warehouse.facts.overwrite_days(expired.limit(0), days, **versions)
    return days


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archived facts at the version recorded in the fact table."""
    version = warehouse.facts.version().notes.get("archive_version")
    return (
        warehouse.archived_facts.read(version)
        if version
        else warehouse.facts.read(days=[])
    )


def read_opening_balances(warehouse: Warehouse) -> DataFrame:
    """Read the net ``amount`` and ``amount_usd`` of archived facts, per customer and currency."""
    version = warehouse.facts.version().notes.get("balance_version")
    if version is None:
        return _sum_by_account(_select_signed_amounts(warehouse.facts.read(days=[])))
    return warehouse.forward_balances.read(version)


def compute_current_balances(warehouse: Warehouse) -> DataFrame:
    """Compute opening and current balances per customer and currency, with no archive scan."""
    opening = read_opening_balances(warehouse).withColumn("is_live", lit(False))
    recent = _select_signed_amounts(warehouse.facts.read()).withColumn(
        "is_live", lit(True)
    )
    is_opening = ~col("is_live")
    return (
        opening.unionByName(recent)
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            count_if("is_live").alias("live_rows"),
            total(when(is_opening, col("amount"))).alias("forward_amount"),
            total(when(is_opening, col("amount_usd"))).alias("forward_usd"),
            total("amount").alias("balance_amount"),
            total("amount_usd").alias("balance_usd"),
        )
    )


def audit_balances(warehouse: Warehouse) -> DataFrame:
    """Return :func:`compute_current_balances` with ``archived_rows`` counted from the archive."""
    archive_counts = (
        read_archive(warehouse)
        .groupBy(*_ACCOUNT_KEY)
        .agg(count("*").alias("archived_rows"))
    )
    joined = archive_counts.join(
        compute_current_balances(warehouse), _ACCOUNT_KEY, "full"
    )
    return joined.withColumn("archived_rows", count_or_zero("archived_rows"))


def _append_to_archive(archive: Table, version: int | None, df: DataFrame) -> int:
    """Append rows on top of ``version``, rolling back any later writes from an interrupted run."""
    if version is None:
        return archive.replace(df)
    if archive.version().number != version:
        archive.restore(version)
    return archive.append(df)


def _select_signed_amounts(facts: DataFrame) -> DataFrame:
    return facts.select(
        *_ACCOUNT_KEY,
        *[signed_amount(name).alias(name) for name in ("amount", "amount_usd")]
    )


def _sum_by_account(signed_amounts: DataFrame) -> DataFrame:
    sums = [total(name).alias(name) for name in ("amount", "amount_usd")]
    return signed_amounts.groupBy(*_ACCOUNT_KEY).agg(*sums)
