"""Daily incremental load of new day folders into the fact table."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit

from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.money import amount_or_zero, total
from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.merge import simulate_daily_loads
from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    validate,
    clear_valid_raw_text,
)
from tallyhouse.plans.facts import stage_replacement
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.schemas import DATED_FACT, MONEY_TOTAL, get_column_types
from tallyhouse.sources.landing import list_delivery_days, read_transactions
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.warehouse import Warehouse

_LOG_COLUMNS = {
    "source_day": "date",
    "rows_read": "bigint",
    "quarantined": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "discarded": "bigint",
    "table_rows": "bigint",
    "table_usd": MONEY_TOTAL.simpleString(),
    "fact_version": "int",
}


def load_new_days(
    warehouse: Warehouse,
    folder: str,
    customers: DataFrame,
    as_of: date,
    through: date = date.max,
    days_per_commit: int = 31,
) -> list[date]:
    """Load pending day folders up to and including ``through``, and return their dates.

    A backlog is loaded in batches of ``days_per_commit`` days, producing the same table and log as
    loading each day separately. A day counts as loaded only once it is recorded in the fact table,
    which is committed last, so a rerun after any failure loads the remaining days exactly once.
    """
    warehouse.facts.ensure(get_column_types(DATED_FACT))
    warehouse.load_log.ensure(_LOG_COLUMNS)
    loaded_days = set(_get_loaded_days(warehouse))
    delivery_days = list_delivery_days(warehouse.spark, folder)
    pending_days = [
        day for day in delivery_days if day <= through and str(day) not in loaded_days
    ]
    for start in range(0, len(pending_days), days_per_commit):
        days = pending_days[start : start + days_per_commit]
        validated = validate(read_transactions(warehouse.spark, folder, days), as_of)
        with materialized(clear_valid_raw_text(validated), "validated") as records:
            _load(warehouse, records, customers, days)
    return pending_days


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per loaded delivery day, with its load counts and resulting table totals."""
    return warehouse.load_log.read().filter(
        col("source_day").isin(_get_loaded_days(warehouse))
    )


def _get_loaded_days(warehouse: Warehouse) -> list[str]:
    return warehouse.facts.version().notes.get("loaded_days", [])


def _load(
    warehouse: Warehouse, validated: DataFrame, customers: DataFrame, days: list[date]
) -> None:
    simulated = simulate_daily_loads(
        warehouse.facts.read(), get_valid_records(validated)
    )
    with materialized(simulated, "daily-copies") as row_versions:
        outdated = row_versions.filter("NOT is_new AND NOT is_final")
        upserts = enrich(row_versions.filter("is_new AND is_final"), customers).select(
            *DATED_FACT.names
        )
        (staged, rewritten_days), _, _ = run_concurrently(
            warehouse.spark,
            lambda: stage_replacement(warehouse.facts, outdated, upserts),
            lambda: warehouse.quarantine.overwrite_days(
                get_rejected_records(validated), days
            ),
            lambda: warehouse.load_log.rewrite(
                _build_updated_log(warehouse, validated, row_versions)
            ),
        )
    loaded_days = [*_get_loaded_days(warehouse), *map(str, days)]
    warehouse.facts.overwrite_days(staged, rewritten_days, loaded_days=loaded_days)


def _get_table_totals(warehouse: Warehouse, log: DataFrame) -> tuple[int, Decimal]:
    """Return the fact row count and USD total from the log, or from a scan if the log is stale."""
    current = warehouse.facts.version()
    if not current.writes:
        return 0, Decimal(0)
    entries = log.filter(col("fact_version") == current.number).orderBy(
        desc("source_day")
    )
    latest_totals = entries.select("table_rows", "table_usd").first()
    return (
        latest_totals
        or warehouse.facts.read().agg(count("*"), total("amount_usd")).first()
    )


def _build_updated_log(
    warehouse: Warehouse, validated: DataFrame, row_versions: DataFrame
) -> DataFrame:
    log = read_load_log(warehouse)
    rows_before, usd_before = _get_table_totals(warehouse, log)
    input_counts = validated.groupBy("source_day").agg(
        count("*").alias("rows_read"), count_if(~col("is_valid")).alias("quarantined")
    )
    merge_metrics = (
        row_versions.filter("is_new")
        .groupBy("source_day")
        .agg(
            count_if("inserts").alias("inserted"),
            count_if("updates").alias("updated"),
            F.sum("usd_added").alias("usd_added"),
        )
    )
    running_window = Window.partitionBy("fact_version").orderBy("source_day")
    entries = (
        input_counts.join(merge_metrics, "source_day", "left")
        .withColumns({name: count_or_zero(name) for name in ("inserted", "updated")})
        .withColumn("fact_version", lit(warehouse.facts.version().number + 1))
        .withColumns(
            {
                "discarded": expr("rows_read - quarantined - inserted - updated"),
                "table_rows": F.sum("inserted").over(running_window) + rows_before,
                "table_usd": amount_or_zero(
                    amount_or_zero(F.sum("usd_added").over(running_window)) + usd_before
                ),
            }
        )
    )
    return log.unionByName(entries.select(*_LOG_COLUMNS))
