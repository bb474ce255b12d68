"""Full-refresh batch job: ingestion, facts, customer dimension and reconciliation."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, struct

from tallyhouse.functions.money import total
from tallyhouse.operators.validation import validate
from tallyhouse.plans.dimension import build_dimension
from tallyhouse.plans.facts import LoadCounts, load_facts
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.reports import write_report
from tallyhouse.sources import landing
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunDates:
    """Logical dates of a run, passed in rather than read from the clock for reproducibility."""

    as_of: date
    extract_date: date
    change_date: date

    def __post_init__(self) -> None:
        if self.change_date <= self.extract_date:
            raise ValueError(
                "the change feed must take effect after the customer extract"
            )


def run_warehouse(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    dates: RunDates,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild all outputs from a landing zone and return one row of run totals.

    Nothing is written if an input is missing or a manifest file is unreadable. Days that do not
    reconcile are reported but do not fail the job. Every output is fully overwritten, so the job
    is safe to rerun after a failure.
    """
    inputs = LandingZone(input_folder)
    inputs.require_complete(spark)
    manifest = landing.read_manifest(spark, inputs.manifest)
    warehouse = Warehouse(spark, output_folder, namespace)
    counts, _ = run_concurrently(
        spark,
        lambda: run_fact_stage(warehouse, inputs, dates),
        lambda: run_dimension_stage(warehouse, inputs, dates),
    )
    write_report(warehouse, manifest, counts)
    return _compute_run_totals(warehouse, counts)


def run_fact_stage(
    warehouse: Warehouse, inputs: LandingZone, dates: RunDates
) -> LoadCounts:
    """Rebuild the quarantine and fact tables from the landing zone.

    This is the most expensive stage, so it is skipped if the previous run completed it for the
    same files but stopped before writing its report. The loaded day folders are recorded in the
    table metadata so that the daily load can resume from there.
    """
    spark = warehouse.spark
    current = warehouse.facts.version()
    input_signature = [
        landing.compute_fingerprint(spark, inputs.transactions, inputs.customers),
        str(dates.as_of),
    ]
    is_reported = warehouse.report.version().notes.get("fact_version") == current.number
    if (
        current.notes.get("built_from") == [*input_signature, current.number]
        and not is_reported
    ):
        _log.info("keeping the facts of the stopped run")
        return LoadCounts(**current.notes["load_counts"])

    days = landing.list_delivery_days(spark, inputs.transactions)
    return load_facts(
        warehouse,
        validate(
            landing.read_transactions(spark, inputs.transactions, days or None),
            dates.as_of,
        ),
        landing.read_customers(spark, inputs.customers),
        built_from=[*input_signature, current.number + 1],
        loaded_days=[str(day) for day in days],
    )


def run_dimension_stage(
    warehouse: Warehouse, inputs: LandingZone, dates: RunDates
) -> int:
    """Rebuild the customer dimension from the landing zone."""
    customers = landing.read_customers(warehouse.spark, inputs.customers)
    changes = landing.read_changes(warehouse.spark, inputs.changes)
    return build_dimension(
        warehouse, customers, changes, dates.extract_date, dates.change_date
    )


def summarize_outputs(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and ``amount_sum`` of each published output of a full run."""
    outputs = {
        "quarantine": warehouse.quarantine.read().select("amount"),
        "facts": warehouse.facts.read().select("amount"),
        "report": warehouse.report.read().select(
            explode("details.sink_sum").alias("amount")
        ),
    }
    row_count = count("*").alias("row_count")
    summary = warehouse.dimension.read().agg(
        lit("dimension").alias("output_name"), row_count
    )
    for name, output in outputs.items():
        metrics = output.agg(
            lit(name).alias("output_name"),
            row_count,
            total("amount").alias("amount_sum"),
        )
        summary = summary.unionByName(metrics, allowMissingColumns=True)
    return summary


def _compute_run_totals(warehouse: Warehouse, counts: LoadCounts) -> DataFrame:
    count_fields = (
        "raw_rows",
        "clean_rows",
        "quarantined_rows",
        "duplicates_removed",
        "fact_rows",
    )
    version_counts = struct(
        count("*").alias("dim_rows"),
        count_if("is_current").alias("dim_current"),
        count_if(~col("is_current")).alias("dim_historical"),
    )
    return (
        warehouse.report.read()
        .withColumn("versions", warehouse.dimension.read().agg(version_counts).scalar())
        .select(
            *[
                lit(getattr(counts, name)).cast("bigint").alias(name)
                for name in count_fields
            ],
            warehouse.facts.read().agg(total("amount_usd")).scalar().alias("fact_usd"),
            "versions.*",
            "days_checked",
            "days_ok",
            "days_mismatch",
        )
    )
