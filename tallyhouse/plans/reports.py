"""Generate the reconciliation report, and manifests for feeds that do not provide one."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, inline

from tallyhouse.functions.money import total
from tallyhouse.operators.reconcile import (
    compute_control_totals,
    reconcile_days,
    build_report,
)
from tallyhouse.operators.validation import clear_valid_raw_text
from tallyhouse.plans.facts import LoadCounts
from tallyhouse.sources.export import export_manifest
from tallyhouse.sources.scratch import materialized
from tallyhouse.sources.warehouse import Warehouse


def write_report(
    warehouse: Warehouse,
    manifest: DataFrame,
    counts: LoadCounts,
    fact_subset: DataFrame | None = None,
) -> int:
    """Reconcile published facts against the manifest and overwrite the single-document JSON report.

    If the manifest covers only part of the table, pass those rows as ``fact_subset``.
    """
    fact_version = warehouse.facts.version().number
    reconciliation = reconcile_days(
        warehouse.facts.read(fact_version) if fact_subset is None else fact_subset,
        manifest,
    )
    report = build_report(
        reconciliation, counts.quarantined_rows, counts.duplicates_removed
    )
    return warehouse.report.replace(report, fact_version=fact_version)


def write_manifest(validated: DataFrame, folder: str) -> None:
    """Write control totals into a new folder, as one JSON array with an entry per delivery day."""
    with materialized(clear_valid_raw_text(validated), "validated") as records:
        # With one entry per day, the output is small enough for a single task.
        export_manifest(compute_control_totals(records).repartition(1), folder)


def summarize_outputs_by_day(
    facts: DataFrame,
    dimension: DataFrame,
    quarantine: DataFrame,
    report: DataFrame,
    *extra_metrics: DataFrame,
) -> DataFrame:
    """Summarize a run's outputs per ``day``, alongside the reconciliation status.

    Each of ``extra_metrics`` must have the date as its first column. Missing counts and sums
    default to zero; the report columns are null for days not in the report.
    """
    row_count = count("*")
    aggregates = [
        facts.groupBy("event_date").agg(
            row_count.alias("fact_rows"), total("amount_usd").alias("fact_usd")
        ),
        dimension.groupBy("effective_from").agg(row_count.alias("versions_started")),
        quarantine.groupBy("source_day").agg(row_count.alias("quarantined_rows")),
        *extra_metrics,
    ]
    daily_metrics = [df.withColumnRenamed(df.columns[0], "day") for df in aggregates]
    statuses = report.select(inline("details")).select(
        col("event_date").alias("day"), "source_rows", "sink_rows", "status"
    )
    joined = reduce(
        lambda left, right: left.join(right, "day", "full"), [*daily_metrics, statuses]
    )
    return joined.fillna(0, [name for df in daily_metrics for name in df.columns[1:]])
