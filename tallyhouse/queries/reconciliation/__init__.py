"""Queries that reconcile loaded data against source manifests."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import reconcile
from tallyhouse.operators.validation import validate
from tallyhouse.plans.facts import load_latest
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.reports import write_manifest, write_report
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import AS_OF
from tallyhouse.sources.landing import decode_transactions, read_manifest
from tallyhouse.sources.scratch import new_scratch_path


def reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest's daily row counts and sums against the written fact table."""
    inputs = Inputs(spark, data_dir)
    fact_table = create_warehouse(spark).facts
    _, manifest = run_concurrently(
        spark, lambda: fact_table.replace(inputs.latest()), inputs.landed_manifest
    )
    return reconcile.reconcile_days(fact_table.read(), manifest).orderBy("event_date")


def reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON reconciliation report and return its totals and mismatched days."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    counts, manifest = run_concurrently(
        spark,
        lambda: load_latest(warehouse.facts, inputs.transactions(), inputs.clean()),
        inputs.landed_manifest,
    )
    write_report(warehouse, manifest, counts)
    return reconcile.summarize_report(warehouse.report.read())


def reconcile_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and amounts with zero tolerance for every day in the data or manifest."""
    inputs = Inputs(spark, data_dir)
    return reconcile.reconcile_days_strictly(inputs.latest(), inputs.manifest())


def reconcile_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's manifest totals against its received, rejected and loaded records."""
    inputs = Inputs(spark, data_dir)
    return reconcile.reconcile_batches(
        inputs.validated(), inputs.manifest(), inputs.transactions()
    )


def manifest_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest for the JSON feed, which arrives without one."""
    path = new_scratch_path(spark, "manifest")
    lines = decode_transactions(Inputs(spark, data_dir).json_lines())
    write_manifest(validate(lines, AS_OF), path)
    return read_manifest(spark, path, exact_sums=True).drop("batch_id")


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, undated, incomplete or invalid manifest entries for each batch."""
    return reconcile.audit_manifest(Inputs(spark, data_dir).manifest())
