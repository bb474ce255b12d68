"""Publish a full run as catalog tables and fixed-path files, readable without this library."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from tallyhouse.operators import scd2
from tallyhouse.operators.dedup import get_latest_changes
from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.feeds import rejects
from tallyhouse.operators.reconcile import reconcile_days, build_report
from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    validate,
    clear_valid_raw_text,
)
from tallyhouse.plans.facts import count_load
from tallyhouse.plans.full_run import RunDates
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sources import catalog, files, landing
from tallyhouse.sources.export import export_rejects
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.parquet import COMPACT_PARQUET_OPTIONS
from tallyhouse.sources.scratch import materialized

_FACTS = "fact_transactions"
_DIMENSION = "dim_customer"
_QUARANTINE = "quarantine"
_REJECTS = "rejected_customers"
_REPORT = "reconciliation_report.json"


def publish_run(
    spark: SparkSession,
    input_folder: str,
    namespace: str,
    output_folder: str,
    dates: RunDates,
    provider: str = "parquet",
) -> str:
    """Rebuild all outputs from a landing zone under fixed names and return the report as JSON.

    * ``<namespace>.fact_transactions``, partitioned by ``event_date``, and ``dim_customer``
    * ``<output_folder>/quarantine`` and ``rejected_customers``, as JSON Lines; a quarantine of
      more than 100,000 rows is gzipped
    * ``<output_folder>/reconciliation_report.json``, pretty-printed

    Nothing is written if an input is missing, a manifest file is unreadable, or either table name
    is taken by a view or managed table. All outputs are staged under ``<output_folder>/runs`` and
    then renamed into place, the report last, so a failure during staging leaves the previous
    outputs intact. Replaced outputs are also retained under ``runs``. If the job fails between
    renames, rerun it.
    """
    inputs = LandingZone(input_folder)
    inputs.require_complete(spark)
    for name in (_FACTS, _DIMENSION):
        catalog.require_replaceable(spark, f"{namespace}.{name}")
    manifest = landing.read_manifest(spark, inputs.manifest)
    customers = landing.read_customers(spark, inputs.customers)
    changes = landing.read_changes(spark, inputs.changes)
    validated = validate(
        landing.read_transactions(spark, inputs.transactions), dates.as_of
    )

    run_id = uuid4().hex
    run_folder = files.qualify_path(spark, f"{output_folder}/runs/{run_id}")
    staging_tables = {
        name: f"{namespace}.{name}_{run_id}" for name in (_FACTS, _DIMENSION)
    }
    catalog.ensure_namespace(spark, namespace, f"{output_folder}/catalog")
    write_options = COMPACT_PARQUET_OPTIONS if provider == "parquet" else {}

    def write_table(name: str, df: DataFrame, *partition_cols: str) -> None:
        writer = df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.saveAsTable(
            staging_tables[name], provider, path=f"{run_folder}/{name}", **write_options
        )

    def write_json(name: str, df: DataFrame) -> None:
        df.hint("rebalance").write.json(f"{run_folder}/{name}", ignoreNullFields=False)

    rejected_customers = rejects(changes).unionByName(
        rejects(customers), allowMissingColumns=True
    )
    with materialized(clear_valid_raw_text(validated), "validated") as records:
        facts = to_facts(
            get_valid_records(records), customers, ids_from=get_valid_records(records)
        )
        run_concurrently(
            spark,
            lambda: write_table(_FACTS, facts, "event_date"),
            lambda: write_table(
                _DIMENSION, _build_dimension(customers, changes, dates)
            ),
            lambda: export_rejects(
                get_rejected_records(records), f"{run_folder}/{_QUARANTINE}"
            ),
            lambda: write_json(_REJECTS, rejected_customers),
        )
        counts = count_load(records, spark.table(staging_tables[_FACTS]))
    reconciliation = reconcile_days(spark.table(staging_tables[_FACTS]), manifest)
    report = build_report(
        reconciliation, counts.quarantined_rows, counts.duplicates_removed
    )
    report_json = (
        report.select(to_json(struct("*"), {"pretty": "true"})).first()[0] + "\n"
    )
    files.create_text(spark, f"{run_folder}/{_REPORT}", report_json)

    for name, table in staging_tables.items():
        catalog.swap_table(spark, table, f"{namespace}.{name}")
    for name in (_QUARANTINE, _REJECTS, _REPORT):
        if files.exists(spark, f"{output_folder}/{name}"):
            files.move(
                spark, f"{output_folder}/{name}", f"{run_folder}/previous_{name}"
            )
        files.move(spark, f"{run_folder}/{name}", f"{output_folder}/{name}")
    return report_json


def _build_dimension(
    customers: DataFrame, changes: DataFrame, dates: RunDates
) -> DataFrame:
    latest_changes = get_latest_changes(changes).withColumn(
        "change_date", lit(dates.change_date)
    )
    return scd2.merge_changes(
        scd2.build_initial_dimension(customers, dates.extract_date), latest_changes
    )
