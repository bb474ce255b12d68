"""End-to-end batch pipeline runs, from the landing zone to the reconciliation report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyhouse.operators.scd2 import build_initial_dimension
from tallyhouse.operators.temporal import join_as_of
from tallyhouse.plans.full_run import (
    RunDates,
    run_fact_stage,
    summarize_outputs,
    run_warehouse,
)
from tallyhouse.plans.incremental_run import run_increment
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.reports import summarize_outputs_by_day
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import AS_OF, CHANGE_DATE, EXTRACT_DATE
from tallyhouse.sources.landing import read_customers
from tallyhouse.sources.scratch import new_scratch_path

_DATES = RunDates(AS_OF, EXTRACT_DATE, CHANGE_DATE)


def warehouse_full_run(
    spark: SparkSession, data_dir: str, dates: RunDates = _DATES
) -> DataFrame:
    """Run the full pipeline on the archived inputs and return its totals."""
    zone = Inputs(spark, data_dir).landing_zone()
    output_path = new_scratch_path(spark, "warehouse")
    return run_warehouse(
        spark, zone.root, output_path, dates, namespace="tallyhouse_full_run"
    )


def warehouse_run_restart(
    spark: SparkSession, data_dir: str, dates: RunDates = _DATES
) -> DataFrame:
    """Simulate an interrupted run, restart it and summarize each output.

    The first run publishes its facts and stops with the dimension staged but not published.
    """
    zone = Inputs(spark, data_dir).landing_zone()
    warehouse = create_warehouse(spark)
    run_fact_stage(warehouse, zone, dates)
    extract = read_customers(spark, zone.customers)
    warehouse.dimension.stage(build_initial_dimension(extract, dates.extract_date))

    run_warehouse(spark, zone.root, warehouse.root, dates)
    return summarize_outputs(warehouse)


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, dates: RunDates = _DATES
) -> DataFrame:
    """Merge incoming data into a warehouse with existing history and return a daily summary."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    zone, _, _ = run_concurrently(
        spark,
        inputs.landing_zone,
        lambda: warehouse.facts.replace(inputs.facts()),
        lambda: warehouse.dimension.replace(inputs.dimension()),
    )
    load_counts = run_increment(spark, zone.root, warehouse.root, dates)

    facts = warehouse.facts.read()
    dimension = warehouse.dimension.read()
    unmatched_facts = join_as_of(facts, dimension, []).filter("match_kind <> 'matched'")
    daily_summary = summarize_outputs_by_day(
        facts,
        dimension,
        warehouse.quarantine.read(),
        warehouse.report.read(),
        load_counts,
        unmatched_facts.groupBy("event_date").agg(count("*").alias("unversioned_rows")),
    )
    return daily_summary.select(
        "day",
        "fact_rows",
        "fact_usd",
        "loaded_rows",
        "unversioned_rows",
        "stale_rows",
        "quarantined_rows",
        "versions_started",
        "status",
    )
