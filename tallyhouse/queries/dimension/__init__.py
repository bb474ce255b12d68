"""Queries that build, update, audit and repair the customer dimension."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyhouse.functions.columns import count_or_zero
from tallyhouse.operators.dedup import deduplicate_customers
from tallyhouse.operators.feeds import trace_change_outcomes
from tallyhouse.operators.integrity import audit_histories
from tallyhouse.operators.scd2 import (
    detect_changes,
    build_initial_dimension,
    with_change_reasons,
)
from tallyhouse.operators.temporal import get_snapshot_as_of
from tallyhouse.plans import dimension as jobs
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import CHANGE_DATE, EXTRACT_DATE
from tallyhouse.schemas import CUSTOMER
from tallyhouse.sources.warehouse import Warehouse


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial SCD2 dimension, with one open version per customer in the extract."""
    warehouse = create_warehouse(spark)
    jobs.load_dimension(
        warehouse, Inputs(spark, data_dir).landed_customers(), EXTRACT_DATE
    )
    return warehouse.dimension.read()


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the extract, applying all changes as one mid-month feed."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    extract, changes = run_concurrently(
        spark, inputs.landed_customers, inputs.landed_changes
    )
    jobs.build_dimension(warehouse, extract, changes, EXTRACT_DATE, CHANGE_DATE)
    return warehouse.dimension.read()


def scd2_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as new, changed, unchanged or absent from the extract."""
    inputs = Inputs(spark, data_dir)
    return detect_changes(
        inputs.dimension(), deduplicate_customers(inputs.customers())
    ).selectExpr(
        "customer_id",
        "change_type",
        "changed_columns",
        "current.tier AS old_tier",
        "tier AS new_tier",
    )


def scd2_merge_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract into the stored dimension; ``stored_sk`` marks pre-existing rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_warehouse_with_dimension(inputs)
    jobs.merge_extract(warehouse, inputs.customers(), EXTRACT_DATE)
    existing_keys = inputs.dimension().selectExpr(
        "customer_sk", "customer_sk AS stored_sk"
    )
    return warehouse.dimension.read().join(existing_keys, "customer_sk", "left")


def scd2_replay_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dated change feeds on top of the extract and return the full SCD2 history."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    jobs.load_dimension(warehouse, inputs.customers(), EXTRACT_DATE)
    jobs.apply_feeds(warehouse, inputs.changes())
    return warehouse.dimension.read()


def change_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each change record did or did not produce a customer version."""
    inputs = Inputs(spark, data_dir)
    initial_dimension = build_initial_dimension(inputs.customers(), EXTRACT_DATE)
    return trace_change_outcomes(inputs.changes(), initial_dimension, EXTRACT_DATE)


def scd2_backdated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all changes into the stored history; ``origin`` is ``stored`` or ``feed``."""
    inputs = Inputs(spark, data_dir)
    return jobs.merge_backdated_changes(
        _create_warehouse_with_dimension(inputs), inputs.changes()
    )


def scd2_close_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes and deletions, and return each version with its start and end reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    jobs.load_dimension(warehouse, inputs.customers(), EXTRACT_DATE)
    jobs.apply_deletions(warehouse, inputs.changes(), inputs.deletions())
    return with_change_reasons(warehouse.dimension.read(), EXTRACT_DATE)


def dim_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make three commits, then use time travel to count rows per tier as of each commit."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    commits = [
        jobs.load_dimension(warehouse, inputs.customers(), EXTRACT_DATE),
        jobs.apply_feeds(warehouse, inputs.changes(), through=CHANGE_DATE),
        jobs.apply_feeds(warehouse, inputs.changes()),
    ]
    snapshots = [
        warehouse.dimension.read(version).withColumn("commit_no", lit(commit_no))
        for commit_no, version in enumerate(commits, start=1)
    ]
    return (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("commit_no", "tier")
        .agg(
            count("*").alias("total_rows"),
            count_if("is_current").alias("current_rows"),
            count_if(~col("is_current")).alias("historical_rows"),
            F.max("effective_from").alias("latest_from"),
        )
    )


def dim_snapshot_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2026, 3, 15)
) -> DataFrame:
    """Return a point-in-time snapshot of the customer dimension as of ``day``."""
    return get_snapshot_as_of(Inputs(spark, data_dir).dimension(), day).drop(
        "is_current"
    )


def dim_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integrity violations in each customer's stored SCD2 history."""
    return audit_histories(Inputs(spark, data_dir).dimension())


def dim_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored dimension and return the action taken on each version."""
    return jobs.repair_dimension(
        _create_warehouse_with_dimension(Inputs(spark, data_dir))
    )


def dim_inferred_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inferred members added for unknown customers, with their first change feed date."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    jobs.load_dimension(warehouse, inputs.customers(), EXTRACT_DATE)
    inferred_members = jobs.infer_customers(warehouse, inputs.latest()).drop(
        *CUSTOMER.names[1:]
    )
    first_feed_date = F.min("change_date").alias("first_feed_date")
    first_seen = inputs.changes().groupBy("customer_id").agg(first_feed_date)
    return inferred_members.join(first_seen, "customer_id", "left")


def customer_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes and return each customer's latest record and change record count."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    table = warehouse.current_customers
    base_version = jobs.load_current_customers(
        warehouse, inputs.customers(), EXTRACT_DATE
    )
    applied_changes = jobs.upsert_current_customers(warehouse, inputs.changes())
    return (
        table.read()
        .join(applied_changes.groupBy("customer_id").count(), "customer_id", "left")
        .join(
            table.read(base_version).selectExpr("customer_id", "true AS known"),
            "customer_id",
            "left",
        )
        .select(
            *CUSTOMER.names,
            "last_updated",
            count_or_zero("count").alias("feed_rows"),
            isnull("known").alias("is_new"),
        )
    )


def _create_warehouse_with_dimension(inputs: Inputs) -> Warehouse:
    warehouse = create_warehouse(inputs.spark)
    warehouse.dimension.replace(inputs.dimension())
    return warehouse
