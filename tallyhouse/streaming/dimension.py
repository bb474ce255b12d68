"""Maintain the SCD Type 2 customer dimension from a stream of change records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.feeds import validate_changes
from tallyhouse.operators.scd2 import merge_changes, split_by_customers
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.microbatch import MicroBatch, build_stream_writer


def version_customers(changes_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply change records, which may arrive out of order, to a freshly loaded dimension."""
    return build_stream_writer(
        changes_df,
        warehouse,
        "version_customers",
        lambda batch_df, batch: apply_change_batch(warehouse, batch_df, batch),
    )


def apply_change_batch(
    warehouse: Warehouse, changes_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Apply one micro-batch of change records and return the valid ones.

    A no-op change can start a version once an earlier change arrives, and a later record can undo
    a version. All valid records are therefore logged, and each affected customer's history is
    rebuilt from their initial version and change log. Only those customers' buckets are read and
    rewritten, and none if the batch has no valid records.
    """
    load_date = date.fromisoformat(warehouse.dimension.version().notes["load_date"])
    valid_df, rejected_df = validate_changes(changes_df, load_date)
    if not batch.is_new_to(warehouse.dimension) or changes_df.isEmpty():
        return valid_df

    dimension = warehouse.bucketed(warehouse.dimension, "customer_id")
    change_log = warehouse.bucketed(warehouse.change_log, "customer_id")
    change_log.table.ensure(dict(valid_df.dtypes))
    buckets, _ = run_concurrently(
        warehouse.spark,
        lambda: dimension.of(valid_df),
        lambda: batch.append(warehouse.rejected_changes, rejected_df),
    )
    if not buckets:
        return valid_df

    logged_df, _ = split_by_customers(
        change_log.read(buckets), valid_df, row_id="change_id"
    )
    affected_df, unaffected_df = split_by_customers(dimension.read(buckets), valid_df)
    initial_df = affected_df.filter(col("effective_from") <= lit(load_date))
    rebuilt_df = merge_changes(initial_df, logged_df.unionByName(valid_df))
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: dimension.stage(unaffected_df.unionByName(rebuilt_df)),
        lambda: batch.append(change_log.table, change_log.stage(valid_df)),
    )
    dimension.overwrite(staged, buckets, **batch.notes)
    return valid_df
