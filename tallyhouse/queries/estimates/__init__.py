"""Approximate queries that use sketches to trade bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, trunc

from tallyhouse.operators import sketches
from tallyhouse.plans import summaries
from tallyhouse.queries.inputs import Inputs, create_warehouse


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers per country from daily sketches."""
    warehouse = create_warehouse(spark)
    summaries.write_activity_sketches(warehouse, Inputs(spark, data_dir).facts())
    return summaries.active_customers(warehouse)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 USD amounts per month, tier and transaction type."""
    month = trunc("event_date", "month").alias("month_start")
    return sketches.estimate_amount_quantiles(
        Inputs(spark, data_dir).facts(),
        [month, "customer_tier", "transaction_type"],
        "amount_usd",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for roughly 1% or more of a delivery day's rows."""
    raw = Inputs(spark, data_dir).transactions()
    heavy_hitters = sketches.find_heavy_hitters(
        raw, "source_day", "customer_id", share=0.01
    )
    return heavy_hitters.selectExpr(
        "source_day", "customer_id", "group_rows AS day_rows", "estimated_rows"
    )


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming transaction IDs that may already be loaded, using a stored Bloom filter."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    summaries.write_id_bloom_filter(warehouse, inputs.facts())
    incoming = inputs.transactions().filter("transaction_id IS NOT NULL")
    id_counts = incoming.groupBy("transaction_id").agg(count("*").alias("copies"))
    return summaries.probe_id_bloom_filter(warehouse, id_counts)
