"""Customer activity analytics: dormancy, cohort retention and sessionization."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    trunc,
    unix_micros,
)

from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.dates import calendar_periods, to_micros, time_slot
from tallyhouse.functions.money import amount_or_zero, total
from tallyhouse.operators.temporal import get_snapshot_as_of


def find_dormant_customers(
    dimension: DataFrame, facts: DataFrame, as_of: date, inactive_days: int = 30
) -> DataFrame:
    """Return customers in the ``as_of`` snapshot with no transactions in the last ``inactive_days``.

    The lookback window includes ``as_of``.
    """
    past_activity = (
        facts.filter(col("event_date") <= lit(as_of))
        .groupBy("customer_id")
        .agg(
            count("*").alias("txns"),
            F.sum("amount_usd").alias("usd"),
            F.max("event_date").alias("last_event_date"),
        )
    )
    customers = get_snapshot_as_of(dimension, as_of).join(
        past_activity, "customer_id", "left"
    )
    return customers.select(
        "customer_id",
        "tier",
        "country",
        count_or_zero("txns").alias("past_txns"),
        amount_or_zero("usd").alias("past_usd"),
        "last_event_date",
        datediff(lit(as_of), "last_event_date").alias("idle_days"),
    ).filter(isnull("idle_days") | (col("idle_days") >= inactive_days))


def compute_cohort_retention(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute each cohort's weekly active share, grouping customers by the month they first appeared."""
    customer_cohorts = dimension.groupBy("customer_id").agg(
        trunc(F.min("effective_from"), "month").alias("cohort_month")
    )
    activity = (
        facts.groupBy("customer_id", trunc("event_date", "week").alias("week_start"))
        .agg(F.sum("amount_usd").alias("usd"))
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", "week_start")
        .agg(count("*").alias("active"), F.sum("usd").alias("usd"))
    )
    cohort_weeks = (
        customer_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "week_start", explode(calendar_periods(facts, "event_date", "week"))
        )
    )
    return cohort_weeks.join(activity, ["cohort_month", "week_start"], "left").select(
        "cohort_month",
        "week_start",
        "cohort_size",
        count_or_zero("active").alias("active_customers"),
        amount_or_zero("usd").alias("usd_sum"),
        (count_or_zero("active") / col("cohort_size")).alias("active_share"),
    )


def build_session_fragments(facts: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate timestamped transactions by customer and tumbling window of length ``gap``.

    Transactions in one window always share a session, so even the busiest customer produces only
    a few fragments per day for :func:`merge_sessions`.
    """
    return (
        facts.filter("event_timestamp IS NOT NULL")
        .groupBy("customer_id", time_slot("event_timestamp", gap).alias("slot"))
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            count("*").alias("txn_count"),
            total("amount_usd").alias("usd_sum"),
        )
        .drop("slot")
    )


def merge_sessions(fragments: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each customer's fragments or existing sessions that are at most ``gap`` apart."""
    window = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(max_previous_end)
    return (
        fragments.withColumn("opens", idle_micros > to_micros(gap))
        .withColumn("session_no", count_if("opens").over(window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("txn_count").alias("txn_count"),
            total("usd_sum").alias("usd_sum"),
        )
        .drop("session_no")
    )
