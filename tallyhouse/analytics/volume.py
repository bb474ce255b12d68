"""Volume reports over the fact table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    trunc,
    try_divide,
    when,
)

from tallyhouse.domain import CHANNELS
from tallyhouse.functions.columns import count_or_zero
from tallyhouse.functions.dates import calendar_periods, to_micros, time_slot
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import lookup_join

PRODUCT_KEYS = ("currency", "transaction_type")


def aggregate_totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the transaction count, exact distinct customers, and original and USD sums per group."""
    return facts.groupBy(*keys).agg(
        F.count("*").alias("txn_count"),
        count_distinct("customer_id").alias("customers"),
        total("amount").alias("amount_sum"),
        total("amount_usd").alias("usd_sum"),
    )


def build_volume_cube(facts: DataFrame) -> DataFrame:
    """Aggregate volume over all grouping sets of month, country, tier and transaction type.

    ``rolled_up`` is a bitmask (8, 4, 2, 1) of the dimensions a row aggregates over, which
    distinguishes a subtotal from a null in the data.

    ``DataFrame.cube`` would shuffle every customer 16 times for an exact distinct count. Instead,
    the pre-aggregated rows are partitioned by customer and rolled up within each partition, so a
    plain count gives the number of distinct customers.
    """
    grouping_bits = {
        "month_start": 8,
        "customer_country": 4,
        "customer_tier": 2,
        "transaction_type": 1,
    }
    rolled_up = col("rolled_up")
    masked_keys = {
        name: when(rolled_up.bitwiseAND(bit) == 0, col(name))
        for name, bit in grouping_bits.items()
    }
    txn_count = F.sum("txn_count").alias("txn_count")
    usd_aggs = total("usd_sum").alias("usd_sum"), F.max("usd_max").alias("usd_max")
    return (
        facts.withColumn("month_start", trunc("event_date", "month"))
        .groupBy("customer_id", *grouping_bits)
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount_usd").alias("usd_sum"),
            F.max("amount_usd").alias("usd_max"),
        )
        .repartition("customer_id")
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(grouping_bits.values()))))
        )
        .withColumns(masked_keys)
        .groupBy("customer_id", rolled_up, *grouping_bits)
        .agg(txn_count, *usd_aggs)
        .groupBy(rolled_up, *grouping_bits)
        .agg(txn_count, F.count("*").alias("customers"), *usd_aggs)
    )


def compute_channel_mix(facts: DataFrame) -> DataFrame:
    """Pivot transaction counts per day and type by channel, with the digital (mobile and web) share."""
    channel = col("channel")
    digital_count = count_if(channel.isin("mobile", "web"))
    return facts.groupBy("event_date", "transaction_type").agg(
        F.count("*").alias("txn_count"),
        *[count_if(channel == name).alias(f"{name}_count") for name in CHANNELS],
        count_if(~channel.isin(*CHANNELS)).alias("other_count"),
        count_if(channel.isNull()).alias("missing_count"),
        try_divide(digital_count, F.count(channel)).alias("digital_share"),
    )


def hourly_totals(
    records: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Compute count, sum and max amount per UTC hour and currency, merging in ``previous_totals``."""
    hour = timedelta(hours=1)
    start_micros = time_slot("event_timestamp", hour) * to_micros(hour)
    partial_totals = records.select(
        timestamp_micros(start_micros).alias("window_start"),
        timestamp_micros(start_micros + to_micros(hour)).alias("window_end"),
        "currency",
        lit(1).alias("record_count"),
        col("amount").alias("amount_sum"),
        col("amount").alias("amount_max"),
    )
    if previous_totals is not None:
        partial_totals = partial_totals.unionByName(previous_totals)
    return partial_totals.groupBy("window_start", "window_end", "currency").agg(
        F.sum("record_count").alias("record_count"),
        total("amount_sum").alias("amount_sum"),
        F.max("amount_max").alias("amount_max"),
    )


def get_top_customers(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by USD volume per month and country, with the country total."""
    group_keys = ["month_start", "customer_country"]
    facts_with_month = facts.withColumn("month_start", trunc("event_date", "month"))
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("usd_sum"), "customer_id"
    )
    top_customers = (
        facts_with_month.groupBy(*group_keys, "customer_id")
        .agg(F.count("*").alias("txn_count"), total("amount_usd").alias("usd_sum"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*group_keys, "place", "customer_id", "txn_count", "usd_sum")
    )
    country_totals = facts_with_month.groupBy(*group_keys).agg(
        total("amount_usd").alias("country_usd")
    )
    return lookup_join(top_customers, country_totals, group_keys)


def daily_counts(facts: DataFrame, keys: Sequence[str], dates: Column) -> DataFrame:
    """Return zero-filled ``txn_count`` for each group in ``facts`` and each day in the ``dates`` array."""
    series = (
        facts.groupBy(*keys, "event_date")
        .count()
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("event_date", "count"))).alias(
                "by_day"
            )
        )
    )
    return series.select(*keys, "by_day", explode(dates).alias("event_date")).select(
        *keys,
        "event_date",
        count_or_zero(col("by_day")[col("event_date")]).alias("txn_count"),
    )


def detect_weekday_anomalies(
    facts: DataFrame, lookback_weeks: int = 4, tolerance: float = 0.5
) -> DataFrame:
    """Compare daily counts per currency and type with the same-weekday average of previous weeks.

    ``alert`` is ``low`` or ``high`` if the count deviates from ``baseline`` by more than
    ``tolerance * baseline``, otherwise ``none``. Days without transactions are included so that
    outages are detected.
    """
    window = Window.partitionBy(*PRODUCT_KEYS).orderBy("event_date")
    lagged_counts = [
        lag("txn_count", 7 * week).over(window) for week in range(1, lookback_weeks + 1)
    ]
    count = col("txn_count")
    baseline = col("baseline")
    alert = (
        when(count < (1 - tolerance) * baseline, "low")
        .when(count > (1 + tolerance) * baseline, "high")
        .otherwise("none")
    )
    return (
        daily_counts(facts, PRODUCT_KEYS, calendar_periods(facts, "event_date"))
        .withColumn("baseline", sum(lagged_counts) / lookback_weeks)
        .withColumn("alert", alert)
    )
