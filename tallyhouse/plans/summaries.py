"""Precomputed aggregates and sketches that answer queries without scanning the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.analytics.volume import aggregate_totals
from tallyhouse.operators import sketches
from tallyhouse.sources.warehouse import Warehouse

_ACTIVITY_WINDOW_DAYS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}


def refresh_daily_totals(warehouse: Warehouse) -> list[str]:
    """Incrementally refresh the daily totals and return the recomputed days.

    Reads only the fact partitions whose files any job has changed since the last refresh.
    """
    facts = warehouse.facts
    totals = warehouse.daily_totals
    fact_version = facts.version().number
    days = facts.changed_days(
        totals.version().notes.get("fact_version", 0), fact_version
    )
    recomputed = aggregate_totals(facts.read(fact_version, days), ["event_date"])
    totals.ensure(dict(recomputed.dtypes))
    if days:
        unchanged = totals.read().filter(~col("event_date").isin(days))
        totals.replace(unchanged.unionByName(recomputed), fact_version=fact_version)
    return days


def write_activity_sketches(warehouse: Warehouse, facts: DataFrame) -> int:
    """Write a HyperLogLog sketch of customer ids per country and day.

    ``facts`` must contain complete days. Sketches for other days are preserved.
    """
    table = warehouse.activity_sketches
    new_sketches = sketches.build_daily_hll_sketches(
        facts, "customer_country", "event_date", "customer_id"
    )
    table.ensure(dict(new_sketches.dtypes))
    unchanged = table.read().join(
        facts.select("event_date").distinct(), "event_date", "left_anti"
    )
    return table.rewrite(new_sketches.unionByName(unchanged))


def active_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct customers per country and day over trailing 1-, 7- and 30-day windows."""
    daily_sketches = warehouse.activity_sketches.read()
    return sketches.estimate_rolling_distinct(
        daily_sketches, "customer_country", "event_date", _ACTIVITY_WINDOW_DAYS
    )


def write_id_bloom_filter(warehouse: Warehouse, facts: DataFrame) -> int:
    """Write a Bloom filter of all transaction ids, sized by the row count."""
    word_count = sketches.get_bloom_word_count(facts.count())
    bloom = sketches.build_bloom(facts, "transaction_id", word_count)
    return warehouse.id_filter.replace(
        bloom.sortWithinPartitions("word_no"), words=word_count
    )


def probe_id_bloom_filter(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` column. False means that the transaction is definitely new."""
    current = warehouse.id_filter.version()
    bloom = warehouse.id_filter.read(current.number)
    return sketches.probe_bloom(
        df, "transaction_id", bloom, current.notes["words"], "maybe_stored"
    )
