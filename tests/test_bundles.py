"""Tests for rebalancing large writes by date using bundled rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from tallyhouse.domain import CURRENCIES, TRANSACTION_TYPES
from tallyhouse.sources.bundles import rebalance_in_bundles
from tests.plans import count_shuffled_bytes, count_shuffled_rows


@pytest.fixture
def facts(spark) -> DataFrame:
    """Build facts for five dates, heavily skewed to one, with each date in all input partitions."""

    def build_choice_expr(name: str, *choices: str) -> str:
        return f"array{choices}[pmod(hash(id, '{name}'), {len(choices)})] AS {name}"

    return spark.range(40_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS transaction_id",
        "concat('c', id % 977) AS customer_id",
        "cast(id % 5003 AS decimal(18, 2)) AS amount",
        build_choice_expr("currency", *CURRENCIES),
        build_choice_expr("transaction_type", *TRANSACTION_TYPES),
        build_choice_expr("merchant_category", "grocery", "travel", "healthcare"),
        "date_add(DATE '2026-04-01', int(IF(id % 50 < 5, id % 50, 0))) AS event_date",
        "timestamp_seconds(unix_date(event_date) * 86400L + id) AS event_timestamp",
        build_choice_expr("channel", "web", "branch"),
        "concat('Name ', id % 977) AS customer_name",
        build_choice_expr("customer_country", "US", "GB", "DE"),
        build_choice_expr("customer_tier", "bronze", "silver", "gold"),
        "amount AS amount_usd",
    )


def test_bundled_write_shuffles_less_than_half_the_bytes(
    warehouse, facts, large_sources
):
    baseline_df = facts.hint("rebalance", "event_date")
    assert (
        count_shuffled_bytes(warehouse.facts.balanced(facts))
        < count_shuffled_bytes(baseline_df) / 2
    )


def test_small_write_is_not_bundled(warehouse, facts):
    assert count_shuffled_rows(warehouse.facts.balanced(facts)) == facts.count()


def test_writes_one_file_per_small_partition_and_splits_skewed_partition(
    warehouse, facts, configure, large_sources
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"})
    warehouse.facts.replace(facts)
    file_counts_df = (
        warehouse.facts.data_files().groupBy("event_date").count().orderBy("event_date")
    )
    skewed_file_count, *other_file_counts = [
        row["count"] for row in file_counts_df.collect()
    ]
    assert skewed_file_count > 1
    assert other_file_counts == [1, 1, 1, 1]
    assert sorted(warehouse.facts.read().collect()) == sorted(facts.collect())


@pytest.mark.parametrize(
    "count, buffer_bytes", [(0, 1), (300, 1), (300, 5000), (300, 10**6)]
)
def test_bundles_preserve_nulls_duplicates_and_extreme_values(
    spark, configure, count, buffer_bytes
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 16})
    input_df = spark.range(count, numPartitions=3).selectExpr(
        "array(DATE '0001-01-01', DATE '9999-12-31', NULL)[id % 3] AS day",
        # The invalid UTF-8 is synthetic test data.
        "array('', 'Zálá ', string(X'FF00C3'), NULL)[id % 4] AS `odd.name`",
        "array(TIMESTAMP '1500-03-01', TIMESTAMP '2026-11-01 01:30:00.000001')[id % 2] AS time",
        "IF(id % 5 = 0, NULL, -9999999999999999.99) AS amount",
        "IF(id % 2 = 0, NULL, named_struct('parts', array(id % 5, NULL))) AS bundle",
    )

    def collect_sorted_json(df: DataFrame) -> list:
        return sorted(df.select(to_json(struct("*", F.hex("`odd.name`")))).collect())

    rebalanced_df = rebalance_in_bundles(input_df, "day", buffer_bytes)
    assert rebalanced_df.dtypes == input_df.dtypes
    assert collect_sorted_json(rebalanced_df) == collect_sorted_json(input_df)
