"""Tests for query plan properties that let jobs scale to large inputs and skewed keys."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, spark_partition_id

from tallyhouse.analytics.ledger import running_balance
from tallyhouse.analytics.risk import velocity
from tallyhouse.operators.enrich import enrich
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lineage import with_record_lineage
from tallyhouse.operators.merge import get_latest_excluding_batches, get_ids_in_batches
from tallyhouse.operators.temporal import join_as_of
from tallyhouse.operators.validation import validate
from tallyhouse.queries import customers, ingest, reconciliation, reporting, tiers
from tests.builders import AS_OF, customer, txn, values, version
from tests.plans import count_shuffled_rows

NUM_ROWS = 24_000


@pytest.fixture(scope="module")
def skewed_facts(make) -> DataFrame:
    """Return facts with identical timestamps, half of which belong to one customer."""
    numbered_df = make.facts(txn("t")).withColumn(
        "n", explode(sequence(lit(1), lit(NUM_ROWS)))
    )
    customer_id = expr("IF(n % 2 = 0, 'hot', string(n % 1000))")
    facts = numbered_df.withColumns(
        {"transaction_id": expr("md5(string(n))"), "customer_id": customer_id}
    )
    return facts.drop("n").repartition(8).checkpoint()


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcasts and AQE skew join handling."""
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.enabled": False,
        }
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert len(partition_ids) == NUM_ROWS
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("report", [running_balance, velocity])
def test_window_reports_spread_hot_key_across_partitions(
    skewed_facts, as_if_large, report
):
    assert get_max_partition_share(report(skewed_facts)) < 0.15


def test_enrichment_avoids_skew_without_broadcast(skewed_facts, as_if_large, make):
    assert (
        get_max_partition_share(enrich(skewed_facts, make.customers(customer("hot"))))
        < 0.15
    )


def test_as_of_join_avoids_skew_without_broadcast(skewed_facts, as_if_large, make):
    dimension = make.dimension(version("k", "hot", "gold", "2026-01-01"))
    assert get_max_partition_share(join_as_of(skewed_facts, dimension, ["tier"])) < 0.15


def test_lineage_spreads_duplicates_across_partitions(as_if_large, make):
    duplicates_df = make.raw(txn("t")).withColumn(
        "record_id", expr(f"explode(sequence(1, {NUM_ROWS}))")
    )
    assert (
        get_max_partition_share(with_record_lineage(validate(duplicates_df, AS_OF)))
        < 0.15
    )


def test_retraction_avoids_shuffling_duplicates_of_hot_id_in_hot_batch(
    as_if_large, make
):
    clean_df = make.clean(txn("t", batch_id=1), txn("t", batch_id=2, amount="20"))
    duplicates_df = (
        clean_df.withColumn("n", expr(f"explode(sequence(1, {NUM_ROWS}))"))
        .drop("n")
        .checkpoint()
    )
    retracted_batches = make.frame("batch_id bigint", [(2,)])
    ids = get_ids_in_batches(duplicates_df, retracted_batches)
    latest_df = get_latest_excluding_batches(
        duplicates_df, make.frame("transaction_id string", [("t",)]), retracted_batches
    )
    assert values(ids) == ["t"] and values(latest_df, "amount") == ["10.00"]
    assert count_shuffled_rows(ids) + count_shuffled_rows(latest_df) < 0.05 * NUM_ROWS


def test_tier_counts_scan_versions_and_their_dates_once_each(spark, data_root, plan_of):
    plan = plan_of(tiers.tier_counts_by_day(spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 2


def test_running_balance_scans_facts_twice_after_computing_split_points(
    spark, data_root, plan_of
):
    plan = plan_of(customers.customer_running_balance(spark, str(data_root / "sf0.01")))
    assert plan.count("FileScan") == 2


def test_batch_reconciliation_validates_rows_once(spark, data_root, plan_of):
    plan = plan_of(reconciliation.reconcile_by_batch(spark, str(data_root / "sf0.001")))
    assert plan.count("nonpositive_amount") == 1
    assert "ReadSchema: struct<batch_id:bigint>" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(make, as_if_large, how):
    keys = ["hot", "hot", None, "hot and missing", "twice"]
    df = make.frame(
        "id int, key string", [(n, (keys + [str(n)])[n % 6]) for n in range(3000)]
    )
    lookup_rows = [
        ("hot", 1),
        (None, 2),
        ("twice", 3),
        ("twice", 4),
        ("5", 5),
        ("unused", 6),
    ]
    lookup_df = make.frame("key string, entry int", lookup_rows)
    salted_df = lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    assert values(salted_df) == values(lookup_join(df, lookup_df, ["key"], how))


def test_large_date_partition_is_written_by_multiple_tasks(
    skewed_facts, as_if_large, warehouse
):
    warehouse.facts.replace(skewed_facts)
    assert warehouse.facts.data_files().count() > 4


def test_deduplication_drops_duplicates_before_its_only_shuffle(
    spark, data_root, plan_of
):
    plan = plan_of(ingest.dedup_latest(spark, str(data_root / "sf0.001")))
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_small_customer_extract_is_broadcast_without_salting(spark, data_root, plan_of):
    plan = plan_of(ingest.silver_transform(spark, str(data_root / "sf0.1")))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_root, plan_of):
    plan = plan_of(customers.dormant_customers(spark, str(data_root / "sf0.001")))
    assert (
        "ReadSchema: struct<customer_id:string,event_date:date,amount_usd:decimal(18,2)>"
        in plan
    )
    assert "LessThanOrEqual(event_date,2026-03-31)" in plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.silver_transform,
        ingest.fx_daily_rate_normalize,
        customers.cohort_retention,
        customers.customer_monthly_statement,
        customers.customer_near_duplicates,
        reporting.daily_volume_alerts,
        tiers.tier_at_transaction_time,
        tiers.tier_counts_by_day,
        tiers.tier_transition_matrix,
        tiers.volume_around_tier_change,
    ],
)
def test_range_and_calendar_queries_avoid_nested_loops_and_python_udfs(
    spark, data_root, plan_of, query
):
    plan = plan_of(query(spark, str(data_root / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
