"""Fact table load jobs: full refresh, upsert, batch retraction and write-audit-publish."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    when,
    zeroifnull,
)

from tallyhouse.operators.dedup import get_latest_with_copy_count
from tallyhouse.operators.enrich import enrich, to_facts
from tallyhouse.operators.merge import (
    BY_EVENT_TIME,
    get_latest_excluding_batches,
    get_ids_in_batches,
    merge_actions,
    with_ids,
    without_ids,
)
from tallyhouse.operators.reconcile import reconcile_days_strictly
from tallyhouse.operators.sieve import overlap, prefilter_by_keys
from tallyhouse.operators.validation import (
    get_valid_records,
    get_rejected_records,
    clear_valid_raw_text,
)
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sources.scratch import materialize, materialized
from tallyhouse.sources.tables import Table, Write
from tallyhouse.sources.warehouse import Warehouse


class RowCountError(RuntimeError):
    """The row count of the written files differs from the count reported by the write tasks."""


@dataclass(frozen=True)
class LoadCounts:
    """Row counts at each stage of a load."""

    raw_rows: int
    clean_rows: int
    fact_rows: int

    @property
    def quarantined_rows(self) -> int:
        return self.raw_rows - self.clean_rows

    @property
    def duplicates_removed(self) -> int:
        return self.clean_rows - self.fact_rows


def count_load(validated: DataFrame, facts: DataFrame) -> LoadCounts:
    """Count the raw, valid and fact rows of a load."""
    fact_rows = facts.agg(count("*")).scalar()
    counts = validated.agg(count("*"), count_if("is_valid")).select("*", fact_rows)
    return LoadCounts(*counts.first())


def collect_distinct_dates(df: DataFrame, column: str = "event_date") -> list[date]:
    """Return a column's distinct dates, sorted. The driver collects at most one value per day."""
    return sorted(df.agg(collect_set(column)).first()[0])


def load_facts(
    warehouse: Warehouse, validated: DataFrame, customers: DataFrame, **notes: Any
) -> LoadCounts:
    """Overwrite the quarantine and fact tables, parsing the input only once.

    The staged facts are read back and counted first. Nothing is committed if that count differs
    from the one the tasks reported, e.g. after a faulty output commit on an object store.
    """
    table = warehouse.facts
    observation = Observation()
    with materialized(clear_valid_raw_text(validated), "validated") as records:
        # Observe after the last shuffle so that retried tasks are not double-counted.
        facts = table.balanced(
            to_facts(get_valid_records(records), customers, ids_from=records)
        ).observe(observation, count("*").alias("rows"))
        staged_facts, staged_rejects = run_concurrently(
            warehouse.spark,
            lambda: table.stage(facts, arranged=True),
            lambda: warehouse.quarantine.stage(get_rejected_records(records)),
        )
        counts = count_load(records, table.read_staged(staged_facts))
    if counts.fact_rows != observation.get["rows"]:
        raise RowCountError(
            f"wrote {observation.get['rows']} facts but found {counts.fact_rows}"
        )
    warehouse.quarantine.replace(staged_rejects)
    table.replace(staged_facts, load_counts=asdict(counts), **notes)
    return counts


def load_latest(table: Table, raw: DataFrame, valid: DataFrame) -> LoadCounts:
    """Overwrite a table with the latest ``valid`` records from ``raw``, validating only once.

    Duplicates are counted in the write stage so that retried tasks are not double-counted.
    """
    observation = Observation()
    metrics = zeroifnull(F.sum("copies")).alias("clean_rows"), count("*").alias(
        "fact_rows"
    )
    latest = (
        table.balanced(get_latest_with_copy_count(valid))
        .observe(observation, *metrics)
        .drop("copies")
    )
    staged, raw_rows = run_concurrently(
        table.spark, lambda: table.stage(latest, arranged=True), raw.count
    )
    table.replace(staged)
    return LoadCounts(raw_rows, **observation.get)


def upsert(
    table: Table,
    incoming: DataFrame,
    order_by: Sequence[str] = BY_EVENT_TIME,
    known: DataFrame | None = None,
    **notes: Any,
) -> int:
    """Upsert rows with unique transaction ids into a table in a single commit.

    An incoming row replaces the existing one unless it ranks lower by ``order_by``. ``incoming``
    is evaluated several times, so materialize it first if it is expensive. Pass ``known`` to reuse
    a materialized :func:`classify_existing_ids` result for this merge.
    """
    return table.overwrite_days(
        *stage_merge(table, table.read(), incoming, order_by, known), **notes
    )


def classify_existing_ids(
    existing: DataFrame, incoming: DataFrame, order_by: Sequence[str] = BY_EVENT_TIME
) -> DataFrame:
    """Return the :func:`merge_actions` for incoming ids that are already in the table."""
    return merge_actions(*overlap(existing, incoming), order_by).filter(
        "merge_action <> 'inserted'"
    )


def stage_merge(
    table: Table,
    existing: DataFrame,
    incoming: DataFrame,
    order_by: Sequence[str],
    known: DataFrame | None = None,
) -> tuple[Write, list[date]]:
    """Stage an :func:`upsert`. ``existing`` must include every stored row with an incoming id."""
    with ExitStack() as stack:
        if known is None:
            known = stack.enter_context(
                materialized(
                    classify_existing_ids(existing, incoming, order_by), "known"
                )
            )
        actions = known.filter("stored_date IS NOT NULL")
        is_stale = col("merge_action") == "stale"
        outdated = actions.filter(~is_stale).withColumnRenamed(
            "stored_date", "event_date"
        )
        return stage_replacement(
            table, outdated, without_ids(incoming, actions.filter(is_stale))
        )


def read_with_merge_actions(
    table: Table, from_version: int, to_version: int, known: DataFrame
) -> DataFrame:
    """Read the table after a merge and label each row with its ``merge_action``.

    ``known`` is the merge's :func:`classify_existing_ids` result. Inserts can only be in changed
    partitions, so the lookup needs just their ids at ``from_version`` and the ids in ``known``.
    """
    days = table.changed_days(from_version, to_version)
    previous_ids = table.read(from_version, days).select("transaction_id").distinct()
    actions = previous_ids.join(
        known.select("transaction_id", "merge_action"), "transaction_id", "full"
    )
    candidates, unmatched = prefilter_by_keys(table.read(to_version), actions)
    labelled = candidates.join(
        actions.fillna("untouched", "merge_action"), "transaction_id", "left"
    )
    may_be_new = col("event_date").cast("string").isin(days) & isnotnull(
        "transaction_id"
    )
    action = coalesce(
        "merge_action", when(may_be_new, "inserted").otherwise("untouched")
    )
    return labelled.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "merge_action", action
    )


def retract_batches(
    table: Table, valid: DataFrame, customers: DataFrame, retracted_batches: DataFrame
) -> int:
    """Roll back loaded batches in a single commit, as if they had never been delivered.

    ``valid`` contains the valid records of all deliveries, and ``retracted_batches`` the
    ``batch_id`` of every batch to exclude. A transaction that also appears in other batches falls
    back to its latest remaining record.
    """
    existing = table.read()
    with (
        materialized(
            retracted_batches.select("batch_id").distinct(), "withdrawn"
        ) as batch_ids,
        materialized(get_ids_in_batches(valid, batch_ids), "tainted") as affected_ids,
    ):
        matched = with_ids(
            existing.select("transaction_id", "event_date"), affected_ids
        )
        with materialized(matched, "retracted") as outdated:
            latest = get_latest_excluding_batches(
                valid, outdated.select("transaction_id"), batch_ids
            )
            restored = enrich(latest, customers, sample_from=existing)
            return replace_rows(table, outdated, restored.select(*existing.columns))


def replace_rows(
    table: Table, outdated: DataFrame, new_rows: DataFrame, **notes: Any
) -> int:
    """Delete the ``outdated`` ids, given with their stored ``event_date``, and add ``new_rows``."""
    return table.overwrite_days(*stage_replacement(table, outdated, new_rows), **notes)


def stage_replacement(
    table: Table, outdated: DataFrame, new_rows: DataFrame
) -> tuple[Write, list[date]]:
    """Stage the write for :func:`replace_rows` and return it with the partitions to overwrite.

    Only partitions with deleted rows are rewritten. The rest are only appended to, so the cost
    scales with the changes rather than the table size. Rows that the prefilter rules out are
    already partitioned by day and are copied without a shuffle.
    """
    days = collect_distinct_dates(outdated)
    candidates, unaffected = prefilter_by_keys(table.read(days=days), outdated)
    retained = candidates.join(
        outdated.select("transaction_id"), "transaction_id", "left_anti"
    )
    rebalanced = table.balanced(
        retained.unionByName(new_rows, allowMissingColumns=True)
    )
    return (
        table.stage(
            rebalanced.unionByName(unaffected, allowMissingColumns=True), arranged=True
        ),
        days,
    )


def publish_reconciled_days(
    warehouse: Warehouse, facts: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Stage complete daily partitions, publish those that reconcile exactly and hold the rest.

    Returns the ``status`` of each staged day. Passing partitions are committed in place, without a
    second write. For failing partitions, any previously published data is left unchanged.
    """
    staged = warehouse.facts.stage(facts)
    audit = reconcile_days_strictly(warehouse.facts.read_staged(staged), manifest)
    statuses = materialize(
        audit.filter("sink_rows > 0").select("event_date", "status"), "verdicts"
    )
    passing_days = collect_distinct_dates(statuses.filter("status = 'OK'"))

    failing_rows = warehouse.facts.read_staged(staged.without(passing_days))
    warehouse.facts.overwrite_days(staged.only(passing_days), passing_days)
    warehouse.held_facts.overwrite_days(
        failing_rows.join(statuses, "event_date"), staged.days
    )
    return statuses
