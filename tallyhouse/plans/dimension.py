"""Jobs that maintain the customer tables. Each job commits its changes atomically.

Invalid records are first written to reject tables, which hold the rejects of the latest run.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5, struct, to_json

from tallyhouse.operators import scd1, scd2
from tallyhouse.operators.dedup import get_latest_changes, deduplicate_customers
from tallyhouse.operators.feeds import rejects, validate_changes
from tallyhouse.operators.integrity import repair_histories, build_repair_log
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.facts import collect_distinct_dates
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.schemas import CUSTOMER_CHANGE, CUSTOMER_VERSION, get_column_types
from tallyhouse.sources.scratch import materialize, materialized
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


def load_dimension(warehouse: Warehouse, extract: DataFrame, load_date: date) -> int:
    """Create or replace the dimension with one open version per customer in the extract."""
    versions = scd2.build_initial_dimension(extract, load_date)
    return _publish_with_rejects(
        warehouse.dimension,
        versions,
        warehouse.rejected_customers,
        rejects(extract),
        {"load_date": str(load_date)},
    )


def merge_feed(warehouse: Warehouse, changes: DataFrame, change_date: date) -> int:
    """Merge each customer's latest change record into the dimension, effective ``change_date``."""
    incoming = get_latest_changes(changes)
    return _merge_into_dimension(
        warehouse.dimension, changes, incoming, change_date, warehouse.rejected_changes
    )


def merge_extract(warehouse: Warehouse, extract: DataFrame, change_date: date) -> int:
    """Merge a full extract taken on ``change_date``. Customers missing from it stay current."""
    incoming = deduplicate_customers(extract)
    return _merge_into_dimension(
        warehouse.dimension,
        extract,
        incoming,
        change_date,
        warehouse.rejected_customers,
    )


def build_dimension(
    warehouse: Warehouse,
    extract: DataFrame,
    changes: DataFrame,
    load_date: date,
    change_date: date,
) -> int:
    """Run the pipeline's dimension stage: :func:`load_dimension`, then :func:`merge_feed`."""
    load_dimension(warehouse, extract, load_date)
    return merge_feed(warehouse, changes, change_date)


def apply_feeds(
    warehouse: Warehouse, changes: DataFrame, through: date = date.max
) -> int:
    """Apply pending feeds up to and including ``through``; each ``change_date`` is one feed.

    Feed dates are committed atomically with the data, so restarts are idempotent. An unapplied
    record dated on or before the high-water mark is rejected as ``back_dated``, including a late
    arrival for an applied feed. Use :func:`merge_backdated_changes` to rewrite history.
    """
    table_version = warehouse.dimension.version()
    applied_changes = warehouse.applied_changes
    applied_changes.ensure({"receipt": "string", "change_date": "date"})
    applied_dates = table_version.notes.get("feeds", [])
    high_water_mark = date.fromisoformat(
        max([table_version.notes["load_date"], *applied_dates])
    )
    record_hash = md5(to_json(struct(*CUSTOMER_CHANGE.names))).alias("receipt")
    eligible = changes.filter(~(col("change_date") > lit(through)).eqNullSafe(True))
    applied_hashes = applied_changes.read(days=applied_dates).select("receipt")
    pending = lookup_join(
        eligible.select("*", record_hash), applied_hashes, ["receipt"], "left_anti"
    ).drop("receipt")
    valid, rejected = validate_changes(pending, high_water_mark)

    feed_dates = collect_distinct_dates(valid, "change_date")
    if not feed_dates:
        warehouse.rejected_changes.replace(rejected)
        return table_version.number
    # These hashes count as applied only once their date is committed to the dimension's metadata.
    applied_changes.overwrite_days(valid.select(record_hash, "change_date"), feed_dates)
    affected, unaffected = scd2.split_by_customers(warehouse.dimension.read(), valid)
    return _publish_with_rejects(
        warehouse.dimension,
        unaffected.unionByName(scd2.merge_changes(affected, valid)),
        warehouse.rejected_changes,
        rejected,
        table_version.notes | {"feeds": [*applied_dates, *map(str, feed_dates)]},
    )


def apply_deletions(
    warehouse: Warehouse, changes: DataFrame, deletions: DataFrame
) -> int:
    """Apply the changes and deletions dated after the initial load in a single commit.

    The operation is idempotent. Rejected rows of both kinds go to ``rejected_changes``.
    """
    metadata = warehouse.dimension.version().notes
    load_date = date.fromisoformat(metadata["load_date"])
    (changes, rejected_changes), (deletions, rejected_deletions) = (
        validate_changes(records, load_date) for records in (changes, deletions)
    )
    return _publish_with_rejects(
        warehouse.dimension,
        scd2.merge_changes_with_deletions(
            warehouse.dimension.read(), changes, deletions
        ),
        warehouse.rejected_changes,
        rejected_changes.unionByName(rejected_deletions, allowMissingColumns=True),
        metadata,
    )


def merge_backdated_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge change records with arbitrary dates into the history, leaving no gaps or overlaps.

    Returns the published versions with their ``origin``, which is not part of the table schema.
    """
    table, (valid, rejected) = warehouse.dimension, validate_changes(changes)
    staged, _ = run_concurrently(
        table.spark,
        lambda: table.stage(scd2.merge_changes_with_origin(table.read(), valid)),
        lambda: warehouse.rejected_changes.replace(rejected),
    )
    table.rewrite(replace(staged, columns=get_column_types(CUSTOMER_VERSION)))
    return table.read_staged(staged)


def repair_dimension(warehouse: Warehouse) -> DataFrame:
    """Repair invalid histories, archive the dropped rows and return a per-version repair log."""
    original = warehouse.dimension.read()
    staged = warehouse.dimension.stage(repair_histories(original))
    repaired = warehouse.dimension.read_staged(staged)

    audit_table = warehouse.dropped_versions
    audit_table.ensure(dict(original.dtypes))
    retained_keys = repaired.select("customer_sk").union(
        audit_table.read().select("customer_sk")
    )
    audit_table.append(original.join(retained_keys, "customer_sk", "left_anti"))
    warehouse.dimension.rewrite(staged)
    return build_repair_log(original, repaired)


def infer_customers(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Append a placeholder version for every customer that appears only in the facts.

    Returns the placeholders with each customer's ``txn_count`` and ``last_event_date``.
    """
    unknown_customers = materialize(
        scd2.find_unknown_customers(facts, warehouse.dimension.read()), "unknown"
    )
    staged = warehouse.dimension.stage(
        scd2.build_placeholder_versions(unknown_customers)
    )
    warehouse.dimension.append(staged)
    activity = unknown_customers.drop("first_event_date")
    return warehouse.dimension.read_staged(staged).join(activity, "customer_id")


def load_current_customers(
    warehouse: Warehouse, extract: DataFrame, load_date: date
) -> int:
    """Create or replace the SCD Type 1 table (one row per customer) from an extract."""
    customers = scd1.build_initial_customers(extract, load_date)
    return warehouse.current_customers.replace(customers, load_date=str(load_date))


def upsert_current_customers(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert the valid change records dated after the extract, and return those records."""
    table = warehouse.current_customers
    valid, _ = validate_changes(
        changes, date.fromisoformat(table.version().notes["load_date"])
    )
    table.rewrite(scd1.upsert_customers(table.read(), valid))
    return valid


def _merge_into_dimension(
    table: Table,
    raw_records: DataFrame,
    incoming: DataFrame,
    change_date: date,
    reject_table: Table,
) -> int:
    table_version = table.version()
    dimension = table.read()
    new_or_changed = scd2.detect_changes(dimension, incoming).filter(
        "change_type IN ('new', 'changed')"
    )
    with materialized(new_or_changed, "customer-changes") as detected_changes:
        is_late = scd2.is_late_change(change_date)
        late_changes = rejects(detected_changes, overtaken=is_late).select(
            *incoming.columns, "reject_reason"
        )
        rejected = rejects(raw_records).unionByName(
            late_changes, allowMissingColumns=True
        )

        changes = detected_changes.filter(~is_late)
        if changes.isEmpty():
            reject_table.replace(rejected)
            return table_version.number
        merged = scd2.apply_changes(dimension, changes, change_date)
        return _publish_with_rejects(
            table, merged, reject_table, rejected, table_version.notes
        )


def _publish_with_rejects(
    table: Table,
    df: DataFrame,
    reject_table: Table,
    rejected: DataFrame,
    metadata: dict,
) -> int:
    """Write both outputs concurrently, committing ``df`` only after the rejects are persisted."""
    staged, _ = run_concurrently(
        table.spark, lambda: table.stage(df), lambda: reject_table.replace(rejected)
    )
    return table.replace(staged, **metadata)
