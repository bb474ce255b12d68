"""Set-based logic for upserting transactions into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import amount_or_zero, total
from tallyhouse.operators.dedup import (
    deduplicate_by_key,
    get_latest_transactions,
    get_recency_columns,
)
from tallyhouse.operators.fx import convert_at_booking_rates
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sieve import prefilter_by_keys, prefilter_duplicates
from tallyhouse.operators.sizing import is_broadcastable

BY_EVENT_TIME = ("event_timestamp",)


def merge_actions(
    target_df: DataFrame, source_df: DataFrame, order_by: Sequence[str] = BY_EVENT_TIME
) -> DataFrame:
    """Return the merge action for each source id and the ``stored_date`` of its target row.

    ``merge_action`` is ``inserted`` for a new id, ``stale`` if the source row sorts lower by
    ``order_by`` (nulls first), and ``updated`` otherwise. Reads only ids, dates and sort columns.
    """
    sort_key = struct(*order_by)
    source_keys = source_df.select("transaction_id", sort_key.alias("incoming"))
    target_keys = target_df.select(
        "transaction_id",
        col("event_date").alias("stored_date"),
        sort_key.alias("stored"),
    )
    action = (
        when(isnull("stored"), "inserted")
        .when(col("incoming") < col("stored"), "stale")
        .otherwise("updated")
    )
    return source_keys.join(target_keys, "transaction_id", "left").select(
        "transaction_id", "stored_date", action.alias("merge_action")
    )


def without_ids(rows: DataFrame, named: DataFrame) -> DataFrame:
    """Return the rows whose transaction id is not in ``named``, which must have unique ids."""
    candidates, non_candidates = prefilter_by_keys(rows, named)
    unmatched_df = candidates.join(
        named.select("transaction_id"), "transaction_id", "left_anti"
    )
    return unmatched_df.unionByName(non_candidates)


def with_ids(rows: DataFrame, named: DataFrame) -> DataFrame:
    """Return the rows whose transaction id is in ``named``."""
    ids = named.select("transaction_id")
    return prefilter_by_keys(rows, ids).candidates.join(
        ids, "transaction_id", "left_semi"
    )


def get_ids_in_batches(valid_df: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the distinct transaction ids delivered in ``batches``, which must be unique."""
    candidates = prefilter_by_keys(valid_df, batches, "batch_id").candidates
    deliveries = candidates.select("transaction_id", "batch_id").distinct()
    # Spark would push a semi-join below the distinct and shuffle every duplicate.
    matched_df = lookup_join(
        deliveries, batches, ["batch_id"], "inner", spread_by="transaction_id"
    )
    return matched_df.select("transaction_id").distinct()


def get_latest_excluding_batches(
    valid_df: DataFrame, ids: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return the latest record for each of the unique ``ids``, ignoring records in ``batches``."""

    def filter_by_ids(rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows, ids, ["transaction_id"], "left_semi", spread_by="batch_id"
        )

    def deduplicate(rows: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            rows, ["transaction_id", "batch_id"], get_recency_columns(rows)
        )

    # If the join needs a shuffle, deduplicate first to avoid shuffling a hot key's duplicates.
    first_step, second_step = (
        (filter_by_ids, deduplicate)
        if is_broadcastable(ids)
        else (deduplicate, filter_by_ids)
    )
    versions = second_step(first_step(prefilter_by_keys(valid_df, ids).candidates))
    return get_latest_transactions(
        lookup_join(versions, batches, ["batch_id"], "left_anti")
    )


def simulate_daily_loads(target_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Simulate loading each delivery day of ``valid_df`` in order, in a single pass.

    Returns each day's latest record per transaction (``is_new``) and the target rows with the same
    ids. ``inserts`` and ``updates`` flag a record's action on its day, ``usd_added`` is its change
    to the table's USD total, and ``is_final`` marks the surviving version. A record whose id occurs
    only once is a plain insert and needs no shuffle.
    """
    recency_cols = get_recency_columns(valid_df)
    ids = target_df.select("transaction_id").union(valid_df.select("transaction_id"))
    duplicate_candidates, unique_df = prefilter_duplicates(valid_df, ids)
    daily_latest_df = deduplicate_by_key(
        duplicate_candidates, ["transaction_id", "source_day"], recency_cols
    )
    matched_target_df = prefilter_duplicates(target_df, ids).candidates.join(
        duplicate_candidates.select("transaction_id").distinct(),
        "transaction_id",
        "left_semi",
    )
    versions = convert_at_booking_rates(
        daily_latest_df.withColumn("is_new", lit(True)).unionByName(
            matched_target_df.select(*valid_df.columns).withColumn("is_new", lit(False))
        )
    )
    # A transaction now has at most one row per delivery day, so the window is small.
    load_window = Window.partitionBy("transaction_id").orderBy("is_new", "source_day")
    version = struct(*recency_cols, "amount_usd")
    previous_version = col("_held")
    usd_delta = amount_or_zero("amount_usd") - amount_or_zero(
        previous_version["amount_usd"]
    )
    windowed_df = versions.withColumns(
        {
            "_held": F.max(version).over(
                load_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_best": F.max(version).over(
                load_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    direct_inserts = convert_at_booking_rates(unique_df).withColumns(
        {"is_new": lit(True), "_best": version}
    )
    return (
        windowed_df.unionByName(direct_inserts, allowMissingColumns=True)
        .withColumns(
            {
                "inserts": previous_version.isNull(),
                "updates": (version > previous_version).eqNullSafe(True),
                "usd_added": when(
                    previous_version.isNull() | (version > previous_version), usd_delta
                ),
                "is_final": version == col("_best"),
            }
        )
        .drop("_held", "_best", "amount_usd")
    )


def count_changes_by_day(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count rows added, removed and changed per ``event_date`` between two fact table snapshots.

    A transaction whose date changed counts as removed from one day and added to another.
    """
    old, new = col("old"), col("new")
    usd_delta = zeroifnull("new.amount_usd") - zeroifnull("old.amount_usd")
    return (
        _join_snapshots(before_df, after_df, ["event_date", "transaction_id"])
        .groupBy("event_date")
        .agg(
            count(old).alias("rows_before"),
            count(new).alias("rows_after"),
            count_if(old.isNull()).alias("rows_added"),
            count_if(new.isNull()).alias("rows_removed"),
            count_if(old != new).alias("rows_changed"),
            total(usd_delta).alias("usd_delta"),
        )
    )


def get_changed_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the row-level changes between two fact table snapshots, with their ``change_type``.

    The types are ``insert`` and ``delete``; an updated row is emitted as both ``update_before``
    and ``update_after``.
    """
    changed_df = _join_snapshots(before_df, after_df, ["transaction_id"]).filter(
        "NOT old <=> new"
    )
    row_images = changed_df.selectExpr(
        "transaction_id",
        """stack(2,
            old, IF(new IS NULL, 'delete', 'update_before'),
            new, IF(old IS NULL, 'insert', 'update_after')
        ) AS (image, change_type)""",
    )
    return row_images.filter("image IS NOT NULL").select(
        "transaction_id", "image.*", "change_type"
    )


def _join_snapshots(
    before_df: DataFrame, after_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Full-join snapshots with non-key columns in ``old`` and ``new`` structs (null if missing)."""
    before_df = before_df.unionByName(after_df.limit(0), allowMissingColumns=True)
    after_df = after_df.unionByName(before_df.limit(0), allowMissingColumns=True)
    payload = struct(*[name for name in after_df.columns if name not in keys])
    candidates, added_df = prefilter_by_keys(
        after_df.select(*keys, payload.alias("new")), before_df
    )
    joined_df = before_df.select(*keys, payload.alias("old")).join(
        candidates, keys, "full"
    )
    return joined_df.unionByName(added_df, allowMissingColumns=True)
