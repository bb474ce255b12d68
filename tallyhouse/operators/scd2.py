"""SCD Type 2 customer dimension, with one row per version of a customer.

Each operation builds the entire new dimension in a single expression, so a failure cannot leave
old versions closed without their replacements being opened.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from tallyhouse.domain import OPEN_END, TRACKED_ATTRIBUTES
from tallyhouse.functions.columns import concat_matching_names
from tallyhouse.operators.dedup import (
    deduplicate_by_key,
    get_latest_changes,
    deduplicate_customers,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import CUSTOMER, CUSTOMER_VERSION

# When stored versions overlap, the latest start date wins; the surrogate key is the tiebreaker.
VERSION_PRECEDENCE = ("effective_from", "customer_sk")


def open_versions(
    customers: DataFrame, start_date: Column, revision: Column | None = None
) -> DataFrame:
    """Convert customer records to current versions effective from ``start_date``.

    The surrogate key hashes the start date and customer ID, so it is stable across retries and
    rebuilds. Pass ``revision`` to distinguish a version that may replace one with the same start.
    """
    key_parts = start_date.cast("string"), col("customer_id")
    if revision is not None:
        key_parts = concat(lit("#"), revision), *key_parts
    surrogate_key = sha2(concat_ws("|", *key_parts), 256)
    return customers.select(
        surrogate_key.alias("customer_sk"),
        *CUSTOMER.names,
        start_date.alias("effective_from"),
        lit(OPEN_END).alias("effective_to"),
        lit(True).alias("is_current"),
    )


def build_initial_dimension(extract: DataFrame, load_date: date) -> DataFrame:
    """Build a dimension with one open version per customer in the extract."""
    return open_versions(deduplicate_customers(extract), lit(load_date))


def detect_changes(
    dimension: DataFrame,
    incoming: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Compare ``incoming`` records (one per customer) with the current versions.

    Returns a row for each customer on either side, with the incoming fields, ``change_type``
    (``new``, ``changed``, ``unchanged`` or ``absent``), ``changed_columns``, the tracked
    attributes of the ``current`` version and ``latest_start``, the latest stored start date.
    """
    current_version = when(
        col("is_current"), struct(*VERSION_PRECEDENCE, *tracked_cols)
    )
    stored = dimension.groupBy("customer_id").agg(
        F.max(current_version).alias("current"),
        F.max("effective_from").alias("latest_start"),
    )
    joined = incoming.withColumn("_listed", lit(True)).join(
        stored, "customer_id", "full"
    )
    differences = concat_matching_names(
        {name: ~col(name).eqNullSafe(col(f"current.{name}")) for name in tracked_cols}
    )
    change_type = (
        when(isnull("current"), "new")
        .when(isnull("_listed"), "absent")
        .when(differences != "", "changed")
        .otherwise("unchanged")
    )
    changed_columns = when(col("change_type") == "changed", differences).otherwise("")
    return (
        joined.filter(isnotnull("_listed") | isnotnull("current"))
        .withColumn("change_type", change_type)
        .withColumn("changed_columns", changed_columns)
        .drop("_listed")
    )


def is_late_change(change_date: date) -> Column:
    """Flag a change as late-arriving if a stored version starts on or after ``change_date``."""
    return (col("latest_start") >= lit(change_date)).eqNullSafe(True)


def apply_changes(
    dimension: DataFrame, changes: DataFrame, change_date: date
) -> DataFrame:
    """Close the current versions of the customers in ``changes`` and open their new ones."""
    changed_keys = changes.select("customer_id", lit(True).alias("_superseded"))
    should_close = col("is_current") & isnotnull("_superseded")
    end_date = lit(change_date - timedelta(days=1))
    existing = lookup_join(
        dimension, changed_keys, ["customer_id"], spread_by="customer_sk"
    ).withColumns(
        {
            "effective_to": when(should_close, end_date).otherwise(col("effective_to")),
            "is_current": col("is_current") & ~should_close,
        }
    )
    return existing.drop("_superseded").unionByName(
        open_versions(changes, lit(change_date))
    )


def deduplicate_versions(dimension: DataFrame) -> DataFrame:
    """Drop versions that end before they start, then deduplicate by customer and start date.

    This leaves at most one row per customer per day, so windowing by customer is safe from skew.
    """
    valid_versions = dimension.filter("effective_to >= effective_from")
    return deduplicate_by_key(
        valid_versions, ["customer_id", "effective_from"], ["customer_sk"]
    )


def build_version_history(
    entries: DataFrame, tracked_cols: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build a contiguous history from at most one entry per customer and ``effective_from``.

    Entries that change no tracked attribute are dropped; the rest are effective until the next one.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("effective_from")
    tracked_values = struct(*tracked_cols)
    next_start = lead("effective_from").over(customer_window)
    return (
        entries.withColumn(
            "_repeats",
            tracked_values.eqNullSafe(lag(tracked_values).over(customer_window)),
        )
        .filter("NOT _repeats")
        .drop("_repeats")
        .withColumns(
            {
                "effective_to": coalesce(date_sub(next_start, 1), lit(OPEN_END)),
                "is_current": next_start.isNull(),
            }
        )
    )


def merge_changes(
    dimension: DataFrame,
    changes: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Merge change records with arbitrary dates into the history, processing all feeds in one pass.

    Each change gets its own surrogate key and splits the version covering its date, or replaces a
    version starting on that date. Only the latest change per customer and date is applied.
    """
    return merge_changes_with_origin(dimension, changes, tracked_cols).drop("origin")


def merge_changes_with_origin(
    dimension: DataFrame,
    changes: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Merge as in :func:`merge_changes`, adding an ``origin`` column (``stored`` or ``feed``)."""
    entries = _deduplicate_by_source_priority(
        dimension.filter("effective_to >= effective_from"),
        _changes_to_versions(changes),
    )
    origin = when(col("_source") == 0, "stored").otherwise("feed").alias("origin")
    return build_version_history(entries, tracked_cols).select(
        *CUSTOMER_VERSION.names, origin
    )


def merge_changes_with_deletions(
    dimension: DataFrame,
    changes: DataFrame,
    deletions: DataFrame,
    tracked_cols: Sequence[str] = TRACKED_ATTRIBUTES,
) -> DataFrame:
    """Merge as in :func:`merge_changes`, but apply deletions and preserve gaps in the history.

    A deletion (``customer_id``, ``change_date``) closes the effective version on the previous day
    and overrides a same-day change. The next change opens a version even if no values differ.
    """

    def build_tombstones(df: DataFrame, start_date: Column) -> DataFrame:
        return df.select(
            "customer_id", start_date.alias("effective_from"), lit(True).alias("_gone")
        )

    stored = dimension.filter("effective_to >= effective_from")
    closed = stored.filter(col("effective_to") < lit(OPEN_END))
    entries = _deduplicate_by_source_priority(
        build_tombstones(closed, date_add("effective_to", 1)),
        stored,
        _changes_to_versions(changes),
        build_tombstones(deletions, col("change_date")),
    )
    history = build_version_history(entries, [*tracked_cols, "_gone"])
    return history.filter("_gone IS NULL").select(*CUSTOMER_VERSION.names)


def with_change_reasons(dimension: DataFrame, load_date: date) -> DataFrame:
    """Add the reasons each version was opened and closed. Versions must not overlap.

    ``opened_by`` is ``initial``, ``new``, ``return`` (after a gap) or ``change``. ``closed_by`` is
    ``change``, ``deletion``, or null for an open version.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("effective_from")
    gap_before = (
        datediff("effective_from", lag("effective_to").over(customer_window)) - 1
    )
    gap_after = (
        datediff(lead("effective_from").over(customer_window), "effective_to") - 1
    )
    opened_by = (
        when(gap_before > 0, "return")
        .when(gap_before == 0, "change")
        .when(col("effective_from") <= lit(load_date), "initial")
        .otherwise("new")
    )
    closed_by = when(gap_after == 0, "change").when(~col("is_current"), "deletion")
    return dimension.withColumns({"opened_by": opened_by, "closed_by": closed_by})


def _changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert the latest change per customer and date to an open version."""
    daily_changes = get_latest_changes(changes, per=["customer_id", "change_date"])
    revision = coalesce(
        col("change_id").cast("string"), to_json(struct(*CUSTOMER.names))
    )
    return open_versions(daily_changes, col("change_date"), revision)


def _deduplicate_by_source_priority(*sources: DataFrame) -> DataFrame:
    """Union the sources and deduplicate by customer and start date, preferring later sources."""
    tagged_sources = [
        df.withColumn("_source", lit(priority)) for priority, df in enumerate(sources)
    ]
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sources
    )
    return deduplicate_by_key(
        entries, ["customer_id", "effective_from"], ["_source", "customer_sk"]
    )


def split_by_customers(
    df: DataFrame, customers: DataFrame, row_id: str = "customer_sk"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a matching ``customer_id`` in ``customers``."""
    customer_ids = customers.select("customer_id").distinct()
    return (
        lookup_join(df, customer_ids, ["customer_id"], "left_semi", spread_by=row_id),
        lookup_join(df, customer_ids, ["customer_id"], "left_anti", spread_by=row_id),
    )


def find_unknown_customers(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the transaction count and event date range of customers missing from the dimension."""
    activity = facts.groupBy("customer_id").agg(
        count("*").alias("txn_count"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )
    return activity.join(
        dimension.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def build_placeholder_versions(unknown_customers: DataFrame) -> DataFrame:
    """Build inferred members from the output of :func:`find_unknown_customers`.

    Each version has null attributes and covers all of the customer's facts.
    """
    placeholders = unknown_customers.withColumns(
        dict.fromkeys(CUSTOMER.names[1:], lit(None).cast("string"))
    )
    return open_versions(placeholders, col("first_event_date"))
