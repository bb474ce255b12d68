"""Point-in-time queries on the customer dimension.

A version is effective from ``effective_from`` to ``effective_to``, inclusive. If stored versions
overlap, the latest start date takes precedence, so a customer has at most one version per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    date_sub,
    explode,
    expr,
    get,
    inline,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.domain import OPEN_END
from tallyhouse.operators.dedup import deduplicate_by_key
from tallyhouse.operators.joins import range_join_by_customer
from tallyhouse.operators.scd2 import VERSION_PRECEDENCE


def _is_effective_on(day: Column) -> Column:
    return day.between(col("effective_from"), col("effective_to"))


def get_snapshot_as_of(dimension: DataFrame, day: date) -> DataFrame:
    """Return the version of each customer that was effective on ``day``."""
    return deduplicate_by_key(
        dimension.filter(_is_effective_on(lit(day))),
        ["customer_id"],
        VERSION_PRECEDENCE,
    )


def get_snapshots_as_of(dimension: DataFrame, days: Column) -> DataFrame:
    """Compute :func:`get_snapshot_as_of` for an array of days in one pass, adding ``as_of_date``."""
    effective_versions = dimension.withColumn("_days", days).withColumn(
        "as_of_date", explode(F.filter("_days", _is_effective_on))
    )
    return deduplicate_by_key(
        effective_versions.drop("_days"),
        ["customer_id", "as_of_date"],
        VERSION_PRECEDENCE,
    )


def build_timelines(dimension: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Split the full date range into disjoint spans per customer, each with its effective version.

    Rows have ``customer_id``, ``span_from``, ``span_to``, ``effective_from``, ``customer_sk`` and
    the ``attributes``. The version columns are null where no version is effective.

    The effective version can change only on a start date or the day after an end date, so
    precedence is resolved at those boundaries. Versions are first deduplicated by period, so the
    work per customer is bounded by the date range, not the row count. The dimension is read once.
    """
    period_key = ["customer_id", "effective_from", "effective_to"]
    versions = deduplicate_by_key(
        dimension.select(*period_key, "customer_sk", *attributes),
        period_key,
        ["customer_sk"],
    )
    customer_window = Window.partitionBy("customer_id").orderBy(*period_key[1:])
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_after_end = when(
        col("effective_to") < lit(OPEN_END), date_add("effective_to", 1)
    )
    boundaries = concat(
        array(expr("DATE'0001-01-01'")),
        collect_set("effective_from").over(unbounded_window),
        collect_set(day_after_end).over(unbounded_window),
    )

    def build_span(day: Column, index: Column) -> Column:
        end_date = coalesce(date_sub(get("_turns", index + 1), 1), lit(OPEN_END))
        return struct(day.alias("span_from"), end_date.alias("span_to"))

    # A customer's first version also emits null placeholders for the spans it does not cover.
    candidate_spans = F.filter(
        "_spans", lambda span: col("_is_first") | _is_effective_on(span["span_from"])
    )
    is_covered = _is_effective_on(col("span_from"))
    candidates = (
        versions.withColumns(
            {
                "_turns": sort_array(array_distinct(boundaries)),
                "_is_first": row_number().over(customer_window) == 1,
            }
        )
        .withColumn("_spans", transform("_turns", build_span))
        .select(*versions.columns, inline(candidate_spans))
        .select(
            "customer_id",
            "span_from",
            "span_to",
            *[
                when(is_covered, col(c)).alias(c)
                for c in (*VERSION_PRECEDENCE, *attributes)
            ],
        )
    )
    return deduplicate_by_key(
        candidates, ["customer_id", "span_from"], VERSION_PRECEDENCE
    )


def join_as_of(
    facts: DataFrame,
    dimension: DataFrame,
    attributes: Sequence[str],
    day: str = "event_date",
) -> DataFrame:
    """Join facts to the customer version effective on ``day``, without dropping or duplicating any.

    Adds ``customer_sk``, ``effective_from``, the ``attributes`` and ``match_kind``, which is
    ``matched``, ``no_version`` or ``unknown_customer``.
    """
    spans = build_timelines(dimension, attributes)
    joined = range_join_by_customer(facts, spans, "span_from", "span_to", day)
    match_kind = (
        when(isnull("span_from"), "unknown_customer")
        .when(isnull("customer_sk"), "no_version")
        .otherwise("matched")
    )
    return joined.withColumn("match_kind", match_kind).drop("span_from", "span_to")
