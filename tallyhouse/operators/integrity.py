"""Integrity checks for stored tables, and repair of invalid SCD2 customer histories."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, datediff, isnull, lit, struct, when

from tallyhouse.domain import OPEN_END, TRACKED_ATTRIBUTES
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.money import booking_rate, convert_amount
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.operators.scd2 import (
    VERSION_PRECEDENCE,
    build_version_history,
    deduplicate_versions,
)
from tallyhouse.operators.temporal import join_as_of


def count_issues(
    df: DataFrame, group_col: str, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return an ``(issue, occurrences)`` row per ``group_col`` value for each count above zero."""
    issue_counts = df.groupBy(group_col).agg(
        *[expr.alias(issue) for issue, expr in count_exprs.items()]
    )
    return issue_counts.unpivot(
        group_col, list(count_exprs), "issue", "occurrences"
    ).filter("occurrences > 0")


def audit_histories(dimension: DataFrame) -> DataFrame:
    """Count ``occurrences`` per customer and ``issue``. Valid histories produce no rows.

    The issues are ``no_current``, ``many_current``, ``inverted`` (ends before it starts),
    ``flag_mismatch`` (``is_current`` is inconsistent with the end date) and, for versions that
    are not inverted, ``overlap``, ``gap`` and ``no_change``.
    """
    start = col("effective_from")
    end = col("effective_to")
    is_valid_range = end >= start
    state = struct(*TRACKED_ATTRIBUTES)
    versions = with_preceding_aggregates(
        dimension,
        ["customer_id"],
        VERSION_PRECEDENCE,
        maxima={
            "covered_to": when(is_valid_range, end),
            "previous": when(
                is_valid_range, struct(*VERSION_PRECEDENCE, state.alias("state"))
            ),
        },
    )
    days_since_prev_end = datediff(start, "covered_to")
    current_count = count_if("is_current")
    count_exprs = {
        "no_current": (current_count == 0).cast("bigint"),
        "many_current": when(current_count > 1, current_count),
        "inverted": count_if(~is_valid_range),
        "flag_mismatch": count_if(col("is_current") != (end == lit(OPEN_END))),
        "overlap": count_if(is_valid_range & (days_since_prev_end <= 0)),
        "gap": count_if(is_valid_range & (days_since_prev_end > 1)),
        "no_change": count_if(is_valid_range & state.eqNullSafe(col("previous.state"))),
    }
    return count_issues(versions, "customer_id", count_exprs)


def audit_facts(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count problems in the loaded facts that validation cannot detect, per day and ``issue``.

    The issues are ``unknown_customer``, ``no_version`` (none effective on the event date),
    ``untimed``, ``time_on_other_day`` and ``misbooked`` (``amount_usd`` does not match the amount
    converted at the booking rate).
    """
    expected_usd = convert_amount(col("amount"), booking_rate(col("currency")))
    conditions = {
        "unknown_customer": col("match_kind") == "unknown_customer",
        "no_version": col("match_kind") == "no_version",
        "untimed": isnull("event_timestamp"),
        "time_on_other_day": utc_day("event_timestamp") != col("event_date"),
        "misbooked": ~expected_usd.eqNullSafe(col("amount_usd")),
    }
    count_exprs = {
        issue: count_if(condition) for issue, condition in conditions.items()
    }
    return count_issues(join_as_of(facts, dimension, []), "event_date", count_exprs)


def repair_histories(dimension: DataFrame) -> DataFrame:
    """Deduplicate versions and rebuild end dates and current flags from the trusted start dates."""
    return build_version_history(deduplicate_versions(dimension))


def build_repair_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new end date, current flag and repair ``action`` for each version in ``before``.

    The action is ``dropped``, ``adjusted`` or ``kept``.
    """
    validity = struct("effective_to", "is_current")
    repaired = after.select("customer_sk", validity.alias("repaired"))
    action = (
        when(isnull("repaired"), "dropped")
        .when(col("repaired") == validity, "kept")
        .otherwise("adjusted")
    )
    return before.join(repaired, "customer_sk", "left").select(
        "customer_sk",
        "customer_id",
        "effective_from",
        "repaired.*",
        action.alias("action"),
    )
