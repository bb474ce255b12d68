"""Data quality rules that split raw transactions into valid and quarantined records."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, lower, trim, upper, when

from tallyhouse.domain import CURRENCIES, TRANSACTION_TYPES
from tallyhouse.functions.columns import optimization_barrier, concat_matching_names
from tallyhouse.functions.parsing import parse_date, parse_timestamp

# The latest allowed event date: a fixed date or, for a long-running stream, an expression such as
# the row's ``source_day``.
AsOf = date | Column

_WORKING_COLUMNS = ("parsed_date", "parsed_timestamp", "is_valid", "is_corrupt")
_UNPARSED_COLUMNS = ("raw_line", "event_date", "event_timestamp")


def build_standard_rules(as_of: AsOf) -> dict[str, Column]:
    """Map each rejection reason to its failure condition, in reporting order."""

    def is_invalid_code(column: str, allowed_codes: tuple[str, ...]) -> Column:
        return isnull(column) | ~col(column).isin(*allowed_codes)

    return {
        "null_transaction_id": isnull("transaction_id"),
        "null_customer_id": isnull("customer_id"),
        "null_amount": isnull("amount"),
        "nonpositive_amount": col("amount") <= 0,
        "bad_currency": is_invalid_code("currency", CURRENCIES),
        "bad_type": is_invalid_code("transaction_type", TRANSACTION_TYPES),
        "bad_date": isnull("parsed_date"),
        "future_date": col("parsed_date") > lit(as_of),
    }


def validate(
    raw: DataFrame, as_of: AsOf, extra_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``parsed_date``, ``parsed_timestamp``, ``reject_reasons`` and ``is_valid`` to every row.

    Future dates are checked against ``as_of`` rather than the system clock, so reruns are
    deterministic. A rule that evaluates to null does not apply, so ``is_valid`` is never null and
    every row is returned by either :func:`get_valid_records` or :func:`get_rejected_records`.
    A line that the JSON reader marked ``is_corrupt`` gets the single reason ``corrupt``.
    """
    reasons = concat_matching_names(
        build_standard_rules(as_of) | dict(extra_rules or {})
    )
    if "is_corrupt" in raw.columns:
        reasons = when(col("is_corrupt"), "corrupt").otherwise(reasons)
    parsed_cols = {
        "parsed_date": parse_date(col("event_date")),
        "parsed_timestamp": parse_timestamp(col("event_timestamp")),
    }
    return (
        raw.withColumns(parsed_cols)
        .withColumn("reject_reasons", optimization_barrier(reasons))
        .withColumn("is_valid", col("reject_reasons") == "")
    )


def typed(validated: DataFrame) -> DataFrame:
    """Replace the raw event date and timestamp strings with their parsed values."""
    return validated.withColumns(
        {"event_date": col("parsed_date"), "event_timestamp": col("parsed_timestamp")}
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the valid records with parsed dates and timestamps."""
    return typed(validated.filter("is_valid")).drop(
        "reject_reasons", "raw_line", *_WORKING_COLUMNS
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their original values and ``reject_reasons``."""
    return validated.filter("NOT is_valid").drop(*_WORKING_COLUMNS)


def clear_valid_raw_text(validated: DataFrame) -> DataFrame:
    """Null out the raw text of valid rows before a feed is stored. Only rejected rows need it."""
    unparsed_cols = [name for name in _UNPARSED_COLUMNS if name in validated.columns]
    is_rejected = ~col("is_valid")
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in unparsed_cols}
    )


def normalize_codes(quarantined: DataFrame) -> DataFrame:
    """Trim and normalize the case of ``currency`` and ``transaction_type``."""
    return quarantined.withColumns(
        {
            "currency": upper(trim("currency")),
            "transaction_type": lower(trim("transaction_type")),
        }
    )
