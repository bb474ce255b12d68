"""Parsing of date and timestamp strings from source systems.

Spark's casts are too permissive for a ledger: they read ``202604`` as a year and ``10:00`` as a
time on the current date. Each cast is therefore guarded by a format check.
Invalid input returns null and never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    octet_length,
    regexp_extract,
    substring,
    timestamp_seconds,
    when,
)

from tallyhouse.functions.columns import all_of

_ISO_DATE_LAYOUT = "____-__-__"
_ISO_TIMESTAMP_LAYOUT = "____-__-__T__:__:__"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"(?s)^\s*{_YEAR_PATTERN}(-\d\d?(-\d\d?([ T].*)?)?)?\s*\z"
_TIME_PATTERN = r"[ T]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
# Capture groups: (1) date only, or (2) date with time and (3) its UTC offset.
_TIMESTAMP_PATTERN = (
    rf"^\s*(?:({_YEAR_PATTERN}(?:-\d\d?){{0,2}})"
    rf"|({_YEAR_PATTERN}-\d\d?-\d\d?{_TIME_PATTERN})(?:Z|([+-]\d\d(?::?\d\d)?))?)\s*\z"
)


def parse_date(text: Column) -> Column:
    """Parse ``yyyy[-m[-d]]``. Month and day default to 1; a time after a full date is ignored."""
    return when(
        _has_layout(text, _ISO_DATE_LAYOUT) | text.rlike(_DATE_PATTERN),
        text.try_cast("date"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional ISO time. No offset means UTC, in any session time zone."""
    since_epoch = text.try_cast("timestamp_ntz") - expr("TIMESTAMP_NTZ'1970-01-01'")
    fast_path = timestamp_seconds(since_epoch.cast("bigint"))

    date_only, date_time, offset = (
        regexp_extract(text, _TIMESTAMP_PATTERN, n) for n in (1, 2, 3)
    )
    normalized = concat(date_only, date_time).try_cast("timestamp_ntz").cast("string")
    fallback = concat(normalized, lit(" UTC"), offset).try_cast("timestamp_ltz")
    return when(_has_layout(text, _ISO_TIMESTAMP_LAYOUT), fast_path).otherwise(fallback)


def _has_layout(text: Column, layout: str) -> Column:
    """Check a string's length and separators against ``layout``; the cast validates the digits.

    Nearly all rows pass this check, which is much cheaper than a regular expression.
    """
    length = len(layout)
    separator_checks = [
        substring(text, pos, 1) == char
        for pos, char in enumerate(layout, 1)
        if char != "_"
    ]
    # A cast would accept a leading sign, or padding at either end.
    boundary_checks = [
        text.between("1", "9999"),
        substring(text, length, 1).between("0", "9"),
    ]
    return all_of([octet_length(text) == length, *separator_checks, *boundary_checks])
