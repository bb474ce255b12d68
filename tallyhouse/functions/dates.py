"""UTC time arithmetic, and calendars built as scalar subqueries to avoid joins."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_from_unix_date,
    last_day,
    lit,
    months_between,
    pmod,
    sequence,
    struct,
    transform,
    trunc,
    unix_date,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_slot(moment: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals since the Unix epoch, in any session time zone."""
    epoch_micros = unix_micros(moment)
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(moment, timedelta(days=1)).cast("int"))


def part_of_day(moment: Column | str, num_parts: int) -> Column:
    """Return a timestamp's zero-based bucket among ``num_parts`` equal parts of the UTC day."""
    return pmod(time_slot(moment, timedelta(days=1) / num_parts), lit(num_parts)).cast(
        "int"
    )


def period_starts(start_date: Column, end_date: Column, unit: str = "day") -> Column:
    """Return an array of start dates for each ``day``, ``week`` (Monday) or ``month`` in range."""
    if unit == "month":
        start = trunc(start_date, unit)
        offsets = sequence(
            lit(0), months_between(trunc(end_date, unit), start).cast("int")
        )
        return transform(offsets, lambda offset: add_months(start, offset))
    start, step_days = (
        (trunc(start_date, unit), 7) if unit == "week" else (start_date, 1)
    )
    epoch_days = sequence(unix_date(start), unix_date(end_date), lit(step_days))
    return transform(epoch_days, date_from_unix_date)


def date_span(df: DataFrame, date_col: str) -> Column:
    """Return a struct of a column's ``first`` and ``last`` dates; both are null for empty input."""
    return df.agg(
        struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()


def calendar_periods(df: DataFrame, date_col: str, unit: str = "day") -> Column:
    """Return :func:`period_starts` from the earliest to the latest value of a date column."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds_df.select(period_starts(col("first"), col("last"), unit)).scalar()


def calendar_month_ends(df: DataFrame, date_col: str) -> Column:
    """Return an array of month-end dates for every month in the range of a date column."""
    bounds_df = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    month_starts = period_starts(col("first"), col("last"), "month")
    return bounds_df.select(transform(month_starts, last_day)).scalar()
