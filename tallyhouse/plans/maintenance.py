"""Upkeep of loaded tables. Each job rewrites only the days that it has to."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit, map_from_arrays, pmod

from tallyhouse.operators.enrich import with_fresh_attributes
from tallyhouse.operators.fx import convert_at_market_rates
from tallyhouse.operators.merge import get_changed_rows, count_changes_by_day
from tallyhouse.plans.facts import collect_distinct_dates
from tallyhouse.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def day_range(first: date, last: date) -> list[date]:
    """The days from ``first`` to ``last``, both included."""
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def restate_usd_amounts(
    table: Table, quotes: DataFrame, first: date, last: date
) -> int:
    """Recompute ``amount_usd`` at market rates for a range of days."""
    days = day_range(first, last)
    facts = table.read(days=days)
    return table.overwrite_days(
        convert_at_market_rates(facts, quotes).select(*facts.columns), days
    )


def refresh_customer_attributes(table: Table, extract: DataFrame) -> list[date]:
    """Copy the newest customer attributes onto the facts in one change; return the days changed."""
    days = collect_distinct_dates(
        with_fresh_attributes(table.read(), extract).filter("changed")
    )
    if days:
        refreshed = with_fresh_attributes(table.read(days=days), extract)
        table.overwrite_days(refreshed.drop("changed"), days)
    return days


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
    """Rewrite the days that have too many small files into files of about ``target_bytes``.

    Returns the days rewritten. A day that has not changed since it was compacted is left alone,
    even if its files came out smaller than planned.
    """
    day, live = table.day_column, table.version()
    earlier = set(live.notes.get("compactions", [])) & {
        write.write_id for write in live.writes
    }
    settled = {
        d for d, ids in live.write_ids_by_day().items() if earlier.issuperset(ids)
    }
    fragmented = (
        table.data_files()
        .groupBy(day)
        .agg(
            ceil(F.sum("length") / target_bytes).alias("wanted"),
            count("*").alias("files"),
            count_if(col("length") < target_bytes // 2).alias("small_files"),
        )
        .filter("files > wanted AND small_files > 1")
    )
    wanted = {
        row[day]: row.wanted
        for row in fragmented.collect()
        if str(row[day]) not in settled
    }
    if not wanted:
        return []

    # Each day owns a run of task numbers, one for every file that it is to have.
    rows = table.read(days=wanted)
    days = lit(list(wanted))
    first_task = map_from_arrays(days, lit([0, *accumulate(wanted.values())][:-1]))[
        col(day)
    ]
    tasks = map_from_arrays(days, lit(list(wanted.values())))[col(day)]
    task = (first_task + pmod(F.hash(*rows.columns), tasks)).cast("int")
    staged = table.stage(
        rows.repartitionById(sum(wanted.values()), task), arranged=True
    )
    table.overwrite_days(
        staged, wanted, compactions=[*sorted(earlier), staged.write_id]
    )
    return sorted(wanted)


def compact_unpartitioned(table: Table) -> int:
    """:func:`compact` for a table without days: merge the writes that appends have piled up."""
    live = table.version()
    return (
        table.rewrite(table.read().hint("rebalance"))
        if len(live.writes) > 1
        else live.number
    )


def compare_versions(table: Table, before: int, after: int) -> DataFrame:
    """The changes per day between two versions. Days that share their files are only counted.

    Days that are new to the table are compared apart from the others. Their rows have no partner,
    and are then never shuffled, however many ids the other days hold.
    """

    def changes_on(days: set[str]) -> DataFrame:
        return count_changes_by_day(table.read(before, days), table.read(after, days))

    different = set(table.changed_days(before, after))
    same = table.version(after).write_ids_by_day().keys() - different
    new = different - table.version(before).write_ids_by_day().keys()
    changed = changes_on(different - new).unionByName(changes_on(new))
    rows = count("*")
    counted = (
        table.read(after, same)
        .groupBy("event_date")
        .agg(rows.alias("rows_before"), rows.alias("rows_after"))
    )
    return changed.unionByName(counted, allowMissingColumns=True).fillna(0)


def read_change_feed(table: Table, before: int, after: int) -> DataFrame:
    """The changed rows between two versions, for consumers that keep a copy of the table.

    Days that share their files are not read.
    """
    days = table.changed_days(before, after)
    return get_changed_rows(table.read(before, days), table.read(after, days))
