"""Streaming jobs that route raw transactions by validity or lateness."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.dates import to_micros
from tallyhouse.functions.money import total
from tallyhouse.operators.validation import (
    AsOf,
    get_valid_records,
    get_rejected_records,
    validate,
    clear_valid_raw_text,
)
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.microbatch import (
    MicroBatch,
    build_stream_writer,
    reading_once,
)


def route_by_validity(
    raw_df: DataFrame, warehouse: Warehouse, as_of: AsOf
) -> DataStreamWriter:
    """Append each row exactly once to either the clean table or the quarantine table."""
    validated_df = clear_valid_raw_text(validate(raw_df, as_of))
    warehouse.clean.ensure(dict(get_valid_records(validated_df).dtypes))
    warehouse.quarantine.ensure(dict(get_rejected_records(validated_df).dtypes))

    @reading_once
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: batch.append(warehouse.clean, get_valid_records(batch_df)),
            lambda: batch.append(warehouse.quarantine, get_rejected_records(batch_df)),
        )

    return build_stream_writer(
        validated_df, warehouse, "route_by_validity", process_batch
    )


def route_by_lateness(
    raw_df: DataFrame,
    warehouse: Warehouse,
    as_of: AsOf,
    grace_period: timedelta = timedelta(hours=24),
) -> DataStreamWriter:
    """Route valid rows to the timely table, or to a backfill table if late or missing a timestamp.

    A row is late if it is more than ``grace_period`` older than the max event time of all earlier
    delivery dates. Spark's watermark would drop such rows and depend on micro-batch boundaries, so
    each date's max event time is kept in the timely table's commit metadata. Delivery dates must
    arrive in order, but may be split across micro-batches.
    """
    valid_df = get_valid_records(validate(raw_df, as_of))
    timely_table = warehouse.timely
    late_table = warehouse.late
    for table in (timely_table, late_table):
        table.ensure(
            dict(valid_df.dtypes) | {"cutoff": "timestamp", "arrival": "string"}
        )
    event_time = col("event_timestamp")
    arrival_status = (
        when(event_time.isNull(), "untimed")
        .when(event_time < col("cutoff"), "late")
        .otherwise("timely")
    )

    @reading_once
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        days, max_times = _collect_max_event_times(
            batch_df, timely_table.version().notes.get("newest_events", {})
        )
        cutoff = timestamp_micros(
            _get_prior_max_event_time(days, max_times) - to_micros(grace_period)
        )
        routed_df = batch_df.withColumn("cutoff", cutoff).withColumn(
            "arrival", arrival_status
        )
        run_concurrently(
            warehouse.spark,
            lambda: batch.append(
                timely_table,
                routed_df.filter("arrival = 'timely'"),
                newest_events=max_times,
            ),
            lambda: batch.append(late_table, routed_df.filter("arrival <> 'timely'")),
        )

    return build_stream_writer(valid_df, warehouse, "route_by_lateness", process_batch)


def count_lateness_by_day(warehouse: Warehouse) -> DataFrame:
    """Summarize :func:`route_by_lateness` output: row counts and late amount per delivery date."""
    arrival = col("arrival")
    routed_df = warehouse.timely.read().unionByName(warehouse.late.read())
    return routed_df.groupBy("source_day", "cutoff").agg(
        *[
            count_if(arrival == status).alias(f"{status}_rows")
            for status in ("timely", "late", "untimed")
        ],
        total(when(arrival == "late", col("amount"))).alias("late_amount"),
    )


def _collect_max_event_times(
    df: DataFrame, previous_max_times: Mapping[str, int]
) -> tuple[list[date], dict[str, int]]:
    """Return the delivery dates in ``df`` and each date's running max event time (microseconds)."""
    # Safe to collect: there is only one row per delivery date.
    batch_max_times = dict(
        df.groupBy("source_day").agg(unix_micros(F.max("event_timestamp"))).collect()
    )
    updated_max_times = {
        str(day): max(micros, previous_max_times.get(str(day), micros))
        for day, micros in batch_max_times.items()
        if micros is not None
    }
    return list(batch_max_times), {**previous_max_times, **updated_max_times}


def _get_prior_max_event_time(
    days: Sequence[date], max_times: Mapping[str, int]
) -> Column:
    """Build a column mapping each date in ``days`` to the max event time of earlier deliveries."""
    result = when(lit(False), lit(None).cast("bigint"))
    for day in days:
        prior_times = [
            micros for source_day, micros in max_times.items() if source_day < str(day)
        ]
        result = result.when(
            col("source_day") == lit(day), max(prior_times, default=None)
        )
    return result
