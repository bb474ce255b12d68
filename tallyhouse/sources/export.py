"""Writers for landing zone formats, used to replay archived inputs and publish manifests.

Rows are written unchanged, and the output directory must not already exist.
"""

from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
)

from tallyhouse import schemas
from tallyhouse.operators.sizing import is_known_to_exceed

# JSON arrays are not splittable, so large manifests are written as multiple files.
_ENTRIES_PER_FILE = 10_000
# Gzipped text files are not splittable either.
_LINES_PER_FILE = 250_000
# Approximate decompressed size of a full Parquet split, too large for one task to sort in memory.
_SPLIT_BYTES = 1024 * 1024 * 1024
_TASKS_PER_SPLIT = 3


def export_lines(lines_df: DataFrame, folder: str) -> None:
    """Write ``raw_line`` as gzipped text, one ``day=YYYY-MM-DD`` partition per ``source_day``."""
    rebalanced_df = lines_df.select("source_day", "raw_line").hint(
        "rebalance", "source_day"
    )
    _write_day_partitions(rebalanced_df, folder)


def export_transactions(transactions_df: DataFrame, folder: str) -> None:
    """Write the transaction fields as JSON lines, partitioned by day like :func:`export_lines`.

    There is no shuffle: each task writes files for the days in its partition. For large inputs,
    several tasks read each split and each keeps a subset of its rows, so the sort fits in memory.
    """
    if is_known_to_exceed(transactions_df, _SPLIT_BYTES):
        transactions_df = _split_across_tasks(transactions_df)
    fields = schemas.RAW_TRANSACTION.names
    sorted_df = transactions_df.select("source_day", *fields).sortWithinPartitions(
        "source_day"
    )
    _write_day_partitions(
        sorted_df.select("source_day", to_json(struct(*fields))), folder
    )


def export_records(records_df: DataFrame, folder: str) -> None:
    """Write customers or change records as gzipped JSON lines."""
    _create_gzip_writer(records_df).json(folder)


def export_rejects(
    rejects_df: DataFrame, folder: str, max_uncompressed_rows: int = 100_000
) -> None:
    """Write rejected records as JSON lines, gzipped unless small enough to inspect manually."""
    is_small = rejects_df.count() <= max_uncompressed_rows
    writer = (
        rejects_df.hint("rebalance").write
        if is_small
        else _create_gzip_writer(rejects_df)
    )
    writer.json(folder, ignoreNullFields=False)


def export_manifest(manifest_df: DataFrame, folder: str, gzipped: bool = False) -> None:
    """Write manifest entries as one JSON array per file."""
    entry_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    # Sort first so file assignment is deterministic across task retries.
    numbered_df = (
        manifest_df.withColumnRenamed("manifest_date", "date")
        .select(entry_json.alias("entry"))
        .sortWithinPartitions("entry")
        .withColumn(
            "file_no", expr(f"monotonically_increasing_id() div {_ENTRIES_PER_FILE}")
        )
    )
    joined_entries = array_join(sort_array(collect_list("entry")), ",\n")
    # Spark's first task always writes a file, so add a placeholder to emit at least an empty array.
    numbered_df = numbered_df.union(manifest_df.sparkSession.sql("SELECT NULL, 0"))
    arrays_df = numbered_df.groupBy("file_no").agg(
        concat(lit("[\n"), joined_entries, lit("\n]"))
    )
    output_df = arrays_df.orderBy("file_no").drop("file_no")
    writer = _create_gzip_writer(output_df) if gzipped else output_df.write
    writer.option("maxRecordsPerFile", 1).text(folder)


def _split_across_tasks(df: DataFrame) -> DataFrame:
    bucket_id = pmod(F.hash("transaction_id"), _TASKS_PER_SPLIT)
    return reduce(
        DataFrame.union, [df.filter(bucket_id == n) for n in range(_TASKS_PER_SPLIT)]
    )


def _write_day_partitions(lines_df: DataFrame, folder: str) -> None:
    _create_gzip_writer(lines_df.toDF("day", "value")).partitionBy("day").text(folder)


def _create_gzip_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(compression="gzip", maxRecordsPerFile=_LINES_PER_FILE)
