"""Repartition by day, shuffling compressed Parquet bundles instead of individual rows.

Shuffle data is row-oriented and lightly compressed, so a fact row takes three times as much space
as it does in Parquet. To reduce shuffle size, each task encodes its rows for a day as in-memory
Parquet files (bundles), and Spark shuffles those instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.operators.sizing import is_known_to_exceed
from tallyhouse.sources.parquet import HIGH_CARDINALITY_COLUMNS

# Below this size, the shuffle savings do not justify the cost of starting Python workers.
_MAX_UNBUNDLED_BYTES = 1024 * 1024 * 1024
# Bytes each task buffers in memory before flushing them as bundles.
_BUFFER_BYTES = 32 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]


def rebalance(df: DataFrame, day_column: str) -> DataFrame:
    """Repartition by day, keeping each small day in one partition and splitting skewed days."""
    if is_known_to_exceed(df, _MAX_UNBUNDLED_BYTES):
        return rebalance_in_bundles(df, day_column)
    return df.hint("rebalance", day_column)


def rebalance_in_bundles(
    df: DataFrame, day_column: str, buffer_bytes: int = _BUFFER_BYTES
) -> DataFrame:
    """Repartition a large input like :func:`rebalance`, shuffling Parquet bundles.

    Partitioning depends only on a row's day, so task retries are safe.
    """
    # Use positional aliases because Arrow functions do not support all column names.
    aliases = {name: f"c{index}" for index, name in enumerate(df.columns)}
    day_alias = aliases[day_column]
    parquet_options = {
        "compression": "zstd",
        "write_statistics": False,
        "use_dictionary": [
            alias
            for name, alias in aliases.items()
            if name not in HIGH_CARDINALITY_COLUMNS
        ],
    }

    # Nested functions are pickled by value, so executors do not need this package installed.
    def encode_by_day(buffered_batches: list[pa.RecordBatch]) -> Batches:
        table = pa.Table.from_batches(buffered_batches).combine_chunks()
        index_table = pa.table(
            {"day": table[day_alias], "place": np.arange(len(table))}
        )
        indices_by_day = index_table.group_by("day", use_threads=False).aggregate(
            [("place", "list")]
        )
        for day, row_indices in zip(
            indices_by_day["day"], indices_by_day["place_list"]
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(table.take(row_indices.values), sink, **parquet_options)
            bundle = pa.array([sink.getvalue().to_pybytes()])
            yield pa.record_batch([pa.repeat(day, 1), bundle], ["day", "bundle"])

    def encode_bundles(batches: Batches) -> Batches:
        buffered_batches, total_bytes = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            total_bytes += batch.nbytes
            if total_bytes >= buffer_bytes:
                yield from encode_by_day(buffered_batches)
                buffered_batches, total_bytes = [], 0
        if buffered_batches:
            yield from encode_by_day(buffered_batches)

    def decode_bundles(batches: Batches) -> Batches:
        for batch in batches:
            for bundle in batch["bundle"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(bundle.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    aliased_df = df.toDF(*aliases.values())
    bundles_df = aliased_df.mapInArrow(
        encode_bundles, f"day {dict(df.dtypes)[day_column]}, bundle binary"
    )
    return (
        bundles_df.hint("rebalance", "day")
        .mapInArrow(decode_bundles, aliased_df.schema)
        .toDF(*df.columns)
    )
