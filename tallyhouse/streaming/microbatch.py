"""Exactly-once writes from a stream to warehouse tables.

After a failure, Spark retries the unfinished micro-batch with the same batch ID. Each table commits
its last batch ID atomically with the data, so batches that were already committed are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import Table, Write
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, identified by its job name and batch ID."""

    job: str
    number: int

    @property
    def notes(self) -> dict[str, int]:
        """The commit metadata that marks this micro-batch as written to a table."""
        return {f"stream:{self.job}": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this micro-batch has not been committed to ``table``."""
        return table.version().notes.get(f"stream:{self.job}", -1) < self.number

    def append(self, table: Table, rows: DataFrame | Write, **notes: Any) -> None:
        """Append rows idempotently, skipping the write if an earlier attempt committed it."""
        if self.is_new_to(table):
            table.append(rows, **self.notes, **notes)


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def read_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, passing ``options`` to the file source."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def reading_once(handle: BatchHandler) -> BatchHandler:
    """Cache each micro-batch for a handler with multiple actions. Lost blocks are recomputed."""

    def with_cache(rows: DataFrame, batch: MicroBatch) -> None:
        try:
            handle(rows.persist(), batch)
        finally:
            rows.unpersist()

    return with_cache


def build_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, job_name: str, handle: BatchHandler
) -> DataStreamWriter:
    """Build an unstarted writer with no trigger, checkpointed under the warehouse root."""
    return stream_df.writeStream.foreachBatch(
        lambda rows, batch_id: handle(rows, MicroBatch(job_name, batch_id))
    ).option("checkpointLocation", f"{warehouse.root}/checkpoints/{job_name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
