"""Replay archived rows through a streaming job, for backfills and recovery testing."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, least, lit, pmod, width_bucket, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources import files
from tallyhouse.sources.export import export_lines
from tallyhouse.sources.landing import stream_transactions
from tallyhouse.sources.parquet import COMPACT_PARQUET_OPTIONS
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming.microbatch import run_available_now, read_stream

NUM_BATCHES = 3


@dataclass(frozen=True)
class Backlog:
    """Batches of staged files to move into an input directory, and the ``stream`` that reads it."""

    root: str
    instalments: list[list[str]]
    stream: DataFrame

    def deliver(self, batch_index: int) -> None:
        """Move one batch into the input directory. Each of its partitions appears atomically."""
        spark = self.stream.sparkSession
        for name in self.instalments[batch_index]:
            files.move(
                spark, f"{self.root}/waiting/{name}", f"{self.root}/inbox/{name}"
            )


def create_parquet_backlog(df: DataFrame, range_key: Column | None = None) -> Backlog:
    """Split rows into Parquet batches by equal ranges of a numeric ``range_key``, else by hash."""
    spark = df.sparkSession
    if range_key is None:
        batch_key = pmod(xxhash64(*df.columns), lit(NUM_BATCHES))
    else:
        bounds = df.agg(array(F.min(range_key), F.max(range_key))).scalar()
        bucket = width_bucket(range_key, bounds[0], bounds[1], NUM_BATCHES)
        batch_key = least(bucket, lit(NUM_BATCHES))
    writer = df.withColumn("instalment", batch_key).write.partitionBy("instalment")
    return _create_backlog(
        spark,
        writer.options(**COMPACT_PARQUET_OPTIONS).parquet,
        lambda input_path: read_stream(spark, input_path, df.schema),
    )


def create_json_backlog(lines_df: DataFrame) -> Backlog:
    """Split JSON lines into batches of ``day=`` partitions, in date order."""
    spark = lines_df.sparkSession
    return _create_backlog(
        spark,
        lambda staging_path: export_lines(lines_df, staging_path),
        lambda input_path: stream_transactions(spark, input_path),
    )


def replay(writer: DataStreamWriter, *backlogs: Backlog) -> None:
    """Deliver one batch from every backlog per run, resuming the job from its checkpoint."""
    for batch_index in range(NUM_BATCHES):
        for backlog in backlogs:
            backlog.deliver(batch_index)
        run_available_now(writer)


def _create_backlog(
    spark: SparkSession,
    write_files: Callable[[str], None],
    create_stream: Callable[[str], DataFrame],
) -> Backlog:
    root = new_scratch_path(spark, "backlog")
    write_files(f"{root}/waiting")
    files.make_folder(spark, f"{root}/inbox")
    partitions = [
        name for name in files.list_names(spark, f"{root}/waiting") if "=" in name
    ]
    boundaries = [len(partitions) * n // NUM_BATCHES for n in range(NUM_BATCHES + 1)]
    batches = [partitions[start:end] for start, end in zip(boundaries, boundaries[1:])]
    return Backlog(root, batches, create_stream(f"{root}/inbox"))
