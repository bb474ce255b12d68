"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files
from tallyhouse.sources.parquet import COMPACT_PARQUET_OPTIONS

# Disabling dictionary encoding halves write time but uses a third more space, a good trade-off for
# files read only once or twice. Transaction data is large enough that storage size matters more.
FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.size.statistics.enabled": False,
}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under the shared folder that the session names in ``spark.checkpoint.dir``.

    What is written there is removed when the application ends. Only a local session may leave the
    setting out; it then gets a temporary folder.
    """
    return f"{files.make_session_folder(spark, _get_scratch_root(spark), label)}/data"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back.

    This truncates the lineage and gives the planner accurate size statistics, so a later join
    broadcasts the data if it is below the broadcast threshold and shuffles it otherwise. The files
    remain until the application exits, so use this for results that callers evaluate lazily. Jobs
    that run their own actions should use :func:`materialized`.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`materialize`, deleting the files when the context exits."""
    spark = rows.sparkSession
    with files.temporary_folder(spark, _get_scratch_root(spark), label) as folder:
        yield _write_and_read_back(rows, f"{folder}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    options = (
        COMPACT_PARQUET_OPTIONS
        if "transaction_id" in rows.columns
        else FAST_PARQUET_OPTIONS
    )
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
