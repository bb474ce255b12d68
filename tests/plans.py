"""Helpers for reading shuffle metrics from executed Spark plans."""

from collections.abc import Callable, Iterator
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of records written by all shuffles."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffled_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of compressed bytes written by all shuffles."""
    return _sum_shuffle_metric(df, "shuffleBytesWritten")


def count_shuffled_transactions(df: DataFrame) -> int:
    """Like :func:`count_shuffled_rows`, but only for shuffles that include ``transaction_id``."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
        and "transaction_id#" in node.output().toString()
    )


def count_shuffled_transactions_in_writes(job: Callable[[], object]) -> int:
    """Run a job and sum :func:`count_shuffled_transactions` over every DataFrame it writes."""
    counts = []

    def instrument_write(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            counts.append(count_shuffled_transactions(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    method_names = ("save", "saveAsTable", "parquet", "json", "text")
    patched_methods = {
        name: instrument_write(getattr(DataFrameWriter, name)) for name in method_names
    }
    with patch.multiple(DataFrameWriter, **patched_methods):
        job()
    return sum(counts)


def _sum_shuffle_metric(df: DataFrame, metric_name: str) -> int:
    df.collect()
    node_metrics = (
        node.metrics() for node in _walk_plan(df._jdf.queryExecution().executedPlan())
    )
    optional_metrics = (metrics.get(metric_name) for metrics in node_metrics)
    return sum(
        metric.get().value() for metric in optional_metrics if metric.isDefined()
    )


def _walk_plan(node) -> Iterator:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from _walk_plan(node.children().apply(index))
