"""An LSM-style index of line hashes, built incrementally from batches of documents.

Each run is a Parquet table bucketed and sorted by hash, so a batch can be sort-merge joined with it
without shuffling the run. A new batch is anti-joined against the existing runs to drop redundant
entries, then written as a level 0 run. Whenever ``fanout`` runs share a level, they are compacted
into one run at the next level. This keeps the number of runs logarithmic and rewrites each entry
once per level.
"""

import json
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.sources import files

_ENTRY_SCHEMA = "line_hash binary, n_docs long, keeper long"


@dataclass(frozen=True)
class LineIndex:
    """Tracks lines found in at least ``min_documents`` documents and each line's largest doc id.

    A versioned manifest in ``folder`` lists the active runs. It is written last, so a batch that
    fails midway leaves the index unchanged and can be retried. Concurrent writers are not
    supported. Compacted runs stay on disk for readers of older manifests.
    """

    spark: SparkSession
    folder: str
    min_documents: int = 5
    fanout: int = 3

    def add(self, batch_id: str, line_hashes: DataFrame) -> None:
        """Index a batch with one row per ``line_hash`` and ``doc_id``; skip known batch ids."""
        state = self._state()
        if batch_id in state["batches"]:
            return
        num_buckets = state["buckets"]
        runs = state["runs"]
        new_entries = _aggregate_and_repartition(
            line_hashes.select("line_hash", lit(1), "doc_id"), num_buckets
        )
        for run in runs:
            new_entries = self._unsettled(new_entries, self._read(run, num_buckets))
        runs.append(self._write(new_entries, 0, num_buckets))
        while len(latest_runs := runs[-self.fanout :]) == self.fanout > 1:
            if latest_runs[0]["level"] != latest_runs[-1]["level"]:
                break
            compacted = _aggregate_and_repartition(
                self._entries(latest_runs, num_buckets), num_buckets
            )
            runs[-self.fanout :] = [
                self._write(compacted, latest_runs[0]["level"] + 1, num_buckets)
            ]
        state["batches"].append(batch_id)
        manifest_path = f"{self.folder}/manifests/{len(state['batches']):010}.json"
        files.create_text(self.spark, manifest_path, json.dumps(state))

    def frequent(self) -> DataFrame:
        """Return ``line_hash`` and ``keeper`` for lines in at least ``min_documents`` documents."""
        state = self._state()
        totals = _aggregate_entries(self._entries(state["runs"], state["buckets"]))
        return totals.filter(col("n_docs") >= self.min_documents).drop("n_docs")

    def levels(self) -> list[int]:
        """Return the level of each active run, oldest first."""
        return [run["level"] for run in self._state()["runs"]]

    def _unsettled(self, new_entries: DataFrame, run_entries: DataFrame) -> DataFrame:
        """Drop entries that are already frequent in the run with an equal or larger ``keeper``."""
        frequent_lines = run_entries.filter(col("n_docs") >= self.min_documents).toDF(
            "known", "count", "holder"
        )
        is_superseded = col("keeper").isNull() | (col("keeper") <= col("holder"))
        is_redundant = (col("line_hash") == col("known")) & is_superseded
        return new_entries.join(frequent_lines.hint("merge"), is_redundant, "left_anti")

    def _state(self) -> dict:
        manifest_name = files.get_max_file_name(
            self.spark, f"{self.folder}/manifests/*.json"
        )
        if manifest_name is None:
            num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            return dict(
                min_documents=self.min_documents,
                buckets=num_buckets,
                batches=[],
                runs=[],
            )
        state = json.loads(
            files.read_text(self.spark, f"{self.folder}/manifests/{manifest_name}")
        )
        if state["min_documents"] != self.min_documents:
            raise ValueError(
                f"{self.folder} only counts up to {state['min_documents']} documents"
            )
        return state

    def _entries(self, runs: list[dict], num_buckets: int) -> DataFrame:
        tables = [self._read(run, num_buckets) for run in runs]
        return reduce(
            DataFrame.union, tables or [self.spark.createDataFrame([], _ENTRY_SCHEMA)]
        )

    # Spark stores bucketing metadata only in the catalog, so each run is briefly registered as an
    # external table. Dropping an external table does not delete its files.

    def _write(self, entries: DataFrame, level: int, num_buckets: int) -> dict:
        table_name = f"line_run_{uuid4().hex}"
        writer = entries.write.bucketBy(num_buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(table_name, "parquet", path=self._path(table_name))
        self.spark.sql(f"DROP TABLE {table_name}")
        return {"level": level, "name": table_name}

    def _read(self, run: dict, num_buckets: int) -> DataFrame:
        table_name = f"line_run_{uuid4().hex}"
        location = self._path(run["name"]).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
            f"SORTED BY (line_hash) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _path(self, run_name: str) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/runs/{run_name}")


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    aggregations = F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
    return (
        entries.toDF("line_hash", "n_docs", "keeper")
        .groupBy("line_hash")
        .agg(*aggregations)
    )


def _aggregate_and_repartition(entries: DataFrame, num_buckets: int) -> DataFrame:
    return _aggregate_entries(entries).repartition(num_buckets, "line_hash")
