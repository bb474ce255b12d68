"""Index from transaction ID to date partition, used for partition pruning in micro-batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.plans.facts import collect_distinct_dates
from tallyhouse.sources.tables import Table, Write
from tallyhouse.sources.warehouse import Warehouse


class IdIndex:
    """An append-only, bucketed index from a table's transaction ID hashes to ``event_date``.

    A false positive only costs an extra partition read. There are no false negatives: the index
    tracks which writes it covers and indexes those of other jobs before each lookup.
    """

    def __init__(self, warehouse: Warehouse, table: Table, index_table: Table):
        self._table, self._entries = table, index_table
        self._buckets = warehouse.bucketed(index_table, "id_hash")
        index_table.ensure({"id_hash": "bigint", "event_date": "date"})

    def days_holding(self, df: DataFrame) -> list[date]:
        """Return the date partitions that may contain a transaction ID from ``df``."""
        live_writes = self._table.version().writes
        indexed = self._covered()
        for write in live_writes:
            if not set(write.days) <= set(indexed.get(write.write_id, ())):
                self.cover(write, self._table.read_staged(write))
        if not live_writes:
            return []
        hashes_df = _entries(df).select("id_hash").distinct()
        index_df = self._buckets.read(self._buckets.of(_entries(df)))
        return collect_distinct_dates(index_df.join(hashes_df, "id_hash", "left_semi"))

    def cover(self, write: Write, added_df: DataFrame) -> None:
        """Index a write before it is committed. ``added_df`` holds its possibly unindexed rows."""
        live_ids = {w.write_id for w in self._table.version().writes}
        indexed = {
            write_id: days
            for write_id, days in self._covered().items()
            if write_id in live_ids
        }
        staged = self._buckets.stage(_entries(added_df).distinct())
        self._entries.append(staged, covered=indexed | {write.write_id: write.days})

    def _covered(self) -> dict[str, list[str]]:
        return self._entries.version().notes.get("covered", {})


def _entries(df: DataFrame) -> DataFrame:
    return df.select(xxhash64("transaction_id").alias("id_hash"), "event_date")
