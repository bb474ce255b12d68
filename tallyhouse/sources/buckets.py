"""Hash bucketing for tables without date partitions, so updates rewrite only affected buckets."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from tallyhouse.sources.tables import Table, Write


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-partitioned into ``count`` buckets on the ``key`` column."""

    table: Table
    key: str
    count: int

    def of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket IDs for the keys in ``df``."""
        return sorted(df.agg(collect_set(self._number())).first()[0])

    def arrange(self) -> None:
        """Rewrite the table if any data is unbucketed or uses a different bucket count."""
        if any(
            write.bucket_column != self._name() for write in self.table.version().writes
        ):
            self.table.rewrite(self.stage(self.table.read()))

    def read(self, buckets: list[int]) -> DataFrame:
        """Read the given buckets, rebucketing the table first if needed."""
        self.arrange()
        return self.table.read(days=buckets)

    def stage(self, df: DataFrame) -> Write:
        """Stage ``df`` with :meth:`Table.stage`, writing one directory per bucket."""
        bucket_column = self._name()
        bucketed_df = df.withColumn(bucket_column, self._number()).hint(
            "rebalance", bucket_column
        )
        return self.table.stage(bucketed_df, arranged=True, bucket_column=bucket_column)

    def overwrite(
        self, staged_write: Write, buckets: list[int], **metadata: Any
    ) -> int:
        """Atomically overwrite the given buckets, rebucketing the table first if needed."""
        self.arrange()
        return self.table.overwrite_days(staged_write, buckets, **metadata)

    def _name(self) -> str:
        return f"bucket_of_{self.count}"

    def _number(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.count))
