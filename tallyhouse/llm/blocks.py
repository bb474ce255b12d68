"""Partitioning of a corpus into blocks of a few megabytes, for multi-pass operators.

Rows are hash-partitioned by id and text, so duplicates and sources are evenly distributed, and the
rows of a block are always processed in the same order. Positions within a block are therefore
stable across passes and task retries. Spark shuffles the texts once for all the passes of a
single action.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tallyhouse.llm.tasks import Columns, map_groups
from tallyhouse.operators.sizing import get_shuffle_partitions

BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32
# Small inputs are still split across shuffle partitions, down to this fraction of the target size.
_MIN_PARTITION_FRACTION = 1 / 32


def estimate_num_partitions(df: DataFrame, total_size: float, target_size: int) -> int:
    """Estimate a partition count that keeps each partition at about ``target_size`` or less."""
    parallelism = min(
        get_shuffle_partitions(df),
        ceil(total_size / (target_size * _MIN_PARTITION_FRACTION)),
    )
    return max(ceil(total_size / target_size), parallelism, 1)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators expect."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def estimate_corpus_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus a fixed overhead per row."""
    row_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )
    return documents.agg(F.sum(row_bytes)).first()[0] or 0


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into ``count`` blocks."""

    documents: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Measure the corpus and partition it into blocks of about ``block_bytes`` or less."""
        return cls(
            documents,
            estimate_num_partitions(
                documents, estimate_corpus_bytes(documents), block_bytes
            ),
        )

    def map(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply ``func`` to each block and add the ``block`` id to its output rows."""
        return self.join(None, func, schema)

    def join(
        self, other_df: DataFrame | None, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``func`` the ``other_df`` rows with the same ``block``."""

        def process_block(table: pa.Table, *other_tables: pa.Table) -> Columns:
            sorted_table = table.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            columns = func(sorted_table, *other_tables)
            num_rows = len(next(iter(columns.values())))
            return {**columns, "block": np.full(num_rows, table["block"][0].as_py())}

        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count)).cast("int")
        blocks_df = select_id_and_text(self.documents).withColumn("block", block_id)
        return map_groups(
            blocks_df, ["block"], process_block, f"block int, {schema}", other_df
        )
