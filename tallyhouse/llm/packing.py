"""Pack a corpus into as few training sequences as possible.

Spark computes a histogram of piece lengths, which has at most ``capacity`` rows and is the only
data :func:`plan_bins` needs. Spark then ranks the pieces within each length, and each piece's
length and rank determine its slot in the plan.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.blocks import select_id_and_text
from tallyhouse.llm.packing_plan import Bins, plan_bins
from tallyhouse.llm.tasks import Columns, add_columns, map_batches, pack_binary
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.tokens import Pieces, Vocabulary
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_SALTS_PER_PARTITION = 8
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids`` (32-bit little-endian). Null or empty text yields a single
    piece containing only ``end_id``, and long text is never truncated. Rows with null or duplicate
    ids are also tokenized. Other columns are ignored. Empty input produces empty output.
    """
    vocabulary = Vocabulary.read(documents.sparkSession, tokenizer_path)
    tokenize_batch = partial(_tokenize, vocabulary, end_id, capacity)
    return map_batches(select_id_and_text(documents), tokenize_batch, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    groups: int = 512,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both from 0 and without gaps.

    Only ``length`` is required; ``groups`` and ``small_share`` are passed to :func:`plan_bins`.
    Pieces whose length is null or outside 1 to ``capacity`` get nulls. Pieces of equal length are
    ordered by row hash, so the output is deterministic; duplicate rows each get their own slot.
    Other columns pass through unless an added column has the same name. Empty input produces empty
    output.
    """
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    rows = materialize(
        pieces.select(length.alias("length"), struct("*").alias("row")), "pieces"
    )
    histogram = dict(rows.groupBy("length").count().collect())
    valid_histogram = {length: count for length, count in histogram.items() if length}
    slot_lookup = _Seats.of(plan_bins(valid_histogram, capacity, groups, small_share))
    assigned = add_columns(
        _rank_within_length(rows, histogram),
        slot_lookup.find,
        "sequence_id long, offset long",
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    return assigned.select(row.withField("offset", col("offset")).alias("row")).select(
        "row.*"
    )


def _tokenize(
    vocabulary: Vocabulary, end_id: int, capacity: int, rows: pa.RecordBatch
) -> Columns:
    encoder = vocabulary.encoder(specials_as_text=False)
    pieces = Pieces.of(Texts.of(rows["text"]), encoder, end_id, capacity)
    return {
        "doc_id": rows["doc_id"].take(pieces.document),
        "piece": pieces.number,
        "start": pieces.number * capacity,
        "length": pieces.lengths,
        "ids": pack_binary(pieces.ids.astype("<u4"), pieces.bounds),
    }


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank rows from 0 within each length, salting in proportion to frequency to avoid skew."""
    rows_per_salt = (
        sum(histogram.values()) // (_SALTS_PER_PARTITION * get_shuffle_partitions(rows))
        + 1
    )
    salt_counts = [
        histogram.get(n, 0) // rows_per_salt + 1
        for n in range(max(histogram, default=0) + 1)
    ]
    num_salts = from_json(lit(str(salt_counts)), "array<int>")[col("length")]
    salted = rows.withColumn("draw", xxhash64(col("row").cast("string")))
    salted = salted.withColumn("salt", pmod("draw", num_salts))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    counts = salted.groupBy("length", "salt").count()
    # Small enough to broadcast: at most one row per length, plus a few per shuffle partition.
    rank_offsets = broadcast(
        counts.select("length", "salt", preceding_count.alias("base"))
    )
    local_rank = row_number().over(Window.partitionBy("length", "salt").orderBy("draw"))
    rank = (col("base") + local_rank - 1).alias("rank")
    return salted.join(rank_offsets, ["length", "salt"]).select("row", "length", rank)


@dataclass(frozen=True)
class _Seats:
    """Slot lookup table: runs of equal-length slots in consecutive sequences, sorted by length."""

    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    times: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, plan: list[Bins]) -> "_Seats":
        runs, sequence_id = [(0, 0, 0, 1, 1)], 0
        for bin_group in plan:
            offset = 0
            for length, multiplicity in bin_group.content:
                runs.append(
                    (length, sequence_id, offset, multiplicity, bin_group.count)
                )
                offset += length * multiplicity
            sequence_id += bin_group.count
        return cls(*np.array(sorted(runs)).T.copy())

    def find(self, pieces: pa.RecordBatch) -> Columns:
        length = pieces["length"].to_numpy()
        rank = pieces["rank"].to_numpy()
        is_invalid = length == 0
        run_starts = counts_to_offsets(self.times * self.count)
        slot = run_starts[np.searchsorted(self.length, length)] + np.where(
            is_invalid, 0, rank
        )
        run = np.searchsorted(run_starts, slot, "right") - 1
        sequence_in_run, local_slot = np.divmod(slot - run_starts[run], self.times[run])
        return {
            "sequence_id": pa.array(
                self.sequence[run] + sequence_in_run, mask=is_invalid
            ),
            "offset": pa.array(self.offset[run] + local_slot * length, mask=is_invalid),
        }
