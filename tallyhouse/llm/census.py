"""Corpus-wide aggregation for every hash in every block, shuffling only a few bytes per hash.

This is a group-by and a join back, on packed rows. Each block pre-aggregates its values, so even a
hot key is shuffled only once per block. A block sends each bucket one row of sorted 32-bit keys;
the bucket aggregates the values by key and responds with one byte per key.

About one hash in five thousand has a key collision and is aggregated with another. Operators only
use the responses in ways where a collision costs extra work but does not change the output.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import counts_to_offsets, run_offsets
from tallyhouse.llm.tasks import Columns, map_groups, pack_binary, unpack_binary

REQUEST_SCHEMA = "bucket int, low binary, high binary, values binary"

# The high byte of sorted keys changes slowly, so it compresses well as a separate column.
_KEY_DTYPE = np.dtype([("low", "V3"), ("high", "u1")])


def add_counts(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each group of counts, saturating at the uint32 maximum."""
    totals = np.add.reduceat(values, starts, dtype=np.int64)
    return np.minimum(totals, np.iinfo(np.uint32).max)


@dataclass(frozen=True)
class GlobalKeyAggregator:
    """Aggregates values by hash key across all blocks.

    ``combine`` reduces groups of 32-bit values, given their start offsets, and must be associative.
    ``judge`` maps each key's corpus-wide aggregate to a result from 0 to 255.
    """

    buckets: int
    judge: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = add_counts

    def ask(self, hashes: np.ndarray, values: np.ndarray | None = None) -> Columns:
        """Build a block's ``REQUEST_SCHEMA`` rows. Without ``values``, each hash counts as one."""
        order, group_offsets, keys = _grouped(self._keys(hashes))
        values = np.ones(len(order), np.uint32) if values is None else values[order]
        row_offsets = run_offsets(keys >> 32)
        key_parts = keys.astype("<u4").view(_KEY_DTYPE)
        return {
            "bucket": keys[row_offsets[:-1]] >> 32,
            "low": pack_binary(key_parts["low"], row_offsets),
            "high": pack_binary(key_parts["high"], row_offsets),
            "values": pack_binary(
                self.combine(values, group_offsets[:-1]).astype("<u4"), row_offsets
            ),
        }

    def settle(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate all requests by bucket and return the responses to join back to the blocks."""
        response_schema = "block int, bucket int, answers binary"
        return map_groups(requests_df, ["bucket"], self._settle_bucket, response_schema)

    def answers(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the result for each hash in a block. Pass the same hashes as to :meth:`ask`."""
        order, group_offsets, _ = _grouped(self._keys(hashes))
        return _spread(
            unpack_binary(responses.sort_by("bucket")["answers"], np.uint8),
            order,
            group_offsets,
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        bucket = ((hashes >> 32) * np.uint64(self.buckets)) >> 32
        return (bucket << 32) | (hashes & np.uint64(0xFFFFFFFF))

    def _settle_bucket(self, requests: pa.Table) -> Columns:
        row_offsets = counts_to_offsets(pc.binary_length(requests["high"]).to_numpy())
        keys = np.empty(row_offsets[-1], _KEY_DTYPE)
        for field in _KEY_DTYPE.names:
            keys[field] = unpack_binary(requests[field], _KEY_DTYPE[field])
        order, group_offsets, _ = _grouped(keys.view("<u4"))
        aggregates = self.combine(
            unpack_binary(requests["values"], "<u4")[order], group_offsets[:-1]
        )
        results = pack_binary(
            _spread(self.judge(aggregates), order, group_offsets), row_offsets
        )
        return {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "answers": results,
        }


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group_offsets = run_offsets(sorted_keys)
    return order, group_offsets, sorted_keys[group_offsets[:-1]]


def _spread(
    group_results: np.ndarray, order: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    results = np.empty(len(order), np.uint8)
    results[order] = np.repeat(group_results, np.diff(group_offsets))
    return results
