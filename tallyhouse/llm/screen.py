"""A size-bounded Bloom filter that lets tasks discard most hashes before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

_BITS_PER_HASH = 128
# Capped at 16 MB. More hashes raise the false positive rate but never cause false negatives.
_MAX_BITS = 1 << 27
_SHIFTS = (0, 18, 37)


@dataclass(frozen=True)
class Screen:
    """A broadcast Bloom filter over hashes, with no false negatives and few false positives."""

    words: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame, expected_items: int) -> "Screen":
        """Build a filter from a one-column DataFrame of about ``expected_items`` unique hashes."""
        num_bits = min(
            1 << (_BITS_PER_HASH * (expected_items + 1)).bit_length(), _MAX_BITS
        )
        bit_indices = [
            shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
            for shift in _SHIFTS
        ]
        nonzero_words = (
            hashes.toDF("hash")
            .select(explode(array(*bit_indices)).alias("slot"))
            .groupBy(shiftright("slot", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(num_bits // 64, np.int64)
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(bitset))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        bitset = self.words.value
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit_indices = (hashes >> shift).view(np.int64) & (64 * len(bitset) - 1)
            matches = np.flatnonzero(
                (bitset[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            )
            hashes = hashes[matches]
            indices = indices[matches]
        return indices
