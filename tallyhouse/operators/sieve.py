"""Bitmap prefilters that reduce shuffle size when only a few rows can match.

The target keys are hashed into a fixed-size bitmap. A row whose bit is unset cannot match and
skips the shuffle. The remaining rows are candidates, to be checked by an exact join or window.
False positives from a saturated bitmap therefore enlarge the shuffle but never change the result.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# 2 ** 20 words of 64 bits. The false positive rate is 1.5% at 1M keys and 14% at 10M keys.
_WORD_BITS = 20
_ID_COLUMN = "transaction_id"


class PrefilterResult(NamedTuple):
    """A split with each input row in exactly one DataFrame. Each DataFrame rescans the input."""

    candidates: DataFrame
    others: DataFrame


def prefilter_by_keys(
    rows: DataFrame, target_keys: DataFrame, key: str = _ID_COLUMN
) -> PrefilterResult:
    """Split ``rows`` so the candidates include every null-safe ``key`` match in ``target_keys``."""
    cast_keys = target_keys.select(
        col(key).try_cast(rows.schema[key].dataType).alias(key)
    )
    return _split_by_bitmap(rows, _hashes(cast_keys, key), key)


def prefilter_duplicates(
    rows: DataFrame, reference: DataFrame, key: str = _ID_COLUMN
) -> PrefilterResult:
    """Split ``rows`` so the candidates include all whose ``key`` is duplicated in ``reference``."""
    return _split_by_bitmap(
        rows, _hashes(reference, key).groupBy("hash").count().filter("count > 1"), key
    )


def overlap(
    left: DataFrame, right: DataFrame, key: str = _ID_COLUMN
) -> tuple[DataFrame, DataFrame]:
    """Filter two large DataFrames to rows whose ``key`` may be in both, shuffling only hashes."""
    tagged_hashes = (
        _hashes(left, key)
        .withColumn("side", lit(1))
        .union(_hashes(right, key).withColumn("side", lit(2)))
    )
    shared_hashes = (
        tagged_hashes.groupBy("hash")
        .agg(bit_or("side").alias("sides"))
        .filter("sides = 3")
    )
    return (
        _split_by_bitmap(left, shared_hashes, key).candidates,
        _split_by_bitmap(right, shared_hashes, key).candidates,
    )


def _hashes(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(xxhash64(key).alias("hash"))


def _split_by_bitmap(rows: DataFrame, hashes: DataFrame, key: str) -> PrefilterResult:
    word_index, bit_mask = _get_bitmap_position(col("hash"))
    # Safe to broadcast: at most one row per word, regardless of the number of keys.
    bitmap = broadcast(
        hashes.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    word_index, bit_mask = _get_bitmap_position(xxhash64(key))
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return PrefilterResult(
        *(rows.join(bitmap, is_bit_set, how) for how in ("left_semi", "left_anti"))
    )


def _get_bitmap_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(key_hash, 64 - _WORD_BITS), bit_mask
