"""Compact, mergeable sketches for approximate queries over large datasets."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import MONEY

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# About 200 kB per sketch; a rank error of 0.1% is roughly seven standard deviations at this size.
_KLL_SIZE = 8192
# Four IDs per 64-bit word and six bits per ID give a false positive rate of about 0.4%.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6
_MIN_BLOOM_WORDS = 64


def build_daily_hll_sketches(
    df: DataFrame, group_col: str, date_col: str, item_col: str
) -> DataFrame:
    """Compute ``txn_count`` and a HyperLogLog ``sketch`` of the items per group and day."""
    # Hash the items first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(item_col), _HLL_LOG_REGISTERS)
    return df.groupBy(group_col, date_col).agg(
        count("*").alias("txn_count"), sketch.alias("sketch")
    )


def estimate_rolling_distinct(
    sketches: DataFrame, group_col: str, date_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows ending on each day by merging sketches."""
    date_window = Window.partitionBy(group_col).orderBy("_day_no")
    estimates = {
        name: hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(1 - n, 0))
        )
        for name, n in window_days.items()
    }
    with_day_number = sketches.withColumn("_day_no", unix_date(date_col))
    return with_day_number.withColumns(estimates).drop("sketch", "_day_no")


def estimate_amount_quantiles(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    amount_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``txn_count`` and approximate quantiles (always observed amounts) per group."""
    cents = (col(amount_col) * 100).cast("bigint")
    sketches = df.groupBy(*group_cols).agg(
        count("*").alias("txn_count"),
        kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
    )

    def estimate_quantile(rank: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (quantile_cents.cast("decimal(20,0)") / 100).cast(MONEY)

    return sketches.withColumns(
        {name: estimate_quantile(q) for name, q in quantiles.items()}
    ).drop("sketch")


def find_heavy_hitters(
    df: DataFrame, group_col: str, item_col: str, share: float
) -> DataFrame:
    """Return items making up at least ``share`` of ``group_rows``, with their ``estimated_rows``.

    The frequent-items sketch has an error of at most 3.5 / capacity of the row count. It is sized
    to keep that below ``share / 4``, so no item at ``share`` is missed and none below ``share / 2``
    is returned.
    """
    threshold = 0.75 * share
    top_k = expr(f"approx_top_k(`{item_col}`, {ceil(2 / share)}, {ceil(20 / share)})")
    return (
        df.filter(isnotnull(item_col))
        .groupBy(group_col)
        .agg(count("*").alias("group_rows"), top_k.alias("top"))
        .select(
            group_col, "group_rows", inline("top").alias(item_col, "estimated_rows")
        )
        .filter(col("estimated_rows") >= threshold * col("group_rows"))
    )


def get_bloom_word_count(id_count: int) -> int:
    """Return the number of 64-bit words a Bloom filter needs for ``id_count`` IDs."""
    return max(ceil(id_count / _IDS_PER_WORD), _MIN_BLOOM_WORDS)


def build_bloom(df: DataFrame, key: str, num_words: int) -> DataFrame:
    """Build a Bloom filter as a ``(word_no, bits)`` table, so it need not fit on a single node.

    All bits for an ID are in one word, so probing takes a single equi-join.
    """
    word_index, bit_mask = _get_bloom_position(key, num_words)
    return df.groupBy(word_index.alias("word_no")).agg(bit_or(bit_mask).alias("bits"))


def probe_bloom(
    df: DataFrame, key: str, bloom: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if the key is definitely not in the filter."""
    word_index, bit_mask = _get_bloom_position(key, num_words)
    joined = lookup_join(df.withColumn("word_no", word_index), bloom, ["word_no"])
    might_contain = col("bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined.withColumn(output_col, might_contain).drop("word_no", "bits")


def _get_bloom_position(key: str, num_words: int) -> tuple[Column, Column]:
    bit_masks = [
        expr(
            f"shiftleft(1L, CAST(shiftright(xxhash64('bits', `{key}`), {6 * n}) & 63 AS INT))"
        )
        for n in range(_BITS_PER_ID)
    ]
    return pmod(xxhash64(key), lit(num_words)), reduce(
        lambda a, b: a.bitwiseOR(b), bit_masks
    )
