"""Running aggregates and exact quantiles within groups of any size.

A window processes each group in a single task, and one customer may account for a third of the
table. These operators return the same results while splitting large groups across many tasks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.columns import (
    any_of,
    optimization_barrier,
    deterministic_uniform,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Range boundaries sampled per shuffle partition, and a hard limit to cap their broadcast size.
_BOUNDARIES_PER_PARTITION = 16
_MAX_BOUNDARIES = 1 << 17
# A group with fewer sampled boundaries is a small fraction of one partition and is not split.
_MIN_BOUNDARIES_TO_SPLIT = 4


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row in its group.

    For the first row, ``sums`` are zero and ``maxima`` are null. The maximum of a struct that
    starts with the ordering columns is the previous row, so this can also replace ``lag``.
    ``order_by`` sorts ascending with nulls first and must be unique within a group.

    Large groups are range-partitioned into blocks. A window runs within each block, and aggregates
    of earlier blocks are joined in from a small offset table. The rows are shuffled once. Range
    boundaries are computed eagerly, and the offset table is skipped if no group is large.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    sort_cols = {
        f"_order_{i}": F.col(col) if isinstance(col, str) else col
        for i, col in enumerate(order_by)
    }
    df = df.withColumns(sort_cols | sums | maxima)
    block_keys = [*keys, "_block"]

    def aggregate_preceding(
        partition_cols: Sequence[Column | str], order_cols: Sequence[str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(frame) for name, agg_func in agg_funcs.items()
        }

    boundaries = _sample_range_boundaries(df, keys, list(sort_cols))
    if boundaries is None:
        running_df = df.withColumns(
            aggregate_preceding([xxhash64(*keys), *keys], list(sort_cols))
        )
        return running_df.withColumns({name: zeroifnull(name) for name in sums}).drop(
            *sort_cols
        )

    blocks = _assign_blocks(df, boundaries, keys, list(sort_cols))
    block_offsets = (
        blocks.filter("_is_split")
        .groupBy(*block_keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .withColumns(aggregate_preceding(keys, ["_block"]))
        .select(*block_keys, struct(*agg_funcs).alias("_carried"))
    )
    partial_df = blocks.withColumns(
        aggregate_preceding([xxhash64(*block_keys), *block_keys], list(sort_cols))
    )
    final_aggs = {
        name: zeroifnull(name) + zeroifnull(f"_carried.{name}") for name in sums
    }
    final_aggs |= {name: greatest(name, f"_carried.{name}") for name in maxima}
    # Safe to broadcast: one row per block of a split group, fewer than 2 * _MAX_BOUNDARIES in all.
    return (
        lookup_join(partial_df, broadcast(block_offsets), block_keys)
        .withColumns(final_aggs)
        .drop("_block", "_is_split", "_carried", *sort_cols)
    )


def _get_max_boundaries(df: DataFrame) -> int:
    return (
        min(2 * _BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df), _MAX_BOUNDARIES)
        - 1
    )


def _sample_range_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Return each large group's sorted ``_cuts`` as a local table, or None if no group is large.

    Boundaries are rows sampled by hash, so they follow the data distribution, even within one
    timestamp. They affect only the partitioning, never the result. The rows are counted first;
    otherwise every task would send a full set of candidates to the task that applies the limit.
    """
    fraction = df.agg(
        try_divide(lit(_get_max_boundaries(df) / 2), F.count("*"))
    ).scalar()
    random_value = deterministic_uniform(*keys, *order_by)
    sort_key = struct(*order_by)
    boundaries = (
        df.select(random_value.alias("_draw"), *keys, sort_key.alias("_position"))
        .filter(F.col("_draw") < fraction)
        .orderBy("_draw", *keys, "_position")
        .limit(_get_max_boundaries(df))
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
        .filter(size("_cuts") >= _MIN_BOUNDARIES_TO_SPLIT)
    )
    arrow_table = boundaries.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, boundaries.schema)
        if len(arrow_table)
        else None
    )


def _assign_blocks(
    df: DataFrame, boundaries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_block`` (the number of boundaries preceding a row in its group) and ``_is_split``."""
    keyed_df = df.withColumn("_position", struct(*order_by))
    search_df = lookup_join(keyed_df, broadcast(boundaries), keys).withColumn(
        "_block", lit(0)
    )
    # Binary search, unrolled so that it stays in generated code. Catalyst would inline each step
    # into the next, tripling the expression size, so insert optimization barriers periodically.
    for power in reversed(range(_get_max_boundaries(df).bit_length())):
        step = 1 << power
        probe_sql = (
            f"IF(get(_cuts, _block + {step - 1}) < _position, _block + {step}, _block)"
        )
        block = expr(probe_sql)
        search_df = search_df.withColumn(
            "_block", block if power % 4 else optimization_barrier(block)
        )
    return search_df.withColumn("_is_split", isnotnull("_cuts")).drop(
        "_cuts", "_position"
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bucket: Column,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's size, ``group_rows``, and value at rank ``ceil(q * group_rows)`` per q.

    ``bucket`` must be a coarse, non-decreasing function of ``value``. A histogram identifies the
    bucket containing each rank, and only the distinct values in those few buckets are sorted.
    """
    bucket_keys = [*keys, "_bucket"]
    values_df = df.select(*keys, bucket.alias("_bucket"), value.alias("_value"))
    count = F.col("count")

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        return (
            F.sum(count).over(Window.partitionBy(*partition_cols).orderBy(order_col))
            - count
        )

    def get_rank(q: Fraction) -> Column:
        return expr(
            f"(group_rows * {q.numerator} + {q.denominator - 1}) div {q.denominator}"
        )

    quantile_buckets = (
        values_df.groupBy(*bucket_keys)
        .count()
        .withColumn("group_rows", F.sum(count).over(Window.partitionBy(*keys)))
        .withColumn("_before", count_preceding_rows(keys, "_bucket"))
        .withColumns(
            {name: get_rank(q) - F.col("_before") for name, q in quantiles.items()}
        )
        .filter(any_of(F.col(name).between(1, count) for name in quantiles))
        .drop("count", "_before")
    )
    candidates = (
        lookup_join(
            values_df,
            materialize(quantile_buckets, "quantile-buckets"),
            bucket_keys,
            "inner",
        )
        .groupBy(*quantile_buckets.columns, "_value")
        .count()
        .withColumn("_before", count_preceding_rows(bucket_keys, "_value"))
    )
    quantile_aggs = [
        F.min(when((F.col(name) - F.col("_before")).between(1, count), F.col("_value")))
        for name in quantiles
    ]
    result_df = candidates.groupBy(*keys, "group_rows").agg(*quantile_aggs)
    return materialize(result_df.toDF(*keys, "group_rows", *quantiles), "quantiles")
