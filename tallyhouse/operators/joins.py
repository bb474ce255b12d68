"""Skew-aware joins for operators where one key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    trunc,
    try_element_at,
    xxhash64,
)

from tallyhouse.functions.columns import optimization_barrier, deterministic_uniform
from tallyhouse.operators.sizing import (
    is_broadcastable,
    get_shuffle_partitions,
    source_bytes,
)

# A key that would fill at least half a partition is salted in proportion to its share of a sample.
# The total number of salts across all keys is therefore bounded by this many per partition.
_SAMPLE_FRACTION = 0.02
_SALTS_PER_PARTITION = 32
# Use a shuffle hash join, which avoids a sort, up to this much lookup data per partition.
_HASH_JOIN_BYTES = 128 * 1024 * 1024


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    spread_by: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    No broadcast hint is set: Spark broadcasts the lookup table if it is under the threshold.
    For larger tables, hot keys are salted by the ``spread_by`` column, and only the lookup rows
    for those keys are replicated. Hot keys are detected by sampling ``df``, or ``sample_from`` if
    similar data is cheaper to read. The choice of hot keys never affects the result.

    ``how`` is ``inner`` or a left join type; ``where`` is an extra join condition on both sides.
    """
    if (
        spread_by is None
        or df.isStreaming
        or is_broadcastable(lookup_df)
        or is_broadcastable(df)
    ):
        return _null_safe_join(df, lookup_df, keys, how, where)

    num_partitions = get_shuffle_partitions(df)
    salt_map = _build_salt_map(
        df if sample_from is None else sample_from, keys, spread_by
    )
    num_salts = coalesce(try_element_at(salt_map, xxhash64(*keys)), lit(1))
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if source_bytes(lookup_df) / num_partitions <= _HASH_JOIN_BYTES:
        replicated_df = replicated_df.hint("shuffle_hash")
    return _null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how, where).drop(
        "_salt"
    )


def join_by_customer(
    transactions: DataFrame, lookup_df: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Left-join transactions on ``customer_id`` with :func:`lookup_join`, salting hot keys."""
    return lookup_join(
        transactions,
        lookup_df,
        ["customer_id"],
        spread_by="transaction_id",
        sample_from=sample_from,
    )


def range_join_by_customer(
    transactions: DataFrame,
    periods: DataFrame,
    start_col: str,
    end_col: str,
    date_col: str = "event_date",
) -> DataFrame:
    """Left-join each transaction to its customer's period containing ``date_col`` (inclusive).

    A customer's periods must not overlap. The month is part of the join key, so each row is
    compared with at most 31 periods, regardless of how many its customer has.
    """
    month = trunc(date_col, "month")
    start = col(start_col)
    end = col(end_col)
    overlapping_months = F.filter(
        "_months", lambda m: m.between(trunc(start, "month"), end)
    )
    monthly_periods = (
        periods.withColumn("_months", transactions.agg(collect_set(month)).scalar())
        .withColumn("_month", explode(overlapping_months))
        .drop("_months")
    )
    return lookup_join(
        transactions.withColumn("_month", month),
        monthly_periods,
        ["customer_id", "_month"],
        where=col(date_col).between(start, end),
        spread_by="transaction_id",
    ).drop("_month")


def _build_salt_map(df: DataFrame, keys: Sequence[str], spread_by: str) -> Column:
    """Build a deterministic map from each hot key's hash to its number of salts."""
    sample_df = df.filter(deterministic_uniform(spread_by) < _SAMPLE_FRACTION)
    counts = sample_df.groupBy(xxhash64(*keys).alias("key")).count()
    task_load = (
        col("count") * get_shuffle_partitions(df) / counts.agg(F.sum("count")).scalar()
    )
    num_salts = ceil(col("tasks") * _SALTS_PER_PARTITION).cast("int")
    hot_keys = counts.withColumn("tasks", optimization_barrier(task_load)).filter(
        "tasks >= 0.5"
    )
    return hot_keys.agg(map_from_entries(array_agg(struct("key", num_salts)))).scalar()


def _null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_entry_{key}" for key in keys}
    # AQE splits a skewed partition only if both sides come directly from a shuffle, but a lookup
    # table just deduplicated on these keys would reuse its partitioning. Adding the hash as a
    # join key forces that shuffle, and speeds up sorting when all ids share a prefix.
    conditions = [xxhash64(*keys) == xxhash64(*aliases.values())]
    conditions += [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
