"""Exact similarity self-join within edit distance 2, without comparing all pairs in a block.

When a string is split into segments, two edits affect at most two of them, and the rest appear at
nearly the same offsets in a similar string (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Each
blocking key is therefore the string with two segments removed. Three segments produce few keys,
but these are skewed when many strings share a segment, such as a common first name in a large
city; those strings are split into finer segments. The number of keys is independent of string
length, and the edit distance is computed once per candidate pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, levenshtein

from tallyhouse.functions.columns import optimization_barrier
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
_COARSE, _FINE = 3, 12
# Allowed length differences of the two removed segments (longer string minus shorter string).
_ZERO_LENGTH_DELTAS = "array((0, 0))"
_EDIT_LENGTH_DELTAS = "array((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1))"


def find_similar_pairs(texts: DataFrame, hot_key_threshold: int = 32) -> DataFrame:
    """Find similar pairs ``(block, text, other, distance)`` among distinct ``(block, text)`` rows.

    Each matching pair in a block appears once, with ``text < other``. Keys shared by more than
    ``hot_key_threshold`` strings fall back to finer segments; this affects cost, never results.
    """
    index_keys = _generate_blocking_keys(texts, _COARSE, _ZERO_LENGTH_DELTAS)
    probe_keys = _generate_blocking_keys(texts, _COARSE, _EDIT_LENGTH_DELTAS)
    hot_keys = materialize(
        index_keys.groupBy("key")
        .count()
        .filter(col("count") > hot_key_threshold)
        .select("key"),
        "common-thirds",
    )
    skewed_texts = (
        lookup_join(probe_keys, hot_keys, ["key"], "left_semi")
        .drop("key")
        .repartition(get_shuffle_partitions(texts), "block", "text")
        .distinct()
    )
    candidates = _join_candidate_pairs(
        probe_keys, lookup_join(index_keys, hot_keys, ["key"], "left_anti")
    ).union(
        _join_candidate_pairs(
            _generate_blocking_keys(skewed_texts, _FINE, _EDIT_LENGTH_DELTAS),
            _generate_blocking_keys(skewed_texts, _FINE, _ZERO_LENGTH_DELTAS),
        )
    )
    distance = optimization_barrier(levenshtein("text", "other", MAX_EDIT_DISTANCE))
    return candidates.distinct().withColumn("distance", distance).filter("distance > 0")


def _generate_blocking_keys(
    texts: DataFrame, num_segments: int, length_deltas: str
) -> DataFrame:
    """Emit a row per ``key``: a hash of the text without segments i and j, resized by a and b."""
    base_length = "(length(text) - a - b)"

    def segment_offset(index: str) -> str:
        return (
            f"CAST(CAST({base_length} AS BIGINT) * ({index}) div {num_segments} AS INT)"
        )

    prefix = f"left(text, {segment_offset('i')})"
    middle = f"substring(text, {segment_offset('i + 1')} + a + 1, {segment_offset('j')} - {segment_offset('i + 1')})"
    suffix = f"right(text, {base_length} - {segment_offset('j + 1')})"
    key_expr = (
        f"xxhash64(block, {base_length}, i, j, {prefix}, {middle}, {suffix}) AS key"
    )
    return (
        texts.selectExpr("*", f"explode(sequence(1, {num_segments - 1})) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .selectExpr("*", f"inline({length_deltas}) AS (a, b)")
        .selectExpr("block", "text", key_expr)
    )


def _join_candidate_pairs(probe_keys: DataFrame, index_keys: DataFrame) -> DataFrame:
    is_longer = expr("(length(text), text) > (length(other), other)")
    other_texts = index_keys.withColumnRenamed("text", "other")
    return lookup_join(
        probe_keys, other_texts, ["key", "block"], "inner", where=is_longer
    ).select(
        "block",
        least("text", "other").alias("text"),
        greatest("text", "other").alias("other"),
    )
