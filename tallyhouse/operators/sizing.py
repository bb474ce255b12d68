"""Size estimates from session config and query plan statistics. No Spark jobs are triggered."""

from pyspark.sql import DataFrame

# Approximate ratio of shuffle size to compressed file size.
_SIZE_EXPANSION_FACTOR = 4
# The size that Spark reports for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def source_bytes(df: DataFrame) -> int:
    """Estimate the total uncompressed size of the DataFrame's sources, including all columns."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return _SIZE_EXPANSION_FACTOR * sum(map(int, sizes))


def is_known_to_exceed(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether all sources have statistics and :func:`source_bytes` exceeds the threshold."""
    return threshold_bytes < source_bytes(df) < _UNKNOWN_BYTES


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within the session's broadcast threshold.

    Spark greatly overestimates the size after a join, so the source size is used if it is smaller.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        min(estimated_bytes, source_bytes(df)) <= sql_conf.autoBroadcastJoinThreshold()
    )
