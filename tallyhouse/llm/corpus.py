"""Helpers for reading corpus tables, resolving tokenizer paths and building row keys."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, struct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory on any file system that Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def row_key(checksum: Column | None = None) -> Column:
    """Build ``row_key`` from the id and the text's CRC-32, to disambiguate null or duplicate ids."""
    if checksum is None:
        checksum = crc32(coalesce(col("text").cast("string"), lit("")))
    return concat_ws(":", col("doc_id").cast("long"), checksum).alias("row_key")


def wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key(), struct("*").alias("row"))
