"""Encoding and compression options for Parquet writes."""

# Parquet would build a dictionary for these columns in every file, then fall back to plain encoding.
HIGH_CARDINALITY_COLUMNS = ("transaction_id", "event_timestamp", "customer_sk")

# IDs make up most of a transaction's size. Zstandard compresses random hex by half; Snappy cannot.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
} | {
    f"parquet.enable.dictionary#{column}": False for column in HIGH_CARDINALITY_COLUMNS
}
