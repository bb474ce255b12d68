"""Deterministic deduplication by key, independent of row order and repeated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number, struct

from tallyhouse.operators.sieve import prefilter_duplicates
from tallyhouse.schemas import CUSTOMER

# Duplicate transactions are ranked by latest event time, then by latest delivery. The remaining
# columns are tie-breakers.
_RECENCY_COLUMNS = (
    "event_timestamp",
    "source_day",
    "amount",
    "customer_id",
    "currency",
    "transaction_type",
    "merchant_category",
    "event_date",
    "channel",
    "batch_id",
)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_cols`` descending with nulls last.

    Spark applies the top-1 limit both before and after the shuffle, so even a heavily skewed key
    shuffles only one row per map task.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(column) for column in order_cols])
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_recency_columns(transactions: DataFrame) -> list[str]:
    """Return the columns used to rank duplicates, limited to those present in this feed."""
    available_cols = set(transactions.columns)
    return [column for column in _RECENCY_COLUMNS if column in available_cols]


def get_latest_transactions(
    transactions: DataFrame, ids_from: DataFrame | None = None
) -> DataFrame:
    """Return the latest record for each transaction across all deliveries.

    If given, ``ids_from`` must have a row for every input row, and may have more. Only transactions
    whose ids are duplicated in it are then shuffled, at the cost of reading ``transactions`` twice.
    """
    if ids_from is None:
        return deduplicate_by_key(
            transactions, ["transaction_id"], get_recency_columns(transactions)
        )
    duplicate_candidates, unique_rows = prefilter_duplicates(transactions, ids_from)
    return unique_rows.unionByName(get_latest_transactions(duplicate_candidates))


def get_latest_with_copy_count(transactions: DataFrame) -> DataFrame:
    """Like :func:`get_latest_transactions`, but add the input row count per id as ``copies``."""
    order_cols = get_recency_columns(transactions)
    other_cols = [
        column
        for column in transactions.columns
        if column not in ("transaction_id", *order_cols)
    ]
    latest = F.max(struct(*order_cols, *other_cols)).alias("latest")
    aggregated = transactions.groupBy("transaction_id").agg(
        latest, count("*").alias("copies")
    )
    return aggregated.select("transaction_id", "latest.*", "copies").select(
        *transactions.columns, "copies"
    )


def deduplicate_customers(extract: DataFrame) -> DataFrame:
    """Keep one whole record per customer id: the one that sorts highest, as extracts are unordered."""
    customers = extract.filter("customer_id IS NOT NULL").select(*CUSTOMER.names)
    return deduplicate_by_key(customers, ["customer_id"], CUSTOMER.names[1:])


def get_latest_changes(
    changes: DataFrame, per: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return the latest change record for each ``per`` key, by default for each customer."""
    order_cols = ["change_date", "change_id", *CUSTOMER.names[1:]]
    return deduplicate_by_key(
        changes.filter("customer_id IS NOT NULL"), per, order_cols
    )
