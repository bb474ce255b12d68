"""Build facts by enriching clean transactions with load-time customer attributes and USD amounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct

from tallyhouse.operators.dedup import get_latest_transactions, deduplicate_customers
from tallyhouse.operators.fx import convert_at_booking_rates
from tallyhouse.operators.joins import join_by_customer
from tallyhouse.schemas import FACT

# Maps each denormalized customer attribute to its column name in the fact table.
DENORMALIZED_ATTRIBUTES = {
    "name": "customer_name",
    "country": "customer_country",
    "tier": "customer_tier",
}


def customer_attributes(extract: DataFrame) -> DataFrame:
    """Return the denormalized attributes, with one row per customer to prevent join fan-out."""
    customers = deduplicate_customers(extract).select(
        "customer_id", *DENORMALIZED_ATTRIBUTES
    )
    return customers.withColumnsRenamed(DENORMALIZED_ATTRIBUTES)


def enrich(
    transactions: DataFrame, extract: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add the customer attributes (null for unknown customers) and ``amount_usd``."""
    return convert_at_booking_rates(
        join_by_customer(transactions, customer_attributes(extract), sample_from)
    )


def to_facts(
    transactions: DataFrame,
    extract: DataFrame,
    *passthrough_cols: str,
    sample_from: DataFrame | None = None,
    ids_from: DataFrame | None = None,
) -> DataFrame:
    """Build a fact row from the latest record of each transaction, appending ``passthrough_cols``.

    ``sample_from`` is sampled to detect skewed customer keys; pass the raw rows to avoid rerunning
    validation. ``ids_from`` is used to find duplicate ids, as in :func:`get_latest_transactions`.
    """
    sample_source = transactions if sample_from is None else sample_from
    return enrich(
        get_latest_transactions(transactions, ids_from), extract, sample_source
    ).select(*FACT.names, *passthrough_cols)


def with_fresh_attributes(facts: DataFrame, extract: DataFrame) -> DataFrame:
    """Refresh the denormalized attributes from a newer extract and add a ``changed`` flag.

    Facts whose customer is missing from the extract keep their existing values.
    """
    attribute_names = list(DENORMALIZED_ATTRIBUTES.values())
    attributes = struct(*attribute_names)
    customers = customer_attributes(extract).select(
        "customer_id", attributes.alias("_fresh")
    )
    latest = coalesce("_fresh", attributes)
    updates = {name: latest[name] for name in attribute_names} | {
        "changed": ~latest.eqNullSafe(attributes)
    }
    return join_by_customer(facts, customers).withColumns(updates).drop("_fresh")
