"""Entity resolution: find accounts that probably belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    nullif,
    struct,
    trim,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedup import deduplicate_customers
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.similarity import find_similar_pairs
from tallyhouse.sources.scratch import materialize


def _normalize_text(column: str) -> Column:
    return nullif(lower(trim(column)), lit(""))


def find_similar_names(extract: DataFrame) -> DataFrame:
    """Return all same-city customer pairs whose names are within edit distance 2, ignoring case."""
    customers = materialize(
        deduplicate_customers(extract)
        .select(
            _normalize_text("city").alias("block"),
            _normalize_text("name").alias("text"),
            "customer_id",
        )
        .dropna(),
        "people",
    )
    name_counts = customers.groupBy("block", "text").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "block", "text", "text AS other", "0 AS distance"
    )
    name_pairs = find_similar_pairs(name_counts.drop("count")).unionByName(
        exact_matches
    )

    left_matches = lookup_join(
        customers, name_pairs, ["block", "text"], "inner", spread_by="customer_id"
    )
    customer_pairs = lookup_join(
        left_matches,
        customers.toDF("block", "other", "other_id"),
        ["block", "other"],
        "inner",
        where=expr("distance > 0 OR customer_id < other_id"),
        spread_by="customer_id",
        sample_from=customers.withColumnRenamed("text", "other"),
    )
    return customer_pairs.select(
        least("customer_id", "other_id").alias("customer_id_a"),
        greatest("customer_id", "other_id").alias("customer_id_b"),
        col("block").alias("city"),
        "distance",
    )


def find_linked_accounts(extract: DataFrame) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email, or address and city.

    Each account is linked only to the lowest account id with the same contact rather than
    pairwise, so a placeholder email shared by millions yields just one edge per account.
    """
    accounts = extract.filter("customer_id IS NOT NULL").withColumnRenamed(
        "customer_id", "node"
    )
    email = struct(_normalize_text("email").alias("contact"), lit("").alias("city"))
    address = struct(
        _normalize_text("address").alias("contact"),
        _normalize_text("city").alias("city"),
    )
    contacts = accounts.select("node", inline(array(email, address))).dropna()
    hubs = (
        contacts.groupBy("contact", "city")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub < last")
    )
    linked_contacts = lookup_join(
        contacts, hubs, ["contact", "city"], "inner", spread_by="node"
    )
    edges = linked_contacts.selectExpr("node AS a", "hub AS b")

    components = materialize(connected_components(edges), "components")
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return (
        accounts.select("node")
        .distinct()
        .join(
            lookup_join(components, clusters, ["component"], spread_by="node"),
            "node",
            "left",
        )
        .select(
            col("node").alias("customer_id"),
            coalesce("cluster_id", "node").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
