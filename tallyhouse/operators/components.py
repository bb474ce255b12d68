"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node picks as its leader the node with the lowest hash among itself and its
neighbours, and the graph is contracted to the edges between leaders. Each iteration removes a
constant fraction of the nodes in expectation, so even long chains converge in O(log n) iterations,
each on a smaller graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another node by an edge ``(a, b)``.

    Each component is identified by one of its nodes, chosen deterministically.
    """
    edges = _canonicalize_edges(edges)
    leader_mappings = []
    for seed in count():
        if edges.isEmpty():
            break
        direct_leaders = _select_leaders(edges, seed)
        # Pointer jumping to the leader's leader roughly halves the number of iterations.
        leaders = materialize(
            _relabel_nodes(direct_leaders, "leader", direct_leaders), "leaders"
        )
        leader_mappings.append(leaders)
        edges = _canonicalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    )
    for leaders in reversed(leader_mappings):
        components = _relabel_nodes(leaders, "leader", components)
    return components.withColumnRenamed("leader", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.filter("a <> b").select(*endpoints).distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("leader")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_endpoints).alias("bid")
    )
    return candidates.groupBy("node").agg(F.min("bid")["leader"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if any. ``df`` must have two columns."""
    (other_column,) = set(df.columns) - {column}
    joined = lookup_join(
        df, leaders.toDF(column, "_next"), [column], spread_by=other_column
    )
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
