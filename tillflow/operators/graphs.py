"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillflow.operators.joins import lookup_join
from tillflow.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node in a two-column edge list.

    Each step relabels every node with the lowest-hash node among itself and its neighbours, and updates the edges
    accordingly. This removes a constant fraction of the nodes on average, so even a long chain needs only
    a logarithmic number of steps. High-degree nodes only pass through aggregations and splittable joins.
    """
    remaining = _deduplicate_edges(edges.toDF("a", "b"))
    label_history = []
    while not remaining.isEmpty():
        labels = materialize(
            _relabel_nodes(remaining, step=len(label_history)), "contraction"
        )
        label_history.append(labels)
        for endpoint in "ab":
            relabelled = lookup_join(
                remaining, labels.withColumnRenamed("node", endpoint), endpoint, "inner"
            )
            remaining = relabelled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        remaining = _deduplicate_edges(remaining)

    components = remaining.toDF("node", "component")
    for labels in reversed(label_history):
        resolved = lookup_join(
            labels, components.toDF("component", "final"), "component"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "edges")


def _relabel_nodes(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return struct(
            xxhash64(lit(step), node_col).alias("hash"), col(node_col).alias("name")
        )

    min_neighbour = F.min(hash_node("neighbour"))
    representative = least(min_neighbour, hash_node("node"))
    if step % 2:
        # Giving every leaf its neighbour's label merges them at once, whereas hashing would only halve them. This is
        # limited to alternate steps, or the endpoints of an isolated edge would swap labels forever.
        representative = when(count("*") == 1, min_neighbour).otherwise(representative)
    bidirectional = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return bidirectional.groupBy("node").agg(representative["name"].alias("component"))
