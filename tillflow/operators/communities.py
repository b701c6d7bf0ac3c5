"""Bipartite community detection by modularity-maximising label propagation (Barber and Clark, 2009).

The two sides alternately update their labels from each other. Each update is one pass over the edges, and nodes on the
same side are never compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from tillflow.operators.joins import lookup_join
from tillflow.operators.picking import first_per_key
from tillflow.sources.scratch import materialize


def with_degrees(edges: DataFrame, *node_cols: str) -> DataFrame:
    """Add ``<name>_degree`` for each column in ``node_cols``: the number of edges incident to that node."""
    result = edges
    for name in node_cols:
        result = lookup_join(
            result,
            edges.groupBy(name).agg(count("*").alias(f"{name}_degree")),
            name,
            "inner",
        )
    return result


def detect_communities(
    edges: DataFrame, member_col: str, item_col: str, iterations: int
) -> DataFrame:
    """Return the ``degree`` and ``community`` of each member, given distinct edges annotated by ``with_degrees``.

    Every item starts in its own community.
    """
    edge_count = edges.count()
    items = edges.selectExpr(
        item_col, f"{item_col}_degree AS degree", f"{item_col} AS community"
    ).distinct()
    members = _reassign_communities(edges, edge_count, member_col, items)
    for _ in range(iterations):
        members = _reassign_communities(
            edges,
            edge_count,
            member_col,
            _reassign_communities(edges, edge_count, item_col, members),
        )
    return members


def _reassign_communities(
    edges: DataFrame, edge_count: int, node_col: str, neighbours: DataFrame
) -> DataFrame:
    """Assign each node to the community of ``neighbours`` where its edge count most exceeds that expected by chance.

    Subtracting the expected count stops the community of a hub, linked to nearly every node, from absorbing the rest.
    """
    volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
    label_counts = (
        lookup_join(edges, neighbours.drop("degree"), neighbours.columns[0], "inner")
        .groupBy(node_col, col(f"{node_col}_degree").alias("degree"), "community")
        .count()
    )
    modularity_loss = col("volume") / edge_count * col("degree") - col("count")
    sort_order = [modularity_loss, xxhash64("community"), "community"]
    assignments = first_per_key(
        lookup_join(label_counts, volumes, "community", "inner"), [node_col], sort_order
    )
    return materialize(
        assignments.select(node_col, "degree", "community"), "communities"
    )
