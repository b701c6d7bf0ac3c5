"""Link counts and connected components from the tiles of a similarity join, without materializing the pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillflow.llm.rows import checkpoint_to_storage
from tillflow.operators.joins import lookup_join

LINK_STATS_SCHEMA = "id long, n_links long, root long"
EDGES_PER_TASK = 1_000_000


class LinkStats:
    """Per-row link counts and union-find components for one tile. Each row represents ``copies`` records."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._leader = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record a link for each pair of row indices. Each unordered pair must be added at most once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        parent = self._leader
        while (unmerged := parent[left] != parent[right]).any():
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent[:] = parent[parent]

    def table(self) -> pa.Table:
        """Return each row's id, its link count and the minimum id in its component."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._leader, self._ids)
        return pa.table(
            {"id": self._ids, "n_links": self._links, "root": min_ids[self._leader]}
        )

    def linked(self) -> pa.Table:
        """Return the rows of ``table`` that have at least one link."""
        return self.table().filter(self._links > 0)


def with_components(records: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``records`` by aggregating the ``link_stats`` of all tiles.

    Each record has a ``representative``, the minimum id among its ``copies``. Copies count as linked to each other.
    """
    link_counts = link_stats.groupBy(col("id").alias("representative")).agg(
        F.sum("n_links").alias("n_links")
    )
    components = find_component_roots(link_stats.select("id", "root")).toDF(
        "representative", "component_id"
    )
    joined = lookup_join(
        records,
        link_counts.join(components, "representative", "left"),
        "representative",
    )
    return joined.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
            "component_id": coalesce("component_id", "representative"),
        }
    )


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(id, root)`` for each non-root id of a two-column edge list; ``root`` is its component's minimum id.

    Each task contracts a bounded partition of the edges into stars, then a join points every id at its root's root
    (pointer jumping). This repeats until only stars remain. Edges are partitioned by their larger endpoint, so a huge
    component is never collected in a single task.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS root")
    )
    while True:
        num_tasks = edges.count() // edges_per_task + 1
        partition_key = pmod(xxhash64("id"), num_tasks).alias("share")
        stars = (
            edges.select("*", partition_key)
            .groupBy("share")
            .applyInArrow(_contract_to_stars, "id long, root long")
        )
        stars = checkpoint_to_storage(stars, "stars")
        if num_tasks == 1:
            return stars
        parents = stars.groupBy("id").agg(
            F.min("root").alias("next"), F.max("root").alias("other")
        )
        joined = checkpoint_to_storage(
            lookup_join(
                stars, parents.selectExpr("id AS root", "next"), "root"
            ).distinct(),
            "roots",
        )
        edges = joined.select("id", coalesce("next", "root").alias("root"))
        if (
            joined.filter("next IS NOT NULL").isEmpty()
            and parents.filter("next != other").isEmpty()
        ):
            return edges


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        np.concatenate([edges["id"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    stats = LinkStats(ids, np.ones(len(ids), np.int64))
    stats.add(*np.split(endpoints, 2))
    stars = stats.table().select(["id", "root"])
    return stars.filter(ids != stars["root"].to_numpy())


def iter_chunk_pairs(
    left_rows: int | None, total_rows: int, chunk_size: int
) -> Iterator[tuple[slice, slice]]:
    """Split a tile into pairs of chunks of at most ``chunk_size`` rows each.

    The first ``left_rows`` of its ``total_rows`` are compared with the rest. If ``left_rows`` is None, the tile is on
    the diagonal (a self-join), and each chunk is paired with itself and with every later chunk.
    """
    left_end = total_rows if left_rows is None else left_rows
    for i in range(0, left_end, chunk_size):
        for j in range(i if left_rows is None else left_rows, total_rows, chunk_size):
            yield slice(i, min(i + chunk_size, left_end)), slice(
                j, min(j + chunk_size, total_rows)
            )


def matching_pair_indices(
    match_mask: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the matching pairs of two chunks, excluding self-pairs and mirrored duplicates."""
    left_idx, right_idx = np.divmod(np.flatnonzero(match_mask), match_mask.shape[1])
    left_idx = left_idx + left.start
    right_idx = right_idx + right.start
    return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]
