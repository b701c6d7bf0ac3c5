"""Exact co-occurrence metrics for baskets of any size, without enumerating all pairs in each basket.

Baskets are ranked by size. Pair generation skips each item's largest basket, whose contribution is computed
arithmetically or by a membership test. A basket that holds a third of the catalogue is the largest for all of
its items, so its cost is linear rather than quadratic in its size.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillflow.functions.nulls import all_not_null
from tillflow.operators.joins import lookup_join
from tillflow.operators.skew import find_hot_keys
from tillflow.session import get_shuffle_partitions
from tillflow.sources.scratch import cached, materialize

BLOCK_ITEMS = 64
ITERATIONS_PER_CHECKPOINT = 5
# Scores (16 bytes each) are broadcast for up to this many items.
MAX_BROADCAST_ITEMS = 2_000_000


class Baskets:
    """The distinct non-null items of each basket."""

    def __init__(self, df: DataFrame, basket: str, item: str):
        members = (
            df.filter(all_not_null(basket, item))
            .select(basket, item)
            .toDF("basket", "item")
            .distinct()
        )
        sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        self.members = materialize(
            lookup_join(members, sizes, "basket", "inner"), "baskets"
        )

    def count(self) -> int:
        """Return the number of non-empty baskets."""
        return self.members.select("basket").distinct().count()

    @cached_property
    def items(self) -> DataFrame:
        """Per-item statistics: number of ``baskets``, ``largest`` basket and weighted degree (``links``)."""
        per_item = self.members.groupBy("item").agg(
            F.count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
            F.sum(col("size") - 1).alias("links"),
        )
        return materialize(per_item, "basket-items")

    def repeated_pairs(self) -> DataFrame:
        """Return pairs ``item_a < item_b`` sharing two or more ``baskets``, with totals ``baskets_a``, ``baskets_b``.

        The smaller of two shared baskets cannot be either item's largest, so every such pair is found among the
        non-largest baskets. The only other basket the items can share is the smaller of their two largest.
        """
        non_largest = self._lesser_memberships()
        pairs = (
            _join_basket_items(non_largest, non_largest)
            .filter("item_a < item_b")
            .groupBy("item_a", "item_b")
            .count()
        )
        for side in "ab":
            item_stats = self.items.selectExpr(
                *[f"{name} AS {name}_{side}" for name in ("item", "baskets", "largest")]
            )
            pairs = lookup_join(pairs, item_stats, f"item_{side}", "inner")
        membership_keys = {
            "basket": least("largest_a", "largest_b")["basket"],
            "item": when(col("largest_a") <= col("largest_b"), col("item_b")).otherwise(
                col("item_a")
            ),
        }
        return (
            pairs.withColumns(membership_keys)
            .join(self.members, ["basket", "item"], "left")
            .withColumn("baskets", col("count") + isnotnull("size").cast("int"))
            .filter(col("baskets") >= 2)
            .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the ``neighbours`` that share a basket with each ``item``.

        Items in exactly the same large baskets form a group, and large baskets are processed by group, so the cost
        stays linear for any number of them with identical contents. Item pairs are enumerated only for small
        baskets, and are counted unless their groups already co-occur in a large basket.
        """
        large = self.members.filter(col("size") > BLOCK_ITEMS)
        small = self.members.filter(col("size") <= BLOCK_ITEMS)
        pairs = (
            _join_basket_items(small, small)
            .filter("item_a != item_b")
            .select("item_a", "item_b")
            .distinct()
        )
        counts = self.items.select("item", lit(0).alias("neighbours"))
        if not large.isEmpty():
            groups = _ItemGroups(large)
            pairs = groups.strangers(pairs)
            counts = counts.union(groups.neighbour_counts())
        counts = counts.union(pairs.select("item_a", lit(1)))
        return counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute the PageRank ``score`` of each ``item`` that has a neighbour, weighting edges by shared baskets.

        Edges are never materialized. Each item contributes to its baskets and receives the other items' contributions.
        Memberships stay partitioned by basket, so they are not shuffled while the scores are small enough to broadcast.
        """
        linked = self.items.filter(col("links") > 0)
        item_count = linked.count()
        uniform_score = 1 / max(item_count, 1)
        scores = linked.select("item", "links", lit(uniform_score).alias("score"))
        next_score = (1 - damping) * uniform_score + damping * F.sum(
            col("paid_in") - col("paid")
        )
        aggregations = [
            F.sum(col("size") - 1).alias("links"),
            next_score.alias("score"),
        ]

        multi_item = self.members.filter(col("size") > 1)
        hot = find_hot_keys(multi_item, "basket")
        salt = (
            lit(0)
            if hot is None
            else when(hot, pmod(xxhash64("item"), _block_count())).otherwise(0)
        )
        partition_cols = ["basket"] if hot is None else ["basket", "part"]
        with cached(
            multi_item.withColumn("part", salt)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols)
        ) as members:
            for remaining in reversed(range(iterations)):
                contribs = scores.selectExpr("item", "score / links AS paid")
                basket_contribs = lookup_join(
                    members,
                    (
                        broadcast(contribs)
                        if item_count <= MAX_BROADCAST_ITEMS
                        else contribs
                    ),
                    "item",
                )
                scores = (
                    _with_basket_totals(basket_contribs, partition_cols, hot)
                    .groupBy("item")
                    .agg(*aggregations)
                )
                if hot is not None or remaining % ITERATIONS_PER_CHECKPOINT == 0:
                    scores = materialize(scores, "scores")
        return scores.drop("links")

    def _lesser_memberships(self) -> DataFrame:
        largest = self.items.selectExpr("item", "largest.basket AS largest_basket")
        return lookup_join(self.members, largest, "item", "inner").filter(
            "basket != largest_basket AND size > 1"
        )


class _ItemGroups:
    """Items grouped by the exact set of input baskets that contain them."""

    def __init__(self, members: DataFrame):
        signature = bit_xor(xxhash64("basket"))
        largest = F.max(struct("size", "basket"))
        per_item = members.groupBy("item").agg(
            signature.alias("group"), largest.alias("largest")
        )
        self._items = materialize(per_item, "item-groups")
        grouped = lookup_join(members, self._items, "item", "inner").withColumn(
            "item", col("group")
        )
        grouped = grouped.groupBy("basket", "item", "largest").agg(
            F.count("*").alias("weight")
        )
        sizes = grouped.groupBy("basket").agg(F.count("*").alias("size"))
        self._members = materialize(
            lookup_join(grouped, sizes, "basket", "inner"), "group-baskets"
        )

        group_pairs = _join_basket_items(
            self._members.filter("basket != largest.basket"), self._members
        )
        candidates = group_pairs.selectExpr(
            "item_a AS group", "largest.basket", "item_b AS item"
        ).distinct()
        self._met_elsewhere = materialize(
            candidates.join(self._members, ["basket", "item"], "left_anti"),
            "met-groups",
        )

    def neighbour_counts(self) -> DataFrame:
        """Count each item's neighbours: the rest of its largest basket, plus items found only in its other baskets."""
        weights = self._members.filter("basket = largest.basket").select(
            "item", "weight"
        )
        extra_counts = (
            lookup_join(self._met_elsewhere, weights, "item")
            .groupBy("group")
            .agg(F.sum("weight").alias("further"))
        )
        return lookup_join(self._items, extra_counts, "group").selectExpr(
            "item", "largest.size - 1 + coalesce(further, 0)"
        )

    def strangers(self, pairs: DataFrame) -> DataFrame:
        """Return the ``(item_a, item_b)`` pairs that do not co-occur in any of the input baskets."""
        pairs = lookup_join(
            pairs,
            self._items.selectExpr("item AS item_a", "group", "largest.basket"),
            "item_a",
        )
        pairs = lookup_join(
            pairs, self._items.selectExpr("item AS item_b", "group AS item"), "item_b"
        )
        for cooccurrences, join_keys in (
            (self._members, ("basket", "item")),
            (self._met_elsewhere, ("group", "item")),
        ):
            lookup = cooccurrences.select(
                struct(*join_keys).alias("meeting"), lit(True).alias("has_met")
            )
            pairs = lookup_join(
                pairs.withColumn("meeting", struct(*join_keys)), lookup, "meeting"
            )
            pairs = pairs.filter(isnull("has_met")).drop("meeting", "has_met")
        return pairs


def _block_count() -> Column:
    return ceil(col("size") / BLOCK_ITEMS)


def _with_basket_totals(
    contribs: DataFrame, partition_cols: list[str], hot: Column | None
) -> DataFrame:
    """Add each basket's total contribution as ``paid_in``. A ``hot`` basket is salted, so its total needs a join."""
    partition_total = F.sum("paid").over(Window.partitionBy(*partition_cols))
    if hot is None:
        return contribs.withColumn("paid_in", partition_total)
    # Safe to broadcast: there are fewer hot baskets than shuffle partitions.
    hot_totals = broadcast(
        contribs.filter(hot).groupBy("basket").agg(F.sum("paid").alias("paid_in"))
    )
    return contribs.join(hot_totals, "basket", "left").withColumn(
        "paid_in", coalesce("paid_in", partition_total)
    )


def _join_basket_items(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each left ``item_a`` with each right ``item_b`` in its basket, splitting large baskets across tasks."""
    num_blocks = _block_count()
    right_blocks = right.groupBy(
        "basket", pmod(xxhash64("item"), num_blocks).alias("block")
    ).agg(collect_list("item").alias("block_items"))
    replicated = left.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    return (
        replicated.repartition(
            get_shuffle_partitions(left.sparkSession), "basket", "block"
        )
        .join(right_blocks, ["basket", "block"])
        .withColumnRenamed("item", "item_a")
        .withColumn("item_b", explode("block_items"))
    )
