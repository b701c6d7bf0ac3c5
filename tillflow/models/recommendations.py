"""Next-purchase recommendations using community-based collaborative filtering.

Buyers are grouped into communities by the SKUs they share. A buyer's score for a SKU is the fraction of their
community who bought it, smoothed by adding one average buyer, so global popularity breaks ties and covers SKUs that
nobody in the community bought. Every SKU therefore has a score, and the top unpurchased SKUs are computed exactly.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    least,
    lit,
    sequence,
    try_divide,
)

from tillflow.functions.nulls import all_not_null
from tillflow.models.learned import ModelResult
from tillflow.operators.communities import detect_communities, with_degrees
from tillflow.operators.joins import lookup_join
from tillflow.operators.picking import top_per_key
from tillflow.operators.running import with_row_number
from tillflow.sources.scratch import materialize

ITERATIONS = 3
# Each buyer's candidate ranks are exploded in chunks of this size, so that a heavy buyer cannot skew one task.
STRAND_LENGTH = 1000


def recommend(pairs: DataFrame, cut: datetime.date, count: int = 10) -> ModelResult:
    """Recommend ``count`` unpurchased SKUs to each buyer, training on the orders before ``cut``.

    The summary reports how many buyers later ordered a recommended SKU.
    """
    flagged = pairs.select("user_id", "sku_id", (col("dt") < cut).alias("known"))
    purchases = materialize(
        flagged.filter(all_not_null("user_id", "sku_id")).distinct(), "purchases"
    )
    history = materialize(
        with_degrees(purchases.filter("known"), "user_id", "sku_id"), "purchase-history"
    )
    members = detect_communities(history, "user_id", "sku_id", ITERATIONS)

    candidates = _top_candidate_scores(history, members, count).join(
        history, ["user_id", "sku_id"], "left_anti"
    )
    top_skus = top_per_key(candidates, ["user_id"], [desc("score"), "sku_id"], count)
    recommended = materialize(
        top_skus.select("user_id", "place", "sku_id", "score"), "recommendations"
    )
    return ModelResult(
        recommended, hit_rate(recommended, purchases.filter("NOT known"))
    )


def hit_rate(recommended: DataFrame, later_purchases: DataFrame) -> DataFrame:
    """Return the number of ``users``, and the number and fraction of them who later bought a recommended SKU."""
    purchased = later_purchases.select("user_id", "sku_id", lit(True).alias("taken"))
    return (
        recommended.join(purchased, ["user_id", "sku_id"], "left")
        .groupBy("user_id")
        .agg(F.max("taken").alias("hit"))
        .agg(F.count("*").alias("users"), F.count("hit").alias("hits"))
        .withColumn("hit_rate", try_divide("hits", "users"))
    )


def _top_candidate_scores(
    history: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    """Score the top n + ``count`` SKUs for a buyer who purchased n, which always include the top unpurchased ones.

    Candidates come from the ranking of the buyer's community, falling back to the global ranking if it is too short.
    """
    popularity = first("sku_id_degree") / (members.count() + 1)
    per_community = lookup_join(history, members, "user_id", "inner").groupBy(
        "community", "sku_id"
    )
    community_skus = materialize(
        per_community.agg((F.count("*") + popularity).alias("buyers")),
        "community-purchases",
    )
    global_skus = history.groupBy("sku_id").agg(popularity.alias("buyers"))

    sizes = members.groupBy("community").agg(F.count("*").alias("members"))
    sku_counts = community_skus.groupBy("community").agg(
        F.count("*").alias("chart_length")
    )
    buyers = lookup_join(
        members, sizes.join(sku_counts, "community"), "community", "inner"
    )
    ranks = _explode_ranks(buyers.withColumn("needed", col("degree") + count))
    from_community = ranks.join(
        _rank_by_popularity(community_skus, "community"), ["community", "place"]
    )
    from_global = lookup_join(
        ranks.filter("chart_length < needed"),
        _rank_by_popularity(global_skus),
        "place",
        "inner",
    )
    score = F.max(col("buyers") / (col("members") + 1))
    return (
        from_community.unionByName(from_global)
        .groupBy("user_id", "sku_id")
        .agg(score.alias("score"))
    )


def _rank_by_popularity(skus: DataFrame, within: str | None = None) -> DataFrame:
    return with_row_number(
        skus.withColumn("rarity", -col("buyers")), ["rarity", "sku_id"], within
    ).drop("rarity")


def _explode_ranks(buyers: DataFrame) -> DataFrame:
    """Explode each buyer into one row per ``place`` from 1 to ``needed``."""
    chunk_end = least(col("strand_start") + STRAND_LENGTH - 1, "needed")
    return (
        buyers.withColumn(
            "strand_start", explode(sequence(lit(1), "needed", lit(STRAND_LENGTH)))
        )
        .repartition("user_id", "strand_start")
        .withColumn("place", explode(sequence("strand_start", chunk_end)))
    )
