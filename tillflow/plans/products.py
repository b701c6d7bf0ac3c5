"""Product search, pricing and market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    size,
    try_divide,
    when,
)

from tillflow.functions.money import gross_line_amount, sum_or_zero
from tillflow.functions.text import count_matching_tokens
from tillflow.operators.baskets import Baskets
from tillflow.operators.joins import DimensionHistory, lookup_join, lookup_as_of
from tillflow.operators.picking import sorted_page
from tillflow.plans.enrichment import with_sku_columns
from tillflow.session import get_shuffle_partitions
from tillflow.sources.scratch import materialize


def filter_by_keywords(df: DataFrame, column: str, search: str) -> DataFrame:
    """Keep rows whose ``column`` contains any token in ``search``; ``matched`` counts the distinct matching tokens."""
    return df.withColumn("matched", count_matching_tokens(column, search)).filter(
        col("matched") > 0
    )


def search_skus(skus: DataFrame, search: str, offset: int, page_size: int) -> DataFrame:
    """Return one page of SKUs whose name matches ``search``, sorted by ascending price."""
    matches = filter_by_keywords(skus, "sku_name", search).select(
        "id", "sku_name", "price"
    )
    return sorted_page(matches, [asc_nulls_last("price"), "id"], offset, page_size)


def compute_markdowns(lines: DataFrame, sku_changes: DataFrame) -> DataFrame:
    """Compare charged prices with the list price as of each line's creation time, aggregated per SKU."""
    sales = lines.filter(isnotnull("sku_id")).select(
        "sku_id", "create_time", "order_price", "sku_num"
    )
    with_list_price = lookup_as_of(
        sales,
        DimensionHistory(sku_changes, "sku_id", {"list_price": "price"}),
        at="create_time",
    )
    is_priced = (
        isnotnull("list_price") & isnotnull("order_price") & isnotnull("sku_num")
    )
    return with_list_price.groupBy("sku_id").agg(
        count("*").alias("lines"),
        count_if(is_priced).alias("priced_lines"),
        count_if(is_priced & (col("order_price") < col("list_price"))).alias(
            "marked_down_lines"
        ),
        sum_or_zero(when(is_priced, gross_line_amount(price="list_price"))).alias(
            "list_amount"
        ),
        sum_or_zero(when(is_priced, gross_line_amount())).alias("charged_amount"),
    )


def find_copurchased_pairs(lines: DataFrame) -> DataFrame:
    """Return SKU pairs that co-occur in at least two orders, with their lift (observed / expected co-occurrence)."""
    baskets = Baskets(lines, "order_id", "sku_id")
    frequency_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        baskets.repeated_pairs()
        .withColumn(
            "lift", col("baskets").cast("double") * baskets.count() / frequency_product
        )
        .withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})
    )


def compute_copurchase_pagerank(
    lines: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each SKU's degree and PageRank in the co-purchase graph, with edges weighted by shared orders."""
    baskets = Baskets(lines, "order_id", "sku_id")
    ranked = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return ranked.withColumnRenamed("item", "sku_id")


def mine_frequent_category_sets(
    lines: DataFrame, skus: DataFrame, min_baskets: int = 10, min_support: float = 0.002
) -> DataFrame:
    """Use FP-growth to find all itemsets of two or more categories that meet ``min_baskets`` and ``min_support``."""
    categorised = with_sku_columns(lines, skus, "category3_id").filter(
        isnotnull("category3_id")
    )
    order_categories = materialize(
        categorised.select("order_id", "category3_id").distinct(), "category-baskets"
    )
    total_baskets = order_categories.select("order_id").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    # Only individually frequent categories can be in a frequent itemset. There are at most (mean basket size /
    # min_support) of those, which bounds the collect_list size for even the largest order.
    frequent_categories = (
        order_categories.groupBy("category3_id")
        .count()
        .filter(col("count") >= min_count)
        .select("category3_id")
    )
    by_order = lookup_join(
        order_categories, frequent_categories, "category3_id", "inner"
    ).groupBy("order_id")
    baskets = materialize(
        by_order.agg(collect_list("category3_id").alias("items")).filter(
            "size(items) > 1"
        ),
        "itemsets",
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=get_shuffle_partitions(lines.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(array_sort("items").cast("array<string>"), ",").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )
