"""Queries for product search, pricing and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import products
from tillflow.shop import Location, Shop


def order_line_text_match(
    spark: SparkSession, inputs: Location, search: str = "red kettle"
) -> DataFrame:
    """Return all order lines whose product name contains any token in ``search``."""
    matches = products.filter_by_keywords(
        Shop.at(spark, inputs).lines, "sku_name", search
    )
    return matches.select("id", "order_id", "sku_name", "matched")


def sku_search_page(
    spark: SparkSession,
    inputs: Location,
    search: str = "red",
    offset: int = 0,
    size: int = 20,
) -> DataFrame:
    """Return one page of catalogue search results, sorted by ascending price."""
    return products.search_skus(
        Shop.at(spark, inputs).current("sku_info"), search, offset, size
    )


def list_price_markdown(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compare each SKU's charged prices with its list price at the time of sale."""
    shop = Shop.at(spark, inputs)
    return products.compute_markdowns(shop.lines, shop.table("sku_info"))


def sku_bought_together(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return SKU pairs that co-occur in at least two orders, with their lift."""
    return products.find_copurchased_pairs(Shop.at(spark, inputs).lines)


def sku_copurchase_rank(
    spark: SparkSession, inputs: Location, iterations: int = 20
) -> DataFrame:
    """Rank SKUs by PageRank centrality in the co-purchase graph."""
    return products.compute_copurchase_pagerank(
        Shop.at(spark, inputs).lines, iterations
    )


def frequent_category_sets(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find frequent itemsets of categories purchased in the same order."""
    shop = Shop.at(spark, inputs)
    return products.mine_frequent_category_sets(shop.lines, shop.current("sku_info"))
