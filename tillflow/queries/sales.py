"""Revenue and buyer reports."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.times import parse_day
from tillflow.plans import buyers, estimates, revenue
from tillflow.queries.defaults import AS_OF
from tillflow.shop import Location, Shop


def trademark_amount(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute revenue per day and brand from the allocated payments."""
    shop = Shop.at(spark, inputs)
    return revenue.by_brand(
        shop.shares(), shop.current("sku_info"), shop.current("base_trademark")
    )


def hourly_revenue_history(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute hourly, cumulative and total revenue for each day."""
    return revenue.hourly_curve(Shop.at(spark, inputs).shares())


def category_revenue_rollup(spark: SparkSession, inputs: Location) -> DataFrame:
    """Roll up revenue over the product hierarchy, with subtotals and a grand total."""
    shop = Shop.at(spark, inputs)
    return revenue.category_rollup(
        shop.shares(), shop.current("sku_info"), shop.current("base_category3")
    )


def top_spus_daily(
    spark: SparkSession, inputs: Location, places: int = 10
) -> DataFrame:
    """Return the best-selling product families (SPUs) for each day."""
    shop = Shop.at(spark, inputs)
    return revenue.top_families(
        shop.shares(), shop.current("sku_info"), shop.current("spu_info"), places
    )


def province_revenue_daily(spark: SparkSession, inputs: Location) -> DataFrame:
    """Aggregate orders, buyers and payments by day and province, for a sales map."""
    shop = Shop.at(spark, inputs)
    return revenue.by_province(shop.orders, shop.current("base_province"))


def demographic_revenue(
    spark: SparkSession, inputs: Location, as_of: str = AS_OF
) -> DataFrame:
    """Aggregate orders, buyers and payments by day, age group and gender."""
    shop = Shop.at(spark, inputs)
    return revenue.by_demographic(shop.orders, shop.users(parse_day(as_of)))


def first_order_revenue_daily(spark: SparkSession, inputs: Location) -> DataFrame:
    """Aggregate daily orders, payments and discounts, split into first and repeat orders."""
    return revenue.by_first_order_flag(Shop.at(spark, inputs).flagged_orders)


def late_revenue_restatement(spark: SparkSession, inputs: Location) -> DataFrame:
    """Report each day's payments as of every daily close, restated for late-arriving orders."""
    return revenue.restatements(Shop.at(spark, inputs).orders)


def approx_order_value_quantiles(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute approximate daily percentiles of the amount paid per order."""
    return estimates.estimate_order_value_quantiles(Shop.at(spark, inputs).orders)


def launch_to_order_conversion(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute the daily share of signed-in users who order after launching the app."""
    shop = Shop.at(spark, inputs)
    return buyers.compute_conversion_rate(shop.launches, shop.orders)


def channel_revenue_attribution(spark: SparkSession, inputs: Location) -> DataFrame:
    """Attribute each payment to the channel of the buyer's last launch in the preceding 24 hours."""
    shop = Shop.at(spark, inputs)
    return buyers.attribute_orders_to_channels(shop.launches, shop.orders)


def buyer_cohort_revenue(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute weekly retention and cumulative revenue for each daily cohort of new buyers."""
    shop = Shop.at(spark, inputs)
    return buyers.compute_cohort_revenue(shop.orders, shop.table("user_state"))


def brand_repurchase_rate(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute the monthly share of each brand's buyers who ordered it more than once."""
    shop = Shop.at(spark, inputs)
    return buyers.compute_repurchase_rate(
        buyers.build_brand_purchases(shop.orders, shop.lines, shop.current("sku_info"))
    )


def approx_brand_buyer_overlap(spark: SparkSession, inputs: Location) -> DataFrame:
    """Estimate the number of buyers shared by each pair of brands."""
    shop = Shop.at(spark, inputs)
    return estimates.estimate_brand_overlap(
        buyers.build_brand_purchases(shop.orders, shop.lines, shop.current("sku_info"))
    )


def buyer_rfm_scores(
    spark: SparkSession, inputs: Location, as_of: str = AS_OF
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(
        buyers.build_buyer_profiles(Shop.at(spark, inputs).orders, parse_day(as_of))
    )
