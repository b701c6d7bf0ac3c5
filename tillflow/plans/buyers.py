"""Buyer behaviour: conversion, attribution, cohorts, loyalty and value."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    first,
    floor,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

from tillflow.functions.money import zero_if_null, sum_or_zero
from tillflow.functions.nulls import is_non_empty
from tillflow.functions.times import utc_day
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import OrderedGroups
from tillflow.plans.enrichment import with_sku_columns
from tillflow.plans.facts import prepare_orders_for_join
from tillflow.plans.first_orders import exclude_known_buyers
from tillflow.schemas import MONEY_SUM
from tillflow.sources.scratch import materialize

SCORE_LEVELS = 5


def compute_conversion_rate(launches: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily signed-in active users and the share who ordered after their first launch that day."""
    visits = (
        launches.filter(is_non_empty("uid"))
        .groupBy("dt", "uid")
        .agg(F.min("ts").alias("first_launch"))
    )
    purchases = orders.groupBy(
        utc_day("create_time").alias("dt"), col("user_id").cast("string").alias("uid")
    ).agg(F.max("create_time").alias("last_order"))
    is_converted = col("last_order") >= timestamp_millis("first_launch")
    return (
        visits.join(purchases, ["dt", "uid"], "left")
        .groupBy("dt")
        .agg(count("*").alias("active_users"), count_if(is_converted).alias("buyers"))
        .withColumn("conversion", col("buyers") / col("active_users"))
    )


def attribute_orders_to_channels(
    launches: DataFrame, orders: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Aggregate orders and revenue per day and launch channel, using last-touch attribution within the lookback.

    Launches and orders are unioned into one sorted timeline per user. A join would pair every order with every
    launch, which is expensive for very active users.
    """
    launched_at = col("ts") * 1000
    touch = struct(
        launched_at.alias("at"), bitwise_not("seq").alias("precedence"), "ch"
    )
    touches = launches.filter(is_non_empty("uid")).select(
        "uid",
        launched_at.alias("at"),
        lit(False).alias("is_order"),
        touch.alias("touch"),
    )
    purchases = orders.select(
        coalesce(col("user_id").cast("string"), lit("")).alias("uid"),
        unix_micros("create_time").alias("at"),
        lit(True).alias("is_order"),
        "final_total_amount",
    )
    timeline = touches.unionByName(purchases, allowMissingColumns=True)
    user_groups = OrderedGroups.sized_by(timeline, "uid", ["at", "is_order"])
    orders_with_touch = user_groups.before(
        user_groups.arrange(timeline), last_touch=(F.max, "touch")
    ).filter("is_order")

    in_lookback = (
        col("at") - col("last_touch.at") <= lookback_hours * 3_600_000_000
    ).eqNullSafe(True)
    return orders_with_touch.groupBy(
        utc_day(timestamp_micros("at")).alias("dt"),
        in_lookback.alias("attributed"),
        when(in_lookback, col("last_touch.ch")).alias("ch"),
    ).agg(count("*").alias("orders"), sum_or_zero("final_total_amount").alias("amount"))


def aggregate_daily_buyer_orders(orders: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``amount`` per buyer and day, reducing even high-volume buyers to one row per day."""
    return (
        orders.filter(isnotnull("user_id"))
        .groupBy("user_id", utc_day("create_time").alias("dt"))
        .agg(
            count("*").alias("orders"),
            sum_or_zero("final_total_amount").alias("amount"),
        )
    )


def compute_cohort_revenue(orders: DataFrame, buyer_state: DataFrame) -> DataFrame:
    """Compute orders and revenue by week since first purchase for each daily cohort of new buyers."""
    buyer_days = exclude_known_buyers(
        aggregate_daily_buyer_orders(orders), buyer_state
    ).withColumn("cohort_dt", F.min("dt").over(Window.partitionBy("user_id")))
    cohort_weeks = buyer_days.groupBy(
        "cohort_dt", floor(datediff("dt", "cohort_dt") / 7).cast("int").alias("week")
    ).agg(
        count_distinct("user_id").alias("buyers"),
        F.sum("orders").alias("orders"),
        sum_or_zero("amount").alias("amount"),
    )
    cohort_window = Window.partitionBy("cohort_dt").orderBy("week")
    return cohort_weeks.select(
        "cohort_dt",
        "week",
        first("buyers").over(cohort_window).alias("cohort_size"),
        "buyers",
        "orders",
        "amount",
        F.sum("amount").over(cohort_window).cast(MONEY_SUM).alias("amount_so_far"),
    )


def build_brand_purchases(
    orders: DataFrame, lines: DataFrame, skus: DataFrame
) -> DataFrame:
    """Return ``tm_id``, ``user_id``, order ID and order time for each line with a current brand and a known buyer."""
    branded_lines = (
        with_sku_columns(lines, skus, "tm_id")
        .filter(isnotnull("tm_id"))
        .select("order_id", "tm_id")
    )
    buyer_orders = (
        prepare_orders_for_join(orders)
        .filter(isnotnull("user_id"))
        .select("order_id", "user_id", "create_time")
    )
    return lookup_join(branded_lines, buyer_orders, "order_id", "inner")


def compute_repurchase_rate(purchases: DataFrame) -> DataFrame:
    """Compute the monthly share of each brand's buyers who bought it in more than one order."""
    month = trunc(utc_day("create_time"), "month").alias("month_start")
    return (
        purchases.groupBy(month, "tm_id", "user_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("came_back"))
        .groupBy("month_start", "tm_id")
        .agg(count("*").alias("buyers"), count_if("came_back").alias("repeat_buyers"))
        .withColumn("repurchase_rate", col("repeat_buyers") / col("buyers"))
    )


def build_buyer_profiles(orders: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return each buyer's ``recency_days`` on the ``as_of`` date, number of ``orders`` and total ``amount`` paid."""
    return (
        orders.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), utc_day(F.max("create_time"))).alias("recency_days"),
            count("*").alias("orders"),
            sum_or_zero("final_total_amount").alias("amount"),
        )
    )


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the exact share of buyers ranking strictly lower.

    To avoid ranking buyers in a single partition, cumulative counts over the distinct values determine each score's
    lower bound. These thresholds (at most 15) are collected and applied as literals.
    """
    profiles = materialize(profiles, "buyer-profiles")
    buyer_count = profiles.count()
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("amount"),
    }
    value_counts = (
        profiles.select(
            *[metric.cast(MONEY_SUM).alias(name) for name, metric in metrics.items()]
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    metric_groups = OrderedGroups.sized_by(value_counts, "measure", ["merit"])
    thresholds = (
        metric_groups.before(
            metric_groups.arrange(value_counts), worse=(F.sum, "count")
        )
        .withColumn("worse", zero_if_null("worse"))
        .groupBy(
            "measure",
            expr(f"1 + {SCORE_LEVELS} * worse div {max(buyer_count, 1)}").alias(
                "score"
            ),
        )
        .agg(F.min("merit").alias("begins"))
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for metric_name, score, lower_bound in sorted(thresholds):
        scores[metric_name] = when(
            metrics[metric_name] >= lower_bound, score
        ).otherwise(scores[metric_name])
    return profiles.withColumns(scores)
