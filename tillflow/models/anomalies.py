"""Order anomaly detection using the histogram-based outlier score, HBOS (Goldstein and Dengel, 2012).

Each order feature is binned, and the model holds the frequency of each bin. An order's score is the sum of its bins'
surprisal, in bits, so every score can be explained by its top contributing feature.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from tillflow.functions.money import gross_line_amount, sum_or_zero
from tillflow.functions.nulls import is_non_empty
from tillflow.models.learned import ModelResult
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import with_row_number
from tillflow.plans.facts import prepare_orders_for_join
from tillflow.sources.scratch import materialize

# Correlated features. Only the highest surprisal in each group counts, or large orders would dominate the ranking.
RELATED_FEATURE_GROUPS = (
    ("payment", "basket_lines", "largest_quantity"),
    ("lines_against_total", "paid_against_due"),
    ("discount",),
    ("buyer_orders_that_day",),
    ("accounts_on_device",),
)


def score_orders(
    flagged_orders: DataFrame, order_lines: DataFrame, logs: DataFrame
) -> ModelResult:
    """Rank all orders by descending anomaly ``score``. The summary holds each bin's order count and surprisal."""
    features = _binned_features()
    enriched = _enrich_orders(flagged_orders, order_lines, logs).withColumns(features)
    order_cols = [
        "order_id",
        "user_id",
        "dt",
        "if_first_order",
        "final_total_amount",
        "benefit_reduce_amount",
    ]
    orders = materialize(enriched.select(*order_cols, *features), "order-traits")

    histogram = (
        orders.unpivot([], list(features), "trait", "band")
        .groupBy("trait", "band")
        .count()
    )
    surprisal = log2(F.max("count").over(Window.partitionBy("trait")) / col("count"))
    model = materialize(
        histogram.withColumn("surprise", surprisal).withColumnRenamed(
            "count", "orders"
        ),
        "order-bands",
    )

    group_scores = [
        greatest(lit(0), *[f"{name}_bits" for name in group])
        for group in RELATED_FEATURE_GROUPS
    ]
    reasons = [
        when(expr(f"{name}_bits = most"), concat(lit(f"{name}: "), name))
        for name in features
    ]
    scored = (
        _with_surprisal(orders, model, features)
        .withColumn("most", greatest(*group_scores))
        .withColumns(
            {"score": F.round(sum(group_scores), 6), "main_reason": coalesce(*reasons)}
        )
        .select(*order_cols, "score", "main_reason")
    )
    ranked = with_row_number(
        scored.withColumn("normality", -col("score")), ["normality", "order_id"]
    )
    return ModelResult(
        ranked.select("place", *order_cols, "score", "main_reason"), model
    )


def _with_surprisal(
    orders: DataFrame, model: DataFrame, features: Iterable[str]
) -> DataFrame:
    """Add ``<feature>_bits`` for each feature. A feature has at most about 130 bins, so they are broadcast."""
    for feature in features:
        bins = model.filter(col("trait") == feature).selectExpr(
            f"band AS {feature}", f"surprise AS {feature}_bits"
        )
        orders = orders.join(broadcast(bins), feature)
    return orders


def _enrich_orders(
    flagged_orders: DataFrame, order_lines: DataFrame, logs: DataFrame
) -> DataFrame:
    """Enrich orders with line aggregates, the buyer's daily order count and the number of accounts per device."""
    baskets = order_lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.max("sku_num").alias("top_quantity"),
        sum_or_zero(gross_line_amount()).alias("gross"),
    )
    orders = prepare_orders_for_join(flagged_orders).withColumns(
        {
            "uid": col("user_id").cast("string"),
            "buyer_day": when(isnotnull("user_id"), struct("user_id", "dt")),
        }
    )
    daily_counts = orders.groupBy("buyer_day").agg(count("*").alias("orders_that_day"))

    # Use each account's least shared device, since legitimate users also appear on placeholder device ids.
    sign_ins = (
        logs.filter(is_non_empty("mid") & is_non_empty("uid"))
        .select("mid", "uid")
        .distinct()
    )
    account_counts = lookup_join(sign_ins, sign_ins.groupBy("mid").count(), "mid")
    device_sharing = account_counts.groupBy("uid").agg(
        F.min("count").alias("device_accounts")
    )
    return lookup_join(
        lookup_join(
            orders.join(baskets, "order_id", "left"), daily_counts, "buyer_day"
        ),
        device_sharing,
        "uid",
    )


def _binned_features() -> dict[str, Column]:
    """Return each feature's bin expression. The number of bins is bounded, so the model stays small at any scale."""
    original = col("original_total_amount")
    benefit = col("benefit_reduce_amount")
    tenths = floor(try_divide(benefit, original) * 10)
    percent = (
        when(tenths < 0, -10).when(tenths > 10, 100).otherwise(tenths * 10).cast("int")
    )
    order_type = when(col("if_first_order") == "1", "first order").otherwise(
        "other order"
    )
    amount_due = original - benefit + col("feight_fee")
    features = {
        "payment": _magnitude_bin("final_total_amount"),
        "discount": concat(
            lit("from "), percent.cast("string"), lit("% on "), order_type
        ),
        "basket_lines": _magnitude_bin("lines"),
        "largest_quantity": _magnitude_bin("top_quantity"),
        "buyer_orders_that_day": _magnitude_bin("orders_that_day"),
        "accounts_on_device": concat(
            _magnitude_bin("device_accounts"), lit(" on "), order_type
        ),
        "lines_against_total": _comparison_bin(col("gross"), original),
        "paid_against_due": _comparison_bin(col("final_total_amount"), amount_due),
    }
    return {
        name: coalesce(bin_expr, lit("unknown")) for name, bin_expr in features.items()
    }


def _magnitude_bin(column: str) -> Column:
    lower_bound = F.pow(2, floor(log2(column))).cast("decimal(20,0)").cast("string")
    return when(col(column) < 1, "below 1").otherwise(concat(lit("from "), lower_bound))


def _comparison_bin(value: Column, expected: Column) -> Column:
    return (
        when(value < expected, "less")
        .when(value > expected, "more")
        .when(value == expected, "equal")
    )
