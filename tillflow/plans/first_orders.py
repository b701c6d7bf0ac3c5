"""Identify each buyer's first order and maintain the purchase state that tracks which users have ordered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tillflow.functions.times import time_slot, utc_day
from tillflow.operators.picking import first_per_key


def creation_sort_key() -> Column:
    """Return the event-time sort key for a buyer's orders."""
    return struct("create_time", "id")


def arrival_sort_key() -> Column:
    """Return the arrival-time sort key. A streaming job cannot wait for an older order that may never arrive."""
    return struct(time_slot("arrived_at").alias("slot"), "create_time", "id")


def exclude_known_buyers(users: DataFrame, state: DataFrame) -> DataFrame:
    """Return the rows whose ``user_id`` has no purchase recorded in ``state``."""
    return users.join(
        state.filter(col("if_consumed") == "1").select("user_id"),
        "user_id",
        "left_anti",
    )


def find_new_buyers(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Return purchase state rows for buyers with no purchase in ``state``, each with their earliest created order."""
    return exclude_known_buyers(
        _get_first_orders(orders, first=creation_sort_key()), state
    ).select(
        "user_id",
        lit("1").alias("if_consumed"),
        col("first.id").alias("first_order_id"),
    )


def compute_purchase_state(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Compute the purchase state of each buyer in ``orders`` by arrival order; ``is_new`` marks changed rows.

    When a streaming job picks a first order, its arrival sort key is stored as ``claim``. An order that is processed
    later but arrived earlier replaces it, and the previous first order is recorded in ``displaced_id``.
    """
    is_new = isnull("if_consumed") | (col("first") < col("claim")).eqNullSafe(True)
    return (
        _get_first_orders(orders, first=arrival_sort_key())
        .join(state.filter(col("if_consumed") == "1"), "user_id", "left")
        .select(
            "user_id",
            lit("1").alias("if_consumed"),
            when(is_new, col("first.id"))
            .otherwise(col("first_order_id"))
            .alias("first_order_id"),
            when(is_new, col("first")).otherwise(col("claim")).alias("claim"),
            when(is_new, col("first_order_id")).alias("displaced_id"),
            is_new.alias("is_new"),
        )
    )


def merge_purchase_state(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one state row per user. A recorded purchase is never reverted, and one with a null ``claim`` is final."""
    return first_per_key(rows, keys, [~col("if_consumed").eqNullSafe("1"), "claim"])


def flag_first_orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``if_first_order``: ``1`` for a first order listed in ``buyers``, else ``0``; null if ``user_id`` is null.

    Using the order id as the join key avoids skew from resellers with many orders.
    """
    first_orders = buyers.filter(isnotnull("first_order_id")).selectExpr(
        "first_order_id AS id", "'1' AS if_first_order"
    )
    flag = when(isnotnull("user_id"), coalesce("if_first_order", lit("0")))
    return orders.join(first_orders, "id", "left").withColumn("if_first_order", flag)


def find_misflagged_first_orders(orders: DataFrame, state: DataFrame) -> DataFrame:
    """Return new buyers whose first order by arrival time differs from their first order by creation time."""
    first_orders = _get_first_orders(
        orders, flagged=arrival_sort_key(), placed=creation_sort_key()
    )
    return exclude_known_buyers(
        first_orders.filter(col("flagged.id") != col("placed.id")), state
    ).select(
        "user_id",
        col("flagged.id").alias("flagged_order_id"),
        col("placed.id").alias("true_order_id"),
        utc_day("flagged.create_time").alias("flagged_dt"),
        utc_day("placed.create_time").alias("true_dt"),
    )


def _get_first_orders(orders: DataFrame, **sort_keys: Column) -> DataFrame:
    aggregations = [F.min(sort_key).alias(name) for name, sort_key in sort_keys.items()]
    return orders.filter(isnotnull("user_id")).groupBy("user_id").agg(*aggregations)
