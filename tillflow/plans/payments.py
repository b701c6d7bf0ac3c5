"""Allocate each order's payment across its lines, so that revenue can be reported by product.

Payments are allocated pro rata by gross amount. The line that brings the running gross to the order's original total
closes the order and receives the remainder, so the allocations of a complete order sum exactly to its payment.
The closing line is identified by amount rather than position because no message carries the order's line count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from tillflow.functions.money import zero_if_null, pro_rata
from tillflow.functions.times import time_slot, utc_day
from tillflow.operators.running import OrderedGroups
from tillflow.operators.skew import salted_join
from tillflow.plans.facts import (
    JoinTolerance,
    prepare_lines_for_join,
    prepare_orders_for_join,
)
from tillflow.plans.waits import pairs_in_time
from tillflow.schemas import MONEY


def allocate_payments(pairs: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Add ``closes`` and the allocated ``final_detail_amount`` to order-line pairs, ordering lines by ``groups``."""
    df = groups.arrange(pairs).withColumn(
        "_share", pro_rata("final_total_amount", "gross", "original_total_amount")
    )
    df = groups.before(
        df, _gross_before=(F.sum, "gross"), _shares_before=(F.sum, "_share")
    )
    running_gross = zero_if_null("_gross_before") + col("gross")
    meets_total = (running_gross == col("original_total_amount")) & isnotnull(
        "final_total_amount"
    )
    df = groups.before(
        df.withColumn("_meets", meets_total), _met_before=(F.max, "_meets")
    )

    is_closing_line = expr("_meets IS TRUE AND _met_before IS NOT TRUE")
    remainder = col("final_total_amount") - zero_if_null("_shares_before")
    amount = when(is_closing_line, remainder.try_cast(MONEY)).otherwise(col("_share"))
    return df.select(
        *pairs.columns,
        is_closing_line.alias("closes"),
        amount.alias("final_detail_amount")
    )


def allocate_historical_payments(
    orders: DataFrame, lines: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Join all lines to their orders and allocate payments in line id order.

    ``sizes`` is an optional DataFrame that is cheaper to count per ``order_id`` than ``lines``, such as the raw topic.
    """
    groups = OrderedGroups.sized_by(
        lines if sizes is None else sizes, "order_id", ["order_detail_id"]
    )
    pairs = salted_join(
        prepare_lines_for_join(lines),
        prepare_orders_for_join(orders),
        "order_id",
        groups.hot,
        spread_by="order_detail_id",
    )
    return allocate_payments(pairs, groups)


def compute_line_revenue(
    orders: DataFrame, lines: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Run ``allocate_historical_payments`` on only the columns revenue reports need, and add the order date ``dt``."""
    return allocate_historical_payments(
        orders.select(
            "id", "create_time", "final_total_amount", "original_total_amount"
        ),
        lines.select("id", "order_id", "sku_id", "order_price", "sku_num"),
        sizes,
    ).withColumn("dt", utc_day("create_time"))


def simulate_streaming_allocation(
    orders: DataFrame,
    lines: DataFrame,
    tolerance: JoinTolerance,
    is_hot_key: Column | None,
) -> DataFrame:
    """Join lines that arrived within ``tolerance`` of their order, and allocate payments in the order they matched."""
    pairs = pairs_in_time(orders, lines, tolerance, is_hot_key).withColumn(
        "slot", time_slot("paired_at")
    )
    return allocate_payments(
        pairs, OrderedGroups("order_id", ["slot", "order_detail_id"], is_hot_key)
    )
