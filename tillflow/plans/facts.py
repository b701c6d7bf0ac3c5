"""Deduplicate and join orders and order lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillflow.functions.money import gross_line_amount
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import seconds, time_slot
from tillflow.operators.joins import lookup_join
from tillflow.operators.picking import first_per_key
from tillflow.operators.ranges import Ranges

REQUIRED_ORDER_COLUMNS = ("id", "create_time")
REQUIRED_LINE_COLUMNS = ("id", "order_id")
# At this width there are few enough id blocks to collect in one scan, even for a day with billions of rows.
DAY_BLOCK_BITS = 24


@dataclass(frozen=True)
class JoinTolerance:
    """Maximum arrival gap, in either direction, for an order and its line to match in a streaming join."""

    seconds: int
    slots: int | None = None

    def covers(self, order_at: Column, line_at: Column) -> Column:
        within_tolerance = line_at.between(
            order_at - seconds(self.seconds), order_at + seconds(self.seconds)
        )
        if self.slots is None:
            return within_tolerance
        return within_tolerance & (
            F.abs(time_slot(order_at) - time_slot(line_at)) <= self.slots
        )


# Two messages share a 15-second window with a 5-second slide if and only if their slots are at most two apart.
WINDOWED_TOLERANCE = JoinTolerance(seconds=15, slots=2)
BUFFERED_TOLERANCE = JoinTolerance(seconds=600)


def deduplicate_orders(order_info: DataFrame) -> DataFrame:
    """Keep the first complete record per order. Later duplicates are ignored, even if their values differ."""
    return first_per_key(
        order_info.filter(all_not_null(*REQUIRED_ORDER_COLUMNS)), ["id"]
    )


def deduplicate_lines(order_detail: DataFrame) -> DataFrame:
    """Keep the first complete record per order line."""
    return first_per_key(
        order_detail.filter(all_not_null(*REQUIRED_LINE_COLUMNS)), ["id"]
    )


def filter_by_order_time(
    order_info: DataFrame, order_detail: DataFrame, start: Column, end: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated orders created in ``[start, end)`` and a superset of their raw line records.

    A duplicate may have a different timestamp or order id than the record that deduplication keeps, so filtering on
    those columns first would be incorrect. Filtering by id range instead keeps all records for an id together.
    """
    in_period = (col("create_time") >= start) & (col("create_time") < end)
    order_id_ranges = Ranges.of(order_info.filter(in_period), "id", DAY_BLOCK_BITS)
    line_id_ranges = Ranges.of(
        order_detail.filter(order_id_ranges.hold("order_id")), "id", DAY_BLOCK_BITS
    )
    orders = deduplicate_orders(order_info.filter(order_id_ranges.hold("id"))).filter(
        in_period
    )
    return orders, order_detail.filter(line_id_ranges.hold("id"))


def prepare_orders_for_join(orders: DataFrame) -> DataFrame:
    """Rename order columns for the order-line join."""
    return orders.withColumnsRenamed({"id": "order_id", "arrived_at": "order_at"}).drop(
        "seq"
    )


def prepare_lines_for_join(lines: DataFrame) -> DataFrame:
    """Rename line columns for the order-line join and add the ``gross`` amount."""
    renamed = lines.withColumnsRenamed(
        {"id": "order_detail_id", "arrived_at": "line_at", "order_price": "sku_price"}
    )
    return renamed.withColumn("gross", gross_line_amount(price="sku_price")).drop(
        "create_time"
    )


def join_order_lines(
    orders: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to its order, regardless of the arrival gap. A ``left`` join keeps unmatched lines."""
    return lookup_join(
        prepare_lines_for_join(lines), prepare_orders_for_join(orders), "order_id", how
    )


def full_outer_join_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join orders and lines, adding a ``status`` of ``matched``, ``line_only`` or ``order_only``.

    Spark cannot split a skewed key in a full outer join, so this unions a left join with the unmatched orders.
    """
    status = when(isnull("order_at"), "line_only").otherwise("matched")
    unmatched_orders = prepare_orders_for_join(orders).join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        join_order_lines(orders, lines, "left")
        .withColumn("status", status)
        .unionByName(
            unmatched_orders.withColumn("status", lit("order_only")),
            allowMissingColumns=True,
        )
    )
