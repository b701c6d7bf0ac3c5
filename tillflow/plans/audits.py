"""Data quality checks and reconciliation of streaming job output."""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from tillflow.functions.money import gross_line_amount, zero_if_null, sum_or_zero
from tillflow.functions.nulls import all_not_null
from tillflow.functions.times import slot_end, utc_day
from tillflow.operators.joins import DimensionHistory, lookup_join, lookup_as_of
from tillflow.operators.running import OrderedGroups
from tillflow.plans.dimensions import get_latest_changes, is_delete
from tillflow.plans.enrichment import with_sku_columns
from tillflow.plans.facts import (
    BUFFERED_TOLERANCE,
    REQUIRED_ORDER_COLUMNS,
    WINDOWED_TOLERANCE,
    prepare_orders_for_join,
    join_order_lines,
)
from tillflow.plans.logs import log_defect_reason
from tillflow.schemas import MONEY_SUM


def find_amount_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders whose lines do not sum to the original total, or whose payment is not original - benefit + freight."""
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("lines"), sum_or_zero(gross_line_amount()).alias("gross")
    )
    expected_total = (
        col("original_total_amount") - col("benefit_reduce_amount") + col("feight_fee")
    )
    differences = (
        prepare_orders_for_join(orders)
        .join(line_totals, "order_id", "left")
        .select(
            "order_id",
            zero_if_null("lines").alias("lines"),
            zero_if_null("gross").alias("gross"),
            (col("original_total_amount") - zero_if_null("gross"))
            .try_cast(MONEY_SUM)
            .alias("gross_diff"),
            (col("final_total_amount") - expected_total)
            .cast(MONEY_SUM)
            .alias("paid_diff"),
        )
    )
    return differences.filter("(gross_diff = 0 AND paid_diff = 0) IS NOT TRUE")


def count_unmatched_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count, per day, lines with no matching order and lines that arrived outside each streaming join's tolerance."""
    tolerances = {"window_lost": WINDOWED_TOLERANCE, "buffer_lost": BUFFERED_TOLERANCE}
    loss_flags = {
        name: ~tolerance.covers(col("order_at"), col("line_at"))
        for name, tolerance in tolerances.items()
    }
    return (
        join_order_lines(orders, lines, "left")
        .groupBy(utc_day("line_at").alias("dt"))
        .agg(
            count("*").alias("lines"),
            count_if(isnull("order_at")).alias("orphans"),
            *[count_if(is_lost).alias(name) for name, is_lost in loss_flags.items()],
            *[
                sum_or_zero(when(is_lost, col("gross"))).alias(f"{name}_gross")
                for name, is_lost in loss_flags.items()
            ],
        )
    )


def compute_brand_revenue_corrections(
    batch_allocations: DataFrame,
    streaming_allocations: DataFrame,
    sku_changes: DataFrame,
) -> DataFrame:
    """Compute the amount to add to streaming revenue, per day and brand, to match the full-history batch result.

    Batch attributes a line to its order date and its SKU's current brand. Streaming attributes it, if it was joined
    at all, to the day its window ended and the SKU's brand as of the line's arrival. ``missed_lines`` is therefore
    negative where the streaming job counted lines that belong to another day or brand.
    """
    batch_revenue = with_sku_columns(
        batch_allocations, get_latest_changes(sku_changes), "tm_id"
    ).selectExpr(
        "dt", "tm_id", "1 AS missed_lines", "final_detail_amount AS true_amount"
    )
    streaming_lines = streaming_allocations.select(
        utc_day(slot_end("paired_at")).alias("dt"),
        "sku_id",
        "line_at",
        "final_detail_amount",
    )
    streaming_revenue = lookup_as_of(
        streaming_lines,
        DimensionHistory(sku_changes, "sku_id", {"tm_id": "tm_id"}),
        at="line_at",
    ).selectExpr(
        "dt", "tm_id", "-1 AS missed_lines", "final_detail_amount AS live_amount"
    )
    amount_sums = [
        sum_or_zero(name).alias(name) for name in ("live_amount", "true_amount")
    ]
    return (
        batch_revenue.unionByName(streaming_revenue, allowMissingColumns=True)
        .groupBy("dt", "tm_id")
        .agg(F.sum("missed_lines").alias("missed_lines"), *amount_sums)
        .withColumn(
            "correction", (col("true_amount") - col("live_amount")).cast(MONEY_SUM)
        )
        .filter("missed_lines != 0 OR correction != 0")
    )


def audit_delivery_quality(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report duplicate deliveries, maximum out-of-order lag and the longest arrival gap per topic and day."""
    topic_dfs = [
        df.select(lit(name).alias("topic"), "seq", "arrived_at")
        for name, df in topics.items()
    ]
    messages = functools.reduce(DataFrame.unionByName, topic_dfs)
    topic_groups = OrderedGroups.sized_by(messages, "topic", ["seq", "arrived_at"])
    arrival_ms = unix_millis("arrived_at")
    position = struct(*topic_groups.order)
    # Duplicates are adjacent after sorting, which avoids a hash table with an entry for every message.
    is_duplicate = position.eqNullSafe(col("previous"))
    delta_ms = zero_if_null(arrival_ms - col("reached"))
    return (
        topic_groups.before(
            topic_groups.arrange(messages),
            reached=(F.max, arrival_ms),
            previous=(F.max, position),
        )
        .groupBy("topic", utc_day("arrived_at").alias("dt"))
        .agg(
            count_if(~is_duplicate).alias("messages"),
            count_if(is_duplicate).alias("copies"),
            greatest(F.max(-delta_ms), lit(0)).alias("worst_disorder_ms"),
            greatest(F.max(delta_ms), lit(0)).alias("longest_pause_ms"),
        )
    )


def audit_duplicate_order_conflicts(order_info: DataFrame) -> DataFrame:
    """Count orders whose first and latest records conflict and sum the amount difference, per order date.

    Deduplication keeps the first record, so this shows how the reports would change if it kept the latest.
    """
    record = struct(
        "seq", "create_time", "order_status", col("final_total_amount").alias("paid")
    )
    first_and_latest = (
        order_info.filter(all_not_null(*REQUIRED_ORDER_COLUMNS))
        .groupBy("id")
        .agg(F.min(record).alias("booked"), F.max(record).alias("latest"))
    )

    def count_mismatches(field: str) -> Column:
        return count_if(~col(f"booked.{field}").eqNullSafe(col(f"latest.{field}")))

    return first_and_latest.groupBy(utc_day("booked.create_time").alias("dt")).agg(
        count("*").alias("orders"),
        count_mismatches("seq").alias("resent"),
        count_mismatches("order_status").alias("status_changed"),
        count_mismatches("paid").alias("amount_changed"),
        sum_or_zero(zero_if_null("latest.paid") - zero_if_null("booked.paid")).alias(
            "amount_drift"
        ),
    )


def audit_log_timestamps(logs: DataFrame, tolerance_minutes: int = 10) -> DataFrame:
    """Count invalid, future-dated and delayed logs per arrival date and app version.

    Activity is dated by device timestamp, so a release that sends bad timestamps distorts active device counts.
    """
    tolerance_ms = tolerance_minutes * 60_000
    arrival_ms = unix_millis("arrived_at")
    timing_issue = when(col("ts") > arrival_ms + tolerance_ms, "ahead").when(
        col("ts") < arrival_ms - tolerance_ms, "delayed"
    )
    defect_reason = coalesce(log_defect_reason(), timing_issue)
    return logs.groupBy(utc_day("arrived_at").alias("dt"), "vc").agg(
        count("*").alias("logs"),
        *[
            count_if(defect_reason == name).alias(name)
            for name in ("no_mid", "bad_ts", "ahead", "delayed")
        ],
    )


def count_lookup_outcomes(
    facts: DataFrame, key: str, changes: DataFrame, dimension: str
) -> DataFrame:
    """Count daily outcomes of the dimension lookup on ``key``, as of each fact's arrival time."""
    lookups = lookup_as_of(
        facts.select(key, "arrived_at"),
        DimensionHistory(changes, key, {"deleted": is_delete()}),
    )
    key_counts = lookups.groupBy(
        utc_day("arrived_at").alias("dt"), key, "deleted"
    ).count()
    known_keys = changes.select(
        col("id").alias(key), lit(True).alias("exists")
    ).distinct()
    status = (
        when(isnull(key), "no_key")
        .when(isnull("exists"), "unknown")
        .when(isnull("deleted"), "late")
        .when(col("deleted"), "deleted")
        .otherwise("found")
    )
    return (
        lookup_join(key_counts, known_keys, key)
        .groupBy("dt", lit(dimension).alias("dimension"), status.alias("status"))
        .agg(F.sum("count").alias("facts"), count(key).alias("distinct_keys"))
    )
