"""Parsing, routing and auditing of CDC envelopes: ``{"table": .., "type": .., "data": {..}}``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    median,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
)

from tillflow import schemas
from tillflow.functions.documents import try_cast_text, get_field, get_field_json
from tillflow.functions.money import sum_or_zero
from tillflow.functions.nulls import all_not_null, missing_field_reason
from tillflow.functions.times import utc_day
from tillflow.operators.decoding import decode_record, with_document
from tillflow.plans.facts import REQUIRED_ORDER_COLUMNS


def classify_changes(events: DataFrame) -> DataFrame:
    """Parse each envelope and assign an ``outcome``: ``malformed``, ``no_data``, ``routed`` or ``filtered``.

    Only inserts are routed for orders and lines, since revenue is recorded when an order is placed. All dimension
    changes are routed.
    """
    envelopes = with_document(events).withColumns(
        {
            "table_name": get_field("table"),
            "change_type": get_field("type"),
            "payload": get_field_json("data"),
        }
    )
    table = col("table_name")
    is_fact_insert = table.isin(*schemas.FACT_TABLES) & (col("change_type") == "insert")
    outcome = (
        when(table.isNull(), "malformed")
        .when(isnull("payload") | (length("payload") <= 3), "no_data")
        .when(is_fact_insert | table.isin(*schemas.DIMENSION_TABLES), "routed")
        .otherwise("filtered")
    )
    return envelopes.withColumns(
        {"outcome": outcome, "change_type": when(table.isNotNull(), col("change_type"))}
    )


def route_changes(events: DataFrame) -> DataFrame:
    """Classify events, then add the table's ``topic`` and the row's primary key as the message ``key``.

    Keying by primary key preserves the order of each row's changes on a partitioned topic.
    """
    key: Column = lit(None)
    topic: Column = lit(None)
    for table in schemas.CAPTURED_TABLES:
        matches_table = col("table_name") == table
        key = when(
            matches_table, get_field(f"data.{schemas.primary_key(table)}")
        ).otherwise(key)
        topic = when(matches_table, schemas.change_topic(table)).otherwise(topic)
    routed = classify_changes(events).withColumns({"topic": topic, "key": key})
    return routed.withColumn(
        "key", try_cast_text("key", schemas.LONG).cast("string")
    ).drop("document")


def decode_order_inserts(events: DataFrame) -> DataFrame:
    """Decode order inserts into typed columns, keeping the body and adding ``bad_values`` and a rejection ``reason``."""
    inserts = with_document(events).filter(
        (get_field("table") == "order_info")
        & (get_field("type") == "insert")
        & get_field_json("data").startswith('{"')
    )
    decoded = decode_record(inserts, schemas.ORDER, under="data")
    return decoded.withColumn(
        "reason", missing_field_reason(REQUIRED_ORDER_COLUMNS)
    ).drop("document")


def compute_status_funnel(events: DataFrame) -> DataFrame:
    """Compute how many orders reached each status and how long they took, per order date.

    Duration is measured up to the event's arrival, so a few late events can dominate the mean. Prefer the median.
    """
    order_changes = with_document(events).filter(
        (get_field("table") == "order_info")
        & get_field("type").isin("insert", "update")
    )
    status_schema = schemas.build_schema(
        id=schemas.LONG, order_status=schemas.TEXT, create_time=schemas.TIME
    )
    status_events = decode_record(order_changes, status_schema, under="data").filter(
        all_not_null(*status_schema.names)
    )
    delay = unix_seconds("arrived_at") - unix_seconds("create_time")
    delay_stats = median("seconds").alias("median_seconds"), avg("seconds").alias(
        "mean_seconds"
    )
    # The subtotal over all statuses has one row per order, which gives the daily order count in the same pass.
    return (
        status_events.withColumn("dt", utc_day("create_time"))
        .groupingSets(
            [["dt", "id", "order_status"], ["dt", "id"]], "dt", "id", "order_status"
        )
        .agg(F.min(delay).alias("seconds"))
        .groupBy("dt", "order_status")
        .agg(count("*").alias("orders"), *delay_stats)
        .withColumn(
            "share", col("orders") / F.max("orders").over(Window.partitionBy("dt"))
        )
        .filter(isnotnull("order_status"))
    )


def reconcile_payments(events: DataFrame) -> DataFrame:
    """Return the amounts ``due`` and ``paid``, last payment arrival time and reconciliation ``status`` per order ID.

    Payments with the same order and amount are treated as duplicates. The feed is parsed once, and orders and payments
    share two aggregations. This avoids a join and lets partial aggregation reduce hot keys before each shuffle.
    """
    inserts = with_document(events).withColumn("source", get_field("table"))
    inserts = inserts.filter(
        col("source").isin("order_info", "payment_info")
        & (get_field("type") == "insert")
    )
    order_fields = schemas.select_fields(
        schemas.ORDER, *REQUIRED_ORDER_COLUMNS, "final_total_amount", "expire_time"
    )
    decoded = decode_record(
        inserts,
        schemas.build_schema(order_fields, order_id=schemas.LONG, price=schemas.MONEY),
        under="data",
    )
    is_payment = col("source") == "payment_info"
    order_id = when(is_payment, col("order_id")).when(
        all_not_null(*REQUIRED_ORDER_COLUMNS), col("id")
    )
    order = when(
        ~is_payment,
        struct("seq", col("final_total_amount").alias("due"), "expire_time"),
    )
    status = (
        when(isnull("order"), "no_order")
        .when(isnull("paid_at"), "unpaid")
        .when(~col("order.due").eqNullSafe(col("paid")), "mismatch")
        .when(col("paid_at") > col("order.expire_time"), "late")
        .otherwise("paid")
    )
    return (
        decoded.groupBy(
            order_id.alias("order_id"), when(is_payment, col("price")).alias("price")
        )
        .agg(
            F.min(order).alias("order"),
            F.min(when(is_payment, col("arrived_at"))).alias("paid_at"),
        )
        .groupBy("order_id")
        .agg(
            F.min("order").alias("order"),
            sum_or_zero("price").alias("paid"),
            F.max("paid_at").alias("paid_at"),
        )
        .filter(isnotnull("order_id"))
        .select("order_id", status.alias("status"), "order.due", "paid", "paid_at")
    )


def audit_feed_quality(events: DataFrame) -> DataFrame:
    """Count messages and duplicates of earlier message bodies per day, table, change type and outcome.

    Bodies are compared by SHA-256 digest to avoid shuffling them, and duplicates are pre-aggregated per day before
    the window function is applied.
    """
    group_cols = ["dt", "table_name", "change_type", "outcome"]
    digest_counts = (
        classify_changes(events)
        .withColumns({"dt": utc_day("arrived_at"), "digest": unhex(sha2("body", 256))})
        .groupBy("digest", *group_cols)
        .agg(count("*").alias("messages"), F.min("seq").alias("seq"))
    )
    has_original = col("seq") == F.min("seq").over(Window.partitionBy("digest"))
    duplicate_count = when(isnull("digest"), 0).otherwise(
        col("messages") - has_original.cast("int")
    )
    return (
        digest_counts.withColumn("repeats", duplicate_count)
        .groupBy(*group_cols)
        .agg(F.sum("messages").alias("messages"), F.sum("repeats").alias("repeats"))
    )
