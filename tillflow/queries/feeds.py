"""Ingestion queries for the raw log and change data capture (CDC) feeds."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillflow import schemas
from tillflow.functions.times import epoch_ms_parts, timestamp_literal, utc_day
from tillflow.plans import audits, changes, logs
from tillflow.queries.defaults import REPORT_DAY, get_or_create_run, resolve_output_path
from tillflow.shop import Location, Shop
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import overwrite_table
from tillflow.streaming import ingest, pages, recovery
from tillflow.streaming.runs import Run


def log_collector_job(
    spark: SparkSession, inputs: Location, run: Run | None = None
) -> DataFrame:
    """Route raw logs to the launch or event topic and archive them by day; return archived and quarantined rows."""
    with get_or_create_run(spark, run) as run:
        archive = ingest.collect_logs(run, Shop.at(spark, inputs).stream("log_request"))
    rejected = run.quarantines[ingest.LOG_COLLECTOR].read().drop("reason")
    return archive.read().unionByName(rejected).select("seq", "topic", "dt", "body")


def log_decode(
    spark: SparkSession, inputs: Location, output: str | None = None
) -> DataFrame:
    """Flatten raw logs into a typed table partitioned by day, and quarantine rows missing a device or timestamp."""
    output = resolve_output_path(spark, output)
    decoded = _materialize_with_rejected_bodies(
        logs.decode_logs(Shop.at(spark, inputs).table("log_request")), "defect"
    )
    typed = decoded.withColumns(
        {"status": coalesce("defect", lit("ok")), **epoch_ms_parts("ts")}
    ).select(
        "seq", "status", "is_launch", *schemas.DEVICE.names, "ts", "dt", "hr", "mi"
    )
    rejected = decoded.filter(isnotnull("defect")).select(
        *schemas.RAW_FEED.names, col("defect").alias("reason")
    )
    overwrite_table(
        typed.filter(col("status") == "ok").drop("status"),
        f"{output}/logs",
        partition="dt",
    )
    overwrite_table(rejected, f"{output}/quarantine/logs")
    return typed


def page_traffic_job(
    spark: SparkSession,
    inputs: Location,
    run: Run | None = None,
    last_stage_only: bool = False,
) -> DataFrame:
    """Maintain view counts, device counts and time spent per day and page from the collector's event topic."""
    with get_or_create_run(spark, run) as run:
        if not last_stage_only:
            with run.stage():
                ingest.collect_logs(run, Shop.at(spark, inputs).stream("log_request"))
        traffic = pages.maintain_page_traffic(
            run, run.broker.topic(logs.EVENT_TOPIC).stream()
        )
    return traffic.read()


def cdc_route_job(
    spark: SparkSession, inputs: Location, run: Run | None = None
) -> DataFrame:
    """Fan out the CDC feed to one topic per table and return the messages on those topics."""
    with get_or_create_run(spark, run) as run:
        ingest.fan_out_changes(run, Shop.at(spark, inputs).stream("cdc_event"))
    topics = map(schemas.change_topic, schemas.CAPTURED_TABLES)
    messages = [
        run.broker.topic(topic).read().withColumn("topic", lit(topic))
        for topic in topics
    ]
    return _union_by_name(messages).select(
        "seq", "arrived_at", "topic", "change_type", col("body").alias("payload")
    )


def cdc_decode_orders(
    spark: SparkSession, inputs: Location, output: str | None = None
) -> DataFrame:
    """Decode order inserts from the CDC feed, counting invalid values and quarantining rejected orders."""
    events = Shop.at(spark, inputs).table("cdc_event")
    decoded = _materialize_with_rejected_bodies(
        changes.decode_order_inserts(events), "reason"
    )
    rejected = decoded.filter(isnotnull("reason")).select(
        *schemas.RAW_FEED.names, "reason"
    )
    overwrite_table(
        rejected, f"{resolve_output_path(spark, output)}/quarantine/order_inserts"
    )
    return decoded.select(
        "seq", *schemas.ORDER.names, "bad_values", isnull("reason").alias("accepted")
    )


def cdc_feed_quality(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count all CDC messages by day, table, type and outcome."""
    return changes.audit_feed_quality(Shop.at(spark, inputs).table("cdc_event"))


def order_status_funnel(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count how many of each day's orders reach each status, using the order updates the CDC router filters out."""
    return changes.compute_status_funnel(Shop.at(spark, inputs).table("cdc_event"))


def payment_reconciliation(spark: SparkSession, inputs: Location) -> DataFrame:
    """Reconcile orders with payments in the CDC feed to find unpaid orders, late payments and amount mismatches."""
    return changes.reconcile_payments(Shop.at(spark, inputs).table("cdc_event"))


def topic_delivery_audit(spark: SparkSession, inputs: Location) -> DataFrame:
    """Audit each input topic for redeliveries, out-of-order messages and arrival gaps.

    These metrics indicate how often streaming results will be revised.
    """
    shop = Shop.at(spark, inputs)
    return audits.audit_delivery_quality(
        {name: shop.table(name) for name in schemas.INPUTS if name != "user_state"}
    )


def topic_resume_from_offsets(
    spark: SparkSession,
    inputs: Location,
    run: Run | None = None,
    since: str = REPORT_DAY,
    order_position: int | None = None,
    line_position: int | None = None,
) -> DataFrame:
    """Replay the order and order line topics after the given positions and return daily delivery statistics.

    A topic with neither an explicit position nor Kafka starting offsets resumes from its position as of ``since``.
    """
    shop = Shop.at(spark, inputs)
    positions = {"order_info": order_position, "order_detail": line_position}
    for table, position in positions.items():
        if position is None and not shop.feeds[table].starts_midway:
            positions[table] = recovery.position_before(
                shop.table(table), timestamp_literal(since)
            )
    with get_or_create_run(spark, run) as run:
        feeds = recovery.redeliver(run, shop, positions)
    delivered = [
        feed.read().select(lit(topic).alias("topic"), "seq", "arrived_at")
        for topic, feed in feeds.items()
    ]
    return (
        _union_by_name(delivered)
        .groupBy("topic", utc_day("arrived_at").alias("dt"))
        .agg(
            count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _materialize_with_rejected_bodies(decoded: DataFrame, reason: str) -> DataFrame:
    return materialize(
        decoded.withColumn("body", when(isnotnull(reason), col("body"))), "decoded"
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
