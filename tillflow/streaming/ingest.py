"""Ingestion jobs that route raw app logs and CDC events to topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillflow import schemas
from tillflow.plans.changes import route_changes
from tillflow.plans.logs import REJECTED, route_logs
from tillflow.sources.tables import Table
from tillflow.streaming.runs import Run

LOG_COLLECTOR = "log_collector"
ARCHIVED_LOG = schemas.build_schema(
    schemas.RAW_FEED, topic=schemas.TEXT, dt=schemas.DATE
)
# Tables with foreign keys, in dependency order: each comes after the tables it references.
REFERENCING_TABLES = ("sku_info", "order_info", "order_detail")


def collect_logs(run: Run, requests: DataFrame) -> Table:
    """Publish well-formed log bodies to the launch or event topic, archive them, and return the archive table."""
    archive = run.tend(
        Table(run.spark, run.output / "log_archive", ARCHIVED_LOG, partition="dt")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run.together(
            lambda: run.broker.publish(batch, batch_id),
            lambda: archive.append(batch, batch_id),
        )

    run.start(
        LOG_COLLECTOR,
        route_logs(requests),
        process_batch,
        reject=when(col("topic") == REJECTED, "malformed"),
    )
    return archive


def fan_out_changes(run: Run, events: DataFrame) -> None:
    """Publish the row of each routed CDC event to its table's topic, with the change type and position.

    Dimensions are published before the rows that reference them. A consumer therefore never sees an order without
    the user changes from the same batch, even if this job crashes partway through that batch.
    """
    referencing_topics = [schemas.change_topic(table) for table in REFERENCING_TABLES]
    outcome = col("outcome")
    # Rejected events keep their full envelope for debugging; the rest need only the row payload.
    body = when(outcome == "malformed", col("body")).when(
        outcome == "routed", col("payload")
    )
    messages = (
        route_changes(events)
        .withColumn("body", body)
        .select(*schemas.MESSAGE.names, "topic", "outcome")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run.broker.publish(
            batch.filter(outcome == "routed"), batch_id, last=referencing_topics
        )

    run.start(
        "change_router",
        messages,
        process_batch,
        reject=when(outcome == "malformed", outcome),
    )
