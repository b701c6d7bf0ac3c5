"""Classify app logs as launches or other events, and flatten them into typed columns.

Raw request bodies and the typed log topic are normalized to the same flat schema: ``seq``, ``arrived_at``,
``is_launch``, the device columns and ``ts``, the device timestamp in epoch milliseconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    timestamp_millis,
    when,
)

from tillflow import schemas
from tillflow.functions.documents import (
    get_non_negative_int_field,
    has_field,
    get_field,
    get_string_field,
)
from tillflow.functions.nulls import is_non_empty
from tillflow.functions.times import is_valid_epoch_ms, utc_day
from tillflow.operators.decoding import with_document

LAUNCH_TOPIC = "start"
EVENT_TOPIC = "event"
REJECTED = "rejected"


def route_logs(requests: DataFrame) -> DataFrame:
    """Add each request's ``topic`` and archive date ``dt``, using the device timestamp or else the arrival time."""
    topic = (
        when(isnull("document"), REJECTED)
        .when(has_field("start"), LAUNCH_TOPIC)
        .otherwise(EVENT_TOPIC)
    )
    day = utc_day(coalesce(timestamp_millis("ts"), "arrived_at"))
    return _parse_log_bodies(requests, exact_numbers=False).select(
        *schemas.RAW_FEED.names, topic.alias("topic"), day.alias("dt")
    )


def decode_logs(requests: DataFrame) -> DataFrame:
    """Parse and flatten requests, keeping the raw body and recording any rejection reason in ``defect``."""
    is_parsed = isnotnull("document")
    flattened = _parse_log_bodies(requests).withColumns(
        {
            "is_launch": when(is_parsed, has_field("start")),
            **{name: get_field(f"common.{name}") for name in schemas.DEVICE.names},
        }
    )
    return flattened.withColumn(
        "defect", when(is_parsed, log_defect_reason()).otherwise("malformed")
    ).drop("document")


def to_typed_logs(requests: DataFrame) -> DataFrame:
    """Parse raw request bodies into the schema of the typed log topic."""
    device = struct(
        *[get_field(f"common.{name}").alias(name) for name in schemas.DEVICE.names]
    )
    typed = _parse_log_bodies(requests).withColumns(
        {"common": device, "start_json": get_field("start")}
    )
    return typed.select(*schemas.INPUTS["app_log"].names)


def flatten_logs(app_log: DataFrame) -> DataFrame:
    """Convert records from the typed log topic to the flat schema."""
    return app_log.select(
        *schemas.POSITION.names,
        is_non_empty("start_json").alias("is_launch"),
        "common.*",
        "ts",
    )


def log_defect_reason() -> Column:
    """Return the rejection reason for a flattened log with no device id or an invalid timestamp; null if valid."""
    is_invalid_ts = isnull("ts") | ~is_valid_epoch_ms(col("ts"))
    return when(~is_non_empty("mid"), "no_mid").when(is_invalid_ts, "bad_ts")


def filter_valid_logs(logs: DataFrame) -> DataFrame:
    """Keep valid flattened logs, using predicates that can be pushed down to the scan."""
    return logs.filter(is_non_empty("mid") & is_valid_epoch_ms(col("ts")))


def launches(logs: DataFrame) -> DataFrame:
    """Return valid launch events from flattened logs, with their event date ``dt``."""
    return (
        filter_valid_logs(logs)
        .filter("is_launch")
        .withColumn("dt", utc_day(timestamp_millis("ts")))
    )


def extract_page_events(messages: DataFrame) -> DataFrame:
    """Extract page events with their device id, timestamp, ``dt``, ``page_id`` and dwell time ``stay`` in seconds."""
    pages = _parse_log_bodies(messages).select(
        *schemas.POSITION.names,
        get_field("common.mid").alias("mid"),
        "ts",
        utc_day(timestamp_millis("ts")).alias("dt"),
        get_string_field("page.page_id").alias("page_id"),
        get_non_negative_int_field("page.stay_s").try_cast("int").alias("stay"),
        "body",
    )
    return pages.filter(is_non_empty("page_id")).withColumn(
        "body", when(log_defect_reason().isNotNull(), col("body"))
    )


def _parse_log_bodies(requests: DataFrame, exact_numbers: bool = True) -> DataFrame:
    """Add the parsed ``document`` and the device timestamp ``ts``, which is null unless it is an in-range integer."""
    parsed = with_document(requests, exact_numbers).withColumn(
        "ts", get_non_negative_int_field("ts")
    )
    return parsed.withColumn("ts", when(is_valid_epoch_ms(col("ts")), col("ts")))
