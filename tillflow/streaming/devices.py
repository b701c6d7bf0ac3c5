"""Streaming jobs over flattened app logs.

Devices upload logs days late and their clocks are unreliable, so none of these jobs uses a watermark. Each upserts
into its table instead, so late logs are never dropped.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tillflow import schemas
from tillflow.operators.picking import first_per_key, latest_per_key
from tillflow.operators.ranges import Ranges
from tillflow.operators.spans import with_session_start
from tillflow.plans.activity import to_device_day_rows
from tillflow.plans.logs import launches, log_defect_reason, filter_valid_logs
from tillflow.schemas import BOOL, DATE, LONG, TEXT, build_schema
from tillflow.sources.tables import KeyedTable
from tillflow.streaming.deliveries import StreamDeduplicator
from tillflow.streaming.runs import Run

REGISTERED_DEVICE = build_schema(
    mid=TEXT, first_dt=DATE, first_ts=LONG, last_ts=LONG, first_ch=TEXT, first_vc=TEXT
)
SESSION = build_schema(mid=TEXT, start_ts=LONG, end_ts=LONG, logs=LONG, launches=LONG)


def get_daily_device_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the daily active devices table, partitioned by day, with each device's lowest-``seq`` launch."""
    schema = build_schema(schemas.DEVICE_DAY, seq=LONG)
    return KeyedTable(
        spark,
        f"{output_dir}/daily_devices",
        schema,
        ["dt", "mid"],
        first_per_key,
        partition="dt",
    )


def maintain_daily_devices(run: Run, logs: DataFrame) -> KeyedTable:
    """Maintain a table of the first launch received for each device and day."""
    table = run.tend(get_daily_device_table(run.spark, run.output.path))

    def process_batch(batch: DataFrame, _: int) -> None:
        table.upsert(to_device_day_rows(batch))

    run.start(
        "daily_devices",
        logs.filter("is_launch"),
        process_batch,
        reject=log_defect_reason(),
    )
    return table


def get_device_registry(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the device registry table."""
    schema = build_schema(REGISTERED_DEVICE, seq=LONG)
    return KeyedTable(
        spark, f"{output_dir}/device_register", schema, ["mid"], _merge_registrations
    )


def maintain_device_registry(run: Run, logs: DataFrame) -> KeyedTable:
    """Track each device's first and last launch by event time (the device's own clock)."""
    registry = run.tend(get_device_registry(run.spark, run.output.path))
    entries = launches(logs).selectExpr(
        "mid",
        "dt AS first_dt",
        "ts AS first_ts",
        "ts AS last_ts",
        "ch AS first_ch",
        "vc AS first_vc",
        "seq",
    )
    run.start("device_register", entries, registry.upsert)
    return registry


def maintain_sessions(run: Run, logs: DataFrame, idle_minutes: int = 30) -> KeyedTable:
    """Sessionize each device's logs. A late log may extend a stored session, or merge two and delete the second."""
    gap_ms = idle_minutes * 60_000
    sessions = KeyedTable(
        run.spark,
        run.output / "device_sessions",
        build_schema(SESSION, batch_id=LONG, superseded=BOOL),
        ["mid", "start_ts"],
        functools.partial(latest_per_key, order=["batch_id"]),
        tombstone="superseded",
    )

    def upsert_sessions(events: DataFrame, batch_id: int) -> None:
        partial_sessions = events.groupBy("mid", expr(f"ts div {gap_ms}")).agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count_if(~col("as_launch")).alias("logs"),
            count_if("as_launch").alias("launches"),
        )
        within_gap = Ranges.of(events, "ts", gap_ms.bit_length()).reach(
            "start_ts", "end_ts", margin=gap_ms
        )
        existing = sessions.read(
            matching=events.select("mid").distinct(), where=within_gap
        )
        changes = _compute_session_changes(
            existing.select(*SESSION.names),
            partial_sessions.select(*SESSION.names),
            gap_ms,
        )
        sessions.upsert(changes.withColumn("batch_id", lit(batch_id)), batch_id)

    # A device's timestamp counts once as a log and, separately, once as a launch; either may arrive in any batch.
    as_launch = explode(array_distinct(array(lit(False), "is_launch"))).alias(
        "as_launch"
    )
    events = filter_valid_logs(logs).select("seq", "ts", "mid", as_launch)
    deduplicator = StreamDeduplicator(
        run, "device_sessions", events.schema, ["ts", "mid", "as_launch"]
    )
    run.start("device_sessions", events, deduplicator.before(upsert_sessions))
    return run.tend(sessions)


def _merge_registrations(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    first = F.min(struct("first_ts", "seq", "first_dt", "first_ch", "first_vc")).alias(
        "first"
    )
    return (
        entries.groupBy(*keys)
        .agg(first, F.max("last_ts").alias("last_ts"))
        .select(*keys, "first.*", "last_ts")
    )


def _compute_session_changes(
    existing: DataFrame, incoming: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the new and extended sessions, plus a tombstone for each existing session merged into another."""
    intervals = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    is_superseded = ~col("is_new") & (col("start_ts") != col("session_start"))
    sessionized = with_session_start(
        intervals, "mid", "start_ts", "end_ts", gap_ms
    ).withColumn(
        "superseded", explode(array_distinct(array(lit(False), is_superseded)))
    )
    start = when(col("superseded"), col("start_ts")).otherwise(col("session_start"))
    return (
        sessionized.groupBy("mid", start.alias("start_ts"), "superseded")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("logs").alias("logs"),
            F.sum("launches").alias("launches"),
            F.max("is_new").alias("has_grown"),
        )
        .filter("superseded OR has_grown")
    )
