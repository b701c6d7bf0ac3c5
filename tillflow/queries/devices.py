"""Jobs and reports on active devices and app usage."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import activity, audits, estimates
from tillflow.queries.defaults import get_or_create_run, resolve_output_path
from tillflow.shop import Location, Shop
from tillflow.sources.tables import overwrite_table
from tillflow.streaming import devices, paths
from tillflow.streaming.runs import Run


def dau_job(spark: SparkSession, inputs: Location, run: Run | None = None) -> DataFrame:
    """Maintain the daily active device table, which holds the first launch to arrive per device and day."""
    with get_or_create_run(spark, run) as run:
        table = devices.maintain_daily_devices(run, Shop.at(spark, inputs).log_stream())
    return table.read().drop("seq")


def raw_logs_to_hourly_dau(
    spark: SparkSession, inputs: Location, run: Run | None = None
) -> DataFrame:
    """Run the log pipeline end to end from raw request bodies and return stored device counts per day and hour."""
    with get_or_create_run(spark, run) as run:
        table = paths.logs_to_daily_devices(run, Shop.at(spark, inputs))
    return activity.stored_devices_by_hour(table.read())


def first_launch_backfill(
    spark: SparkSession, inputs: Location, output: str | None = None
) -> DataFrame:
    """Backfill the daily device table from historical logs, keeping the earliest launch per device and day."""
    table = devices.get_daily_device_table(spark, resolve_output_path(spark, output))
    table.replace(activity.earliest_launches(Shop.at(spark, inputs).launches))
    return table.read().drop("seq")


def stream_new_devices(
    spark: SparkSession, inputs: Location, run: Run | None = None
) -> DataFrame:
    """Maintain a registry of each device's first and last launch."""
    with get_or_create_run(spark, run) as run:
        registry = devices.maintain_device_registry(
            run, Shop.at(spark, inputs).log_stream()
        )
    return registry.read().drop("seq")


def stream_device_sessions(
    spark: SparkSession,
    inputs: Location,
    run: Run | None = None,
    idle_minutes: int = 30,
) -> DataFrame:
    """Maintain a session table by sessionizing each device's logs with an inactivity gap of ``idle_minutes``."""
    with get_or_create_run(spark, run) as run:
        sessions = devices.maintain_sessions(
            run, Shop.at(spark, inputs).log_stream(), idle_minutes
        )
    return sessions.read().drop("batch_id")


def device_lifecycle_daily(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count new, retained, returning and lapsed devices per day."""
    return activity.device_lifecycle_counts(Shop.at(spark, inputs).launches)


def dau_breakdown(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count daily active devices by every combination of area, channel and app version."""
    return activity.device_breakdown(
        activity.earliest_launches(Shop.at(spark, inputs).launches)
    )


def device_retention_cohorts(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute day-N retention for each daily cohort of new devices."""
    return activity.retention_cohorts(Shop.at(spark, inputs).launches)


def rolling_active_devices(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active device counts."""
    return activity.rolling_active_device_counts(Shop.at(spark, inputs).launches)


def device_active_streaks(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find each device's streaks of consecutive active days."""
    return activity.compute_activity_streaks(Shop.at(spark, inputs).launches)


def device_user_components(spark: SparkSession, inputs: Location) -> DataFrame:
    """Resolve identities by linking devices that share user accounts."""
    return activity.resolve_device_identities(Shop.at(spark, inputs).logs)


def device_clock_audit(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count logs that lack a device id or timestamp, are future-dated or arrived late, per day and app version."""
    return audits.audit_log_timestamps(Shop.at(spark, inputs).logs)


def approx_active_devices(
    spark: SparkSession, inputs: Location, output: str | None = None
) -> DataFrame:
    """Store a small sketch per day and channel, and use them to estimate daily, weekly and monthly active devices."""
    sketches = estimates.build_device_sketches(Shop.at(spark, inputs).launches)
    return estimates.estimate_active_devices(
        overwrite_table(
            sketches,
            f"{resolve_output_path(spark, output)}/device_sketches",
            partition="dt",
        )
    )


def approx_heavy_devices(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find each day's heavy-hitter device ids, such as placeholders and bots, with estimated log counts."""
    return estimates.estimate_heavy_hitter_devices(Shop.at(spark, inputs).logs)
