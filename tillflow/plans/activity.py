"""Device activity and retention metrics from app launches.

Launches are first deduplicated to one row per device and day. A window partitioned by device then holds at most one
row per calendar day, regardless of how many events the device logged.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    grouping,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tillflow import schemas
from tillflow.functions.nulls import is_non_empty
from tillflow.functions.times import epoch_ms_parts, utc_hour
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import lookup_join
from tillflow.operators.picking import first_per_key
from tillflow.sources.scratch import materialize

BREAKDOWN_COLUMNS = ("ar", "ch", "vc")
WEEK_DAYS, MONTH_DAYS = 7, 30


def to_device_day_rows(launches: DataFrame) -> DataFrame:
    """Project launches to the daily device table schema, keeping ``seq``."""
    return launches.withColumns(epoch_ms_parts("ts")).select(
        *schemas.DEVICE_DAY.names, "seq"
    )


def filter_launches_between(
    launches: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Filter launches to ``[start, end)``, comparing the raw ``ts`` column to allow predicate pushdown."""
    return launches.filter(
        (col("ts") >= unix_millis(start)) & (col("ts") < unix_millis(end))
    )


def earliest_launches(launches: DataFrame) -> DataFrame:
    """Return the first launch per device and day by device timestamp, in the daily device table schema."""
    return to_device_day_rows(first_per_key(launches, ["dt", "mid"], ["ts", "seq"]))


def devices_by_hour(launches: DataFrame) -> DataFrame:
    """Count devices as ``value`` per ``dt`` and ``hr`` of first launch, so hourly counts sum to the daily total."""
    earliest = launches.groupBy("dt", "mid").agg(F.min("ts").alias("ts"))
    return earliest.groupBy("dt", utc_hour(timestamp_millis("ts")).alias("hr")).agg(
        count("*").alias("value")
    )


def stored_devices_by_hour(device_days: DataFrame) -> DataFrame:
    """Count rows of the daily device table per hour and add the daily total."""
    hourly_counts = device_days.groupBy("dt", "hr").agg(count("*").alias("devices"))
    return hourly_counts.withColumn(
        "day_devices", F.sum("devices").over(Window.partitionBy("dt"))
    )


def device_breakdown(device_days: DataFrame) -> DataFrame:
    """Count daily devices for every grouping set of area, channel and version, labeled by ``grouped_by``."""
    base_counts = device_days.groupBy("dt", *BREAKDOWN_COLUMNS).count()
    grouping_sets = [
        ["dt", *subset]
        for size in range(4)
        for subset in itertools.combinations(BREAKDOWN_COLUMNS, size)
    ]
    label = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in BREAKDOWN_COLUMNS]
    )
    return (
        base_counts.groupingSets(grouping_sets, "dt", *BREAKDOWN_COLUMNS)
        .agg(
            when(label == "", "all").otherwise(label).alias("grouped_by"),
            F.sum("count").alias("devices"),
        )
        .select("dt", "grouped_by", *BREAKDOWN_COLUMNS, "devices")
    )


def device_lifecycle_counts(launches: DataFrame) -> DataFrame:
    """Count new, retained and returned devices per day, plus those that lapsed since the previous day."""
    days_since_last = datediff("dt", lag("dt").over(_device_window()))
    stage = (
        when(days_since_last.isNull(), "new")
        .when(days_since_last == 1, "retained")
        .otherwise("returned")
    )
    device_days = _active_days(launches).select(
        "dt",
        stage.alias("stage"),
        _days_to_next_activity().eqNullSafe(1).alias("stays"),
    )
    lapsed_record = when(
        ~col("stays"),
        struct(date_add("dt", 1).alias("dt"), lit("lapsed").alias("stage")),
    )
    stages = ("new", "retained", "returned", "lapsed")
    return (
        device_days.select(
            inline(array_compact(array(struct("dt", "stage"), lapsed_record)))
        )
        .groupBy("dt")
        .agg(
            count_if(col("stage") != "lapsed").alias("active_devices"),
            *[
                count_if(col("stage") == name).alias(f"{name}_devices")
                for name in stages
            ],
        )
        .filter(col("active_devices") > 0)
    )


def retention_cohorts(launches: DataFrame) -> DataFrame:
    """Compute retention by day offset for each daily cohort of new devices."""
    device_days = _active_days(launches).withColumn(
        "cohort_dt", F.min("dt").over(Window.partitionBy("mid"))
    )
    return (
        device_days.groupBy(
            "cohort_dt", datediff("dt", "cohort_dt").alias("day_offset")
        )
        .agg(count("*").alias("devices"))
        .withColumn(
            "cohort_size",
            first("devices").over(
                Window.partitionBy("cohort_dt").orderBy("day_offset")
            ),
        )
        .withColumn("retention", col("devices") / col("cohort_size"))
    )


def rolling_active_device_counts(launches: DataFrame) -> DataFrame:
    """Compute exact distinct device counts over trailing 1-, 7- and 30-day windows (DAU, WAU and MAU).

    Each active day counts only until the device's next active day, so no device is counted twice. This turns distinct
    counts into sums, so only daily aggregates, rather than individual devices, are exploded across the window.
    """
    span_days = least(_days_to_next_activity(), lit(MONTH_DAYS))
    span_counts = (
        _active_days(launches)
        .select("dt", span_days.alias("reach"))
        .groupBy("dt", "reach")
        .count()
    )
    exploded = span_counts.withColumn(
        "age", explode(sequence(lit(0), col("reach") - 1))
    )
    window_days = {"dau": 1, "wau": WEEK_DAYS, "mau": MONTH_DAYS}
    return (
        exploded.groupBy(date_add("dt", "age").alias("dt"))
        .agg(
            *[
                F.sum(when(col("age") < days, col("count"))).alias(name)
                for name, days in window_days.items()
            ]
        )
        .filter(isnotnull("dau"))
        .withColumn("stickiness", col("dau") / col("mau"))
    )


def compute_activity_streaks(launches: DataFrame) -> DataFrame:
    """Return each device's active day count, number of consecutive-day streaks and longest streak."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_key = date_sub("dt", row_number().over(_device_window()))
    streaks = (
        _active_days(launches)
        .withColumn("run", streak_key)
        .groupBy("mid", "run")
        .agg(
            count("*").cast("int").alias("days"),
            F.min("dt").alias("start"),
            F.max("dt").alias("end"),
        )
    )
    return streaks.groupBy("mid").agg(
        F.sum("days").cast("int").alias("active_days"),
        count("*").cast("int").alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("start", struct(-col("days"), "start")).alias("longest_start"),
        F.max("end").alias("last_dt"),
    )


def resolve_device_identities(logs: DataFrame) -> DataFrame:
    """Group devices connected through shared accounts, identifying each group by its minimum ``mid``."""
    account = when(is_non_empty("uid"), col("uid")).alias("uid")
    sign_ins = materialize(
        logs.filter(is_non_empty("mid")).select("mid", account).distinct(), "sign-ins"
    )
    # Linking each device to one anchor per account yields the same connected components as linking all pairs.
    anchors = (
        sign_ins.filter(isnotnull("uid"))
        .groupBy("uid")
        .agg(F.min("mid").alias("anchor"))
    )
    edges = lookup_join(sign_ins, anchors, "uid")
    components = connected_components(edges.select("mid", "anchor")).withColumnRenamed(
        "node", "mid"
    )

    devices = (
        edges.groupBy("mid")
        .agg(count_if(col("anchor") == col("mid")).alias("anchored_accounts"))
        .join(components, "mid", "left")
        .withColumn("component", coalesce("component", "mid"))
    )
    identities = devices.groupBy("component").agg(
        F.min("mid").alias("identity_mid"),
        count("*").alias("devices"),
        F.sum("anchored_accounts").alias("accounts"),
    )
    return lookup_join(devices, identities, "component").select(
        "mid", "identity_mid", "devices", "accounts"
    )


def _active_days(launches: DataFrame) -> DataFrame:
    return launches.select("mid", "dt").distinct()


def _device_window():
    return Window.partitionBy("mid").orderBy("dt")


def _days_to_next_activity() -> Column:
    return datediff(lead("dt").over(_device_window()), "dt")
