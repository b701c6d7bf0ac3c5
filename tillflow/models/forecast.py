"""Hourly forecast of active devices for the coming week.

An hour's forecast is the latest week's daily level, times a weekday factor, times the hour's share of a day.
Levels and factors are medians, so a one-day campaign spike does not carry over to the next week. Factors and shares
are estimated from the full history, with each week weighted by its traffic and decayed exponentially by age.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    max_by,
    median,
    percentile,
    pmod,
    try_divide,
)

from tillflow.functions.times import pad_two_digits
from tillflow.models.learned import ModelResult
from tillflow.sources.scratch import materialize


def forecast_week(
    hourly: DataFrame, first_day: datetime.date, half_life_weeks: float = 4
) -> ModelResult:
    """Forecast the 168 hours starting at ``first_day`` from earlier ``(dt, hr, value)`` counts, alongside actuals.

    The summary holds the mean absolute error of the forecast and of a naive baseline that repeats the previous week.
    """
    offset = datediff("dt", lit(first_day))
    indexed = hourly.filter(offset < 7).select(
        floor(offset / 7).alias("week"), pmod(offset, 7).alias("weekday"), "hr", "value"
    )
    counts = materialize(indexed, "hourly-devices")
    history = counts.filter(col("week") < 0).withColumn(
        "recency", F.pow(2, col("week") / half_life_weeks)
    )
    last_two_weeks = counts.groupBy("weekday", "hr").pivot("week", [-1, 0]).sum("value")
    observed = last_two_weeks.toDF("weekday", "hr", "naive", "actual")

    hours = hourly.sparkSession.range(7 * 24).select(
        floor(col("id") / 24).cast("int").alias("weekday"),
        pad_two_digits(col("id") % 24).alias("hr"),
    )
    forecast = (
        hours.join(_expected_weekday_totals(history), "weekday", "left")
        .join(_hour_shares(history), "hr", "left")
        .join(observed, ["weekday", "hr"], "left")
        .fillna(0)
        .withColumns(
            {
                "dt": date_add(lit(first_day), "weekday"),
                "forecast": col("day_total") * col("share"),
            }
        )
    )
    errors = [
        avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "naive")
    ]
    return ModelResult(
        forecast.select("dt", "hr", "actual", "forecast"), forecast.agg(*errors)
    )


def _expected_weekday_totals(history: DataFrame) -> DataFrame:
    """Return the expected total for each weekday. The windows here hold only one row per calendar day."""
    daily_totals = history.groupBy("week", "recency", "weekday").agg(
        F.sum("value").alias("devices")
    )
    with_level = daily_totals.withColumn(
        "level", median("devices").over(Window.partitionBy("week"))
    )
    rescaled = col("devices") / col("level") * col("latest_level")
    weight = ceil(expr("level * recency"))
    return (
        with_level.withColumn(
            "latest_level", max_by("level", "week").over(Window.partitionBy())
        )
        .groupBy("weekday")
        .agg(percentile(rescaled, 0.5, weight).alias("day_total"))
    )


def _hour_shares(history: DataFrame) -> DataFrame:
    hours = history.groupBy("hr").agg(
        F.sum(col("value") * col("recency")).alias("devices")
    )
    return hours.select(
        "hr",
        try_divide("devices", F.sum("devices").over(Window.partitionBy())).alias(
            "share"
        ),
    )
