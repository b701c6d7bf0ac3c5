"""Sessionization of activity spans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_session_start(
    spans: DataFrame, key: str, start: str, end: str, gap: int
) -> DataFrame:
    """Add ``session_start`` to each span, starting a new session after inactivity longer than ``gap``.

    Callers pre-aggregate events to one span per key and time bucket of length ``gap``, which cannot contain a session
    boundary. The window partition size is therefore bounded by the time range, even for hot keys.
    """
    window = Window.partitionBy(key).orderBy(start)
    previous_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_start = when(
        previous_end.isNull() | (col(start) - previous_end > gap), col(start)
    )
    return spans.withColumn("session_start", new_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )
