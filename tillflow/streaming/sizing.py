"""Partition sizing that keeps streaming tasks small regardless of batch size.

Spark sizes tasks by compressed bytes, while a batch is cached decoded and uncompressed, at about five times that size.
"""

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from tillflow.operators.skew import estimate_task_count
from tillflow.session import setting, get_shuffle_partitions

# Upper bound in bytes for each config while jobs run.
CONFIG_UPPER_BOUNDS = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8 << 20,
}
# Multiple of the median partition size above which AQE splits a skewed join partition.
SKEW_FACTOR = 2

# Per session: the original shuffle partition count, followed by the counts required by in-flight batches.
_sizing_requirements: dict[SparkSession, list[int]] = {}
_lock = threading.Lock()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap session configs at ``CONFIG_UPPER_BOUNDS`` and ``SKEW_FACTOR``, preserving lower values."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as config_overrides:
        for config_key, max_bytes in CONFIG_UPPER_BOUNDS.items():
            current_value = spark.conf.get(config_key, None)
            if current_value is None or parse_bytes(current_value) > max_bytes:
                config_overrides.enter_context(
                    setting(spark, config_key, str(max_bytes))
                )
        skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
        if float(spark.conf.get(skew_factor_key)) > SKEW_FACTOR:
            config_overrides.enter_context(
                setting(spark, skew_factor_key, str(SKEW_FACTOR))
            )
        yield


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to fit the given row count, since Spark only coalesces partitions.

    Jobs share a session, so the largest in-flight batch sets the count, and the last to finish restores the original.
    """
    num_partitions = estimate_task_count(rows)
    with _lock:
        partition_counts = _sizing_requirements.setdefault(
            spark, [get_shuffle_partitions(spark)]
        )
        partition_counts.append(num_partitions)
        spark.conf.set("spark.sql.shuffle.partitions", max(partition_counts))
    try:
        yield
    finally:
        with _lock:
            del partition_counts[partition_counts.index(num_partitions, 1)]
            if len(partition_counts) == 1:
                del _sizing_requirements[spark]
            spark.conf.set("spark.sql.shuffle.partitions", max(partition_counts))
