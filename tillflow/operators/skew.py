"""Hot-key detection and salted joins for skewed data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillflow.session import get_shuffle_partitions

# A group below this size is never worth splitting, regardless of its share of the rows.
MIN_HOT_ROWS = 20_000
# Buckets, salts and ranges are hash-partitioned, so several per task are needed to balance the load.
SPLITS_PER_TASK = 4
# Target number of rows for one task to sort or cache.
ROWS_PER_TASK = 200_000


def measure_key_skew(df: DataFrame, key: str) -> tuple[Column | None, int]:
    """Return a predicate matching hot keys (None if there are none) and the number of rows with a non-null key.

    A hot key has more rows than the average shuffle partition, so there are fewer hot keys than partitions.
    Rows are first counted per hash bucket to minimize the shuffle. Individual keys are then counted only in buckets
    large enough to contain a hot key.
    """
    keyed_df = df.filter(isnotnull(key))
    bucket = pmod(xxhash64(key), get_split_count(df.sparkSession))
    bucket_counts = dict(keyed_df.groupBy(bucket).count().collect())
    row_count = sum(bucket_counts.values())
    threshold = hot_limit(row_count, get_shuffle_partitions(df.sparkSession))
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    if not hot_buckets:
        return None, row_count
    key_counts = keyed_df.filter(bucket.isin(hot_buckets)).groupBy(key).count()
    hot_keys = [
        row[key] for row in key_counts.filter(col("count") > threshold).collect()
    ]
    return (col(key).isin(hot_keys) if hot_keys else None), row_count


def find_hot_keys(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot keys in ``df``, or None if there are none."""
    return measure_key_skew(df, key)[0]


def estimate_task_count(row_count: int) -> int:
    """Return the number of tasks needed to process ``row_count`` rows."""
    return math.ceil(row_count / ROWS_PER_TASK)


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits needed to distribute a group across all tasks."""
    return SPLITS_PER_TASK * get_shuffle_partitions(spark)


def hot_limit(row_count: int, num_partitions: int) -> float:
    """Return the row count above which a key is considered hot."""
    return max(MIN_HOT_ROWS, row_count / num_partitions)


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot: Column | None, spread_by: str
) -> DataFrame:
    """Inner join on ``key``, salting ``hot`` facts by a hash of ``spread_by`` and replicating their dimension rows.

    Intended for two large tables, so it always shuffles. Without salting, the result is partitioned by the join key.
    """
    dimension = dimension.hint("merge")
    if hot is None:
        return facts.join(dimension, key)
    num_salts = when(hot, get_split_count(facts.sparkSession)).otherwise(1).cast("long")
    return (
        facts.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
        .join(
            dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
            [key, "_salt"],
        )
        .drop("_salt")
    )
