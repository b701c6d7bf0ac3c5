"""Mergeable sketch aggregation for a small number of very large groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tillflow.session import get_shuffle_partitions


def sketch_per_group(
    df: DataFrame, keys: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Return a ``rows`` count and ``sketch`` per group. ``build`` creates partial sketches; ``merge`` combines them.

    A plain aggregation merges all of a group's partial sketches in one task. This two-level tree aggregation first
    spreads that work across sqrt(shuffle partitions) branches.
    """
    branch = spark_partition_id() % math.isqrt(get_shuffle_partitions(df.sparkSession))
    partials = df.groupBy(*keys, branch.alias("branch")).agg(
        count("*").alias("rows"), build.alias("sketch")
    )
    return partials.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), merge.alias("sketch")
    )
