"""Spark session configuration and helpers for sharing a session between threads."""

import contextvars
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs build the same plans every few seconds, so skip call-site capture and cache the generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

DEFAULT_CONFIG = {
    # A JSON object with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Micro-batches are only cached for seconds, and compressing them costs more than all their reads.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small cached batches to avoid writing one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# On a cluster, join and window state outgrows the heap, so use RocksDB. Changelog checkpointing keeps batches short.
CLUSTER_DEFAULT_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(name: str) -> SparkSession:
    """Build a session for the CLI. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(f"tillflow {name}")
        .config(map=STARTUP_CONFIG)
        .getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's defaults to config keys that are not already set."""
    local_defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    for name, value in (
        DEFAULT_CONFIG
        | (local_defaults if is_single_process(spark) else CLUSTER_DEFAULT_CONFIG)
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, running all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | bool) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the caller's job group and return their results in order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(step))
            for step in steps
        ]
        return [future.result() for future in futures]
