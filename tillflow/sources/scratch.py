"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

import functools
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.folders import Folder

_roots: dict[str, Folder] = {}
_lock = threading.Lock()
_scope: ContextVar[list[tuple[Folder, str]]] = ContextVar("scratch_scope")


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """A new location below the folder that ``spark.checkpoint.dir`` names."""
    with _lock:
        path = _get_shared_path(spark)
        root = _roots.setdefault(path, Folder(spark, path))
    name = root.reserve(f"tillflow-{label}")
    _scope.get([]).append((root, name))
    return root / name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch paths created in a ``with`` block on exit, so they do not accumulate in streaming jobs."""
    token = _scope.set([])
    try:
        yield
    finally:
        for root, name in _scope.get():
            root.discard(name)
        _scope.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, freezes non-deterministic results and gives the optimizer accurate size statistics.
    """
    path = create_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of a ``with`` block, preserving the lineage."""
    try:
        _compute(rows.persist())
        yield rows
    finally:
        rows.unpersist()


def release_scratch() -> None:
    """Delete the scratch paths created by this process, invalidating any DataFrames that read them."""
    for root in _roots.values():
        root.discard_all()


def _compute(rows: DataFrame) -> None:
    rows.select().write.format("noop").mode("append").save()


def _get_shared_path(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{_get_local_temp_dir().name}"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillflow-", ignore_cleanup_errors=True)
