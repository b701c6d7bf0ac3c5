"""Helpers for emitting results immediately and revising them when late data arrives.

No job waits for a watermark or drops late rows. Each batch recomputes the results affected by its rows, compares
them with their previous values, and writes only the changes, using its batch id as the ``revision``.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from tillflow.operators.picking import latest_per_key
from tillflow.schemas import BOOL, LONG, build_schema
from tillflow.sources.tables import KeyedTable
from tillflow.sources.topics import to_messages

get_latest_revisions = functools.partial(latest_per_key, order=["revision"])


class RevisionTable(KeyedTable):
    """A merge-on-read table to which batches append revisions. Reads return the latest row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: str | None = None,
    ):
        storage_schema = build_schema(schema, revision=LONG, withdrawn=BOOL)
        super().__init__(
            spark,
            path,
            storage_schema,
            keys,
            get_latest_revisions,
            partition,
            tombstone="withdrawn",
        )

    def read(self, *args, **kwargs) -> DataFrame:
        return super().read(*args, **kwargs).drop("revision")


def compute_revisions(
    current: DataFrame, previous: DataFrame | None, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the changes from ``previous`` (None if there are no prior rows) to ``current``.

    Both inputs must have one row per key. New and updated rows carry their old values, if any, in the ``previous``
    column. Deleted keys are marked as ``withdrawn``.
    """
    values = struct(*[name for name in current.columns if name not in keys])
    metadata_columns = {"revision": lit(batch_id).cast(LONG), "withdrawn": lit(False)}
    if previous is None:
        return current.withColumns(
            metadata_columns | {"previous": when(lit(False), values)}
        )
    after = current.select(*keys, values.alias("now"))
    before = previous.select(*keys, values.alias("previous"))
    joined = after.join(before, keys, "full")
    changed = joined.filter("NOT (now <=> previous)").withColumns(
        metadata_columns | {"withdrawn": isnull("now")}
    )
    return changed.select(*keys, "now.*", *metadata_columns, "previous")


def to_revision_messages(
    changes: DataFrame, topic: str, schema: StructType, key: str
) -> DataFrame:
    """Convert revisions to messages. Only those that correct an earlier message include the ``revision`` field."""
    versioned = changes.withColumn(
        "revision", when(isnotnull("previous"), col("revision"))
    )
    return to_messages(versioned, topic, build_schema(schema, revision=LONG), key)
