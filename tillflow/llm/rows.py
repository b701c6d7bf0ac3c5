"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from tillflow.llm.arrays import byte_batches
from tillflow.operators.joins import BYTES_PER_ENTRY, MAX_BROADCAST_KEY_BYTES
from tillflow.session import setting
from tillflow.sources.scratch import materialize, create_scratch_path, scratch_scope

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already configures a size.

    Each task holds several copies of a batch off-heap, where Spark neither tracks nor spills them.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cleaning up the shuffle files used to compute it."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, True):
        return materialize(df, label)


def checkpoint_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint the result of ``build`` like ``checkpoint_to_storage``, then delete its intermediate checkpoints."""
    path = create_scratch_path(spark, label)
    with scratch_scope(), setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts, in batches of about 1 MB. No other column leaves the JVM."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch]) for batch in byte_batches(texts)] or [func(texts)]
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF into a filter on its result.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        sanitize_utf8(text)
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, which need not be installed on the executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop null ids and deduplicate by ``key``, keeping the row whose JSON has the highest hash.

    Only the ids are shuffled to detect duplicates, and only rows with duplicate ids are shuffled to resolve them.
    """
    df = df.filter(isnotnull(key))
    duplicate_ids = (
        df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    duplicate_ids = checkpoint_to_storage(duplicate_ids, "repeated-ids")
    if duplicate_ids.isEmpty():
        return df
    candidates = df.join(duplicate_ids, key, "left_semi").select(
        col(key).alias("id"), struct("*").alias("row")
    )
    deduplicated = candidates.groupBy("id").agg(
        max_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return (
        df.join(duplicate_ids, key, "left_anti")
        .unionByName(deduplicated.select("row.*"))
        .select(*quoted_columns(df))
    )


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` on the single integer column of ``ids``, broadcasting ``ids`` if it is small enough."""
    ids = checkpoint_to_storage(ids, "unwanted-ids")
    can_broadcast = ids.count() * (8 + BYTES_PER_ENTRY) <= MAX_BROADCAST_KEY_BYTES
    return df.join(
        F.broadcast(ids) if can_broadcast else ids, ids.columns, "left_anti"
    ).select(*quoted_columns(df))


def quoted_columns(df: DataFrame) -> list[str]:
    """Return the column names of ``df``, backtick-quoted so that ``select`` treats them literally."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    Null and negative labels are ignored. Identical texts are deduplicated, keeping the highest label.
    """
    valid = labels.select("doc_id", col(label).cast("int").alias("label")).filter(
        "doc_id IS NOT NULL AND label >= 0"
    )
    sample = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = documents.select("doc_id", sanitize_utf8("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    per_document = texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )
    return per_document.groupBy("text").agg(F.max("label").alias("label"))
