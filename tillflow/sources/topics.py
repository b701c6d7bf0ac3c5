"""Message topics backed by Kafka or directories, and JSON serialization of their records."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.documents import deserialize_document, serialize_document
from tillflow.operators.decoding import decode_record, with_document
from tillflow.sources.feeds import BatchFeed, Feed, format_batch_name
from tillflow.sources.folders import Folder

# Offsets from different Kafka partitions are interleaved into one seq, which supports up to this many partitions.
MAX_KAFKA_PARTITIONS = 1 << 16

StartingOffsets = str | Mapping[str, Mapping[int, int]]


class Broker(ABC):
    """Named topics of ``schemas.MESSAGE`` rows. Replayed batches are redelivered unless ``exactly_once`` is set."""

    exactly_once = False

    @abstractmethod
    def topic(self, name: str) -> Feed:
        """Subscribe to a topic."""

    @abstractmethod
    def follow(self, name: str, offsets: Mapping[int, int]) -> DataFrame:
        """Stream a topic's messages with their ``partition`` and ``offset``, from ``offsets`` (default: earliest)."""

    @abstractmethod
    def ends(self, name: str) -> dict[int, int]:
        """Return the exclusive end offset of each partition of a topic."""

    @abstractmethod
    def publish(
        self, messages: DataFrame, batch_id: int, last: Sequence[str] = ()
    ) -> None:
        """Publish each message in a micro-batch to the topic in its ``topic`` column.

        The topics in ``last`` are published sequentially, after all other topics.
        """


class FolderBroker(Broker):
    """Topics stored as ``topic=<name>`` directories. Each has a single producer, whose batch IDs serve as offsets."""

    exactly_once = True

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def topic(self, name: str) -> Feed:
        return BatchFeed(self.spark, self.folder / f"topic={name}", schemas.MESSAGE)

    def follow(self, name: str, offsets: Mapping[int, int]) -> DataFrame:
        offset = regexp_extract("_metadata.file_path", r"=(\d+)/[^/]*$", 1).cast("long")
        messages = (
            self.topic(name)
            .stream()
            .withColumns({"partition": lit(0), "offset": offset})
        )
        return messages.filter(col("offset") >= offsets.get(0, 0))

    def ends(self, name: str) -> dict[int, int]:
        batches = self.folder.glob(f"topic={name}/{format_batch_name('*')}")
        return {
            0: max((int(batch.rpartition("=")[2]) + 1 for batch in batches), default=0)
        }

    def publish(
        self, messages: DataFrame, batch_id: int, last: Sequence[str] = ()
    ) -> None:
        publish_order = {
            f"topic={name}": rank for rank, name in enumerate(last, start=1)
        }
        with self.folder.drafts(
            _select_message_columns(messages), "topic"
        ) as staging_dirs:
            for topic in sorted(
                staging_dirs, key=lambda topic: publish_order.get(topic, 0)
            ):
                target = f"{topic}/{format_batch_name(batch_id)}"
                if not self.folder.exists(target):
                    self.folder.move(staging_dirs[topic], target)


class KafkaBroker(Broker):
    """Kafka topics with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    ``group`` is an optional consumer group ID. ``start`` applies only when a job has no saved progress:
    ``earliest``, ``latest``, or starting offsets by topic and partition, with unlisted topics read from the earliest.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        messages_per_batch: int | None = None,
        group: str | None = None,
        start: StartingOffsets = "earliest",
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers}
        self.messages_per_batch = messages_per_batch
        self.group = group
        self.start = start

    def topic(
        self, name: str, start: str | Mapping[int, int] | None = None
    ) -> "KafkaTopic":
        start = start or (
            self.start
            if isinstance(self.start, str)
            else self.start.get(name, "earliest")
        )
        stream_options = {
            "startingOffsets": (
                start if isinstance(start, str) else json.dumps({name: dict(start)})
            )
        }
        if self.group:
            stream_options["kafka.group.id"] = self.group
        if self.messages_per_batch:
            stream_options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return KafkaTopic(
            self.spark,
            self.options | {"subscribe": name, "includeHeaders": "true"},
            stream_options,
        )

    def follow(self, name: str, offsets: Mapping[int, int]) -> DataFrame:
        return self.topic(name, offsets or "earliest").stream("partition", "offset")

    def ends(self, name: str) -> dict[int, int]:
        offsets_df = self.topic(name).read("partition", "offset")
        return dict(offsets_df.groupBy("partition").agg(F.max("offset") + 1).collect())

    def publish(
        self, messages: DataFrame, batch_id: int, last: Sequence[str] = ()
    ) -> None:
        records = to_kafka_records(messages)
        topic = col("topic")
        for topic_filter in [~topic.isin(*last), *[topic == name for name in last]]:
            records.filter(topic_filter).write.format("kafka").options(
                **self.options
            ).save()


class KafkaTopic(Feed):
    """A subscription to a single Kafka topic."""

    def __init__(
        self,
        spark: SparkSession,
        options: dict[str, str],
        stream_options: dict[str, str],
    ):
        self.spark = spark
        self.options = options
        self.stream_options = options | stream_options
        self.starts_midway = stream_options["startingOffsets"] != "earliest"

    def stream(self, *extra_cols: str) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.stream_options),
            *extra_cols,
        )

    def read(self, *extra_cols: str) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.options), *extra_cols
        )


class ChangeFeed(Feed):
    """A table's CDC topic, decoded using the table's declared schema."""

    def __init__(self, broker: Broker, table: str):
        self.messages = broker.topic(schemas.change_topic(table))
        self.table = table
        self.starts_midway = self.messages.starts_midway

    def stream(self) -> DataFrame:
        return self._decode(self.messages.stream())

    def read(self) -> DataFrame:
        return self._decode(self.messages.read())

    def _decode(self, messages: DataFrame) -> DataFrame:
        decoded = decode_record(
            with_document(messages), schemas.CAPTURED_TABLES[self.table]
        )
        return decoded.select(*schemas.INPUTS[self.table].names)


class RecordFeed(Feed):
    """A topic of records serialized by ``to_messages``, decoded using ``schema``."""

    def __init__(self, broker: Broker, topic: str, schema: StructType):
        self.messages = broker.topic(topic)
        self.schema = schema

    def stream(self) -> DataFrame:
        return from_messages(self.messages.stream(), self.schema)

    def read(self) -> DataFrame:
        return from_messages(self.messages.read(), self.schema)


def to_messages(df: DataFrame, topic: str, schema: StructType, key: str) -> DataFrame:
    """Serialize records as JSON messages for ``topic``, preserving their position and arrival time."""
    return df.select(
        lit(topic).alias("topic"),
        *schemas.POSITION.names,
        col(key).cast("string").alias("key"),
        serialize_document(schema.names).alias("body"),
    )


def from_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages produced by ``to_messages`` into records."""
    return messages.select(
        *schemas.POSITION.names, inline(array(deserialize_document("body", schema)))
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, storing position, arrival time and change type as headers."""
    header_cols = {
        "seq": col("seq"),
        "arrived_at": unix_micros("arrived_at"),
        "change_type": col("change_type"),
    }
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_cols.items()
    ]
    return _select_message_columns(messages).select(
        "topic", "key", col("body").alias("value"), array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert Kafka records to messages, retaining ``extra_cols``.

    Records from other producers fall back to Kafka metadata for their position and arrival time.
    """

    def get_header(name: str) -> Column:
        return get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    fallback_seq = col("offset") * MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(
        coalesce(get_header("seq").try_cast("bigint"), fallback_seq).alias("seq"),
        coalesce(
            timestamp_micros(get_header("arrived_at").try_cast("bigint")), "timestamp"
        ).alias("arrived_at"),
        get_header("change_type").alias("change_type"),
        col("key").cast("string"),
        col("value").cast("string").alias("body"),
        *extra_cols,
    )


def _select_message_columns(messages: DataFrame) -> DataFrame:
    """Select the topic and message columns, filling missing optional columns with nulls."""
    return messages.to(schemas.build_schema(schemas.MESSAGE, topic=schemas.TEXT))
