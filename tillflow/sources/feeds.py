"""Feeds: data sources that support both streaming and batch reads."""

import functools
import math
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillflow.schemas import build_schema
from tillflow.sources.folders import Folder

# Below this many bytes per core, a feed may have too few files or row groups to use every core.
SPLIT_BYTES = 16 << 20


class Feed(ABC):
    """A source with a declared schema. If ``starts_midway`` is set, its stream skips rows before a starting offset."""

    starts_midway = False

    @abstractmethod
    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows received so far. Each call picks up newly arrived data."""

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` across all cores for expensive per-row work. A large feed is never shuffled."""
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return (
            df.repartition(num_cores, "seq")
            if self.size() < num_cores * SPLIT_BYTES
            else df
        )

    def size(self) -> float:
        """Return the number of bytes received so far, or infinity if unknown."""
        return math.inf


class ParquetFeed(Feed):
    """A feed backed by one Parquet file, or by a directory to which files are added in arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.files_per_batch = files_per_batch

    def stream(self) -> DataFrame:
        if not self.folder.exists():
            raise FileNotFoundError(f"There is no input at {self.folder.path}.")
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the streaming source also accepts a single file.
        parent, name = posixpath.split(self.folder.path)
        return reader.parquet(posixpath.join(parent, "{" + name + "}"))

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )

    def size(self) -> float:
        return self.folder.size()


class BatchFeed(ParquetFeed):
    """A feed with one directory per micro-batch, written by one job and consumed by downstream jobs."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, build_schema(schema))

    def stream(self) -> DataFrame:
        self.folder.make()
        return super().stream()

    def read(self) -> DataFrame:
        return (
            super().read()
            if self.folder.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch atomically and idempotently."""
        if not self.folder.exists(format_batch_name(batch_id)):
            with self.folder.drafts(df.to(self.schema)) as staging_dirs:
                for staging_dir in staging_dirs.values():
                    self.folder.move(staging_dir, format_batch_name(batch_id))


class InterleavedInput(Feed):
    """A single input extracted from a feed built with ``interleave_inputs``."""

    def __init__(self, feed: Feed, name: str, schema: StructType):
        self.feed = feed
        self.name = name
        self.schema = schema

    def stream(self) -> DataFrame:
        return self._own(self.feed.stream())

    def read(self) -> DataFrame:
        return self._own(self.feed.read())

    def _own(self, df: DataFrame) -> DataFrame:
        return df.filter(col("input") == self.name).select(*self.schema.names)


def interleave_inputs(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union inputs so a job consumes them in sync. Rows are tagged with their ``input``; missing columns are null."""
    tagged_dfs = [df.withColumn("input", lit(name)) for name, df in inputs.items()]
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def format_batch_name(batch_id: int) -> str:
    """Return the directory name for a micro-batch."""
    return f"batch={batch_id}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
