"""Parquet tables with exactly-once writes for streaming jobs.

Plain Parquet has no ``MERGE``, so each write adds a directory ``[dt=<day>/]commit=<first>-<last>`` by atomic rename.
A commit supersedes all others within its range, so partitions can be rebuilt and small commits compacted
without modifying files that readers may be using. A table supports one writer at a time.
"""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillflow.operators.joins import filter_by_keys
from tillflow.schemas import TEXT, build_schema
from tillflow.sources.feeds import create_empty_df
from tillflow.sources.folders import Folder

# Lookups read whole Parquet pages, so limit pages to a tenth of the default row count.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class Commit(NamedTuple):
    """A commit directory, identified by its partition and commit ID range."""

    partition: str
    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> "Commit":
        partition, basename = posixpath.split(name)
        return cls(partition, *map(int, basename.removeprefix("commit=").split("-")))

    @property
    def name(self) -> str:
        return posixpath.join(self.partition, f"commit={self.first}-{self.last}")


class Table:
    """A table that micro-batches append to, or that a batch job rebuilds. Its files are sorted by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = build_schema(schema)
        self.partition = partition
        self.keys = list(keys)

    def read(
        self,
        matching: DataFrame | None = None,
        where: Column | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` a batch. Later writes do not change the result.

        ``matching`` filters by the values of one key column and ``where`` by a predicate. Both are pushed down to the
        scan, so in a keyed table ``where`` must match a key's latest row whenever it matches an older one.
        """
        commits = self.commits(before=before)
        df = self.scan(commits, matching).filter(lit(True) if where is None else where)
        return (
            self.merge(df)
            if len(commits) > len({commit.partition for commit in commits})
            else df
        )

    def is_empty(self, before: int | None = None) -> bool:
        return not self.commits(before=before)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, skipping an already committed ``batch_id``. Pass a batch ID on every write or on none."""
        with self._drafts(df) as staging_dirs:
            for partition, staging_dir in staging_dirs.items():
                next_commit_id = self._following(partition)
                commit_id = next_commit_id if batch_id is None else batch_id
                if commit_id >= next_commit_id:
                    self.folder.move(
                        staging_dir, Commit(partition, commit_id, commit_id).name
                    )

    def replace(self, df: DataFrame, whole: bool = False) -> None:
        """Overwrite the partitions present in ``df``. If ``whole`` is set, also truncate all other partitions."""
        with self._drafts(df) as staging_dirs:
            for partition, staging_dir in staging_dirs.items():
                self.folder.move(
                    staging_dir, Commit(partition, 0, self._following(partition)).name
                )
        if whole or not self.partition:
            for partition in {
                commit.partition for commit in self.commits()
            } - staging_dirs.keys():
                self.folder.make(Commit(partition, 0, self._following(partition)).name)

    def folders(self, partition: str | None = None) -> list[Commit]:
        """List all commits in one partition or the whole table, including superseded ones."""
        if partition is None:
            partition = f"{self.partition}=*" if self.partition else ""
        return [
            Commit.parse(name)
            for name in self.folder.glob(posixpath.join(partition, "commit=*"))
        ]

    def commits(
        self, partition: str | None = None, before: int | None = None
    ) -> list[Commit]:
        """List the active commits, oldest first within each partition."""
        last_commit_ids = defaultdict(lambda: -1)
        active_commits = []
        for commit in sorted(
            self.folders(partition), key=lambda commit: (commit.first, -commit.last)
        ):
            if commit.last > last_commit_ids[commit.partition] and (
                before is None or commit.last < before
            ):
                last_commit_ids[commit.partition] = commit.last
                active_commits.append(commit)
        return active_commits

    def scan(
        self, commits: Sequence[Commit], matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows of the given commits without merging them."""
        if not commits:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(build_schema(self.schema, commit=TEXT)).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*[self.folder / commit.name for commit in commits]).select(
            *self.schema.names
        )
        return df if matching is None else filter_by_keys(df, matching)

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple commits. The base implementation returns them unchanged."""
        return df

    def _following(self, partition: str) -> int:
        return max((commit.last + 1 for commit in self.folders(partition)), default=0)

    def _drafts(self, df: DataFrame):
        df = df.to(self.schema)
        if self.partition:
            # Rebalancing writes a small partition as one file and still splits a large one across many tasks.
            return self.folder.drafts(
                df.hint("rebalance", self.partition), self.partition
            )
        return self.folder.drafts(
            df.sortWithinPartitions(*self.keys) if self.keys else df,
            **SMALL_PAGE_OPTIONS,
        )


class KeyedTable(Table):
    """A table with one row per key, maintained by upserts whose cost scales with batch size rather than table size.

    ``merge`` reduces rows to one per key and must be associative and commutative.
    A key is treated as deleted when its ``tombstone`` column is true; the row is retained so that older records cannot
    restore the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame, Sequence[str]], DataFrame],
        partition: str | None = None,
        tombstone: str | None = None,
    ):
        if partition and partition not in keys:
            raise ValueError(
                f"The partition column {partition} must be one of the keys {keys}."
            )
        super().__init__(spark, path, schema, partition, keys)
        self.tombstone = tombstone
        self._merge = merge

    def read(self, *args, **kwargs) -> DataFrame:
        df = super().read(*args, **kwargs)
        return (
            df.filter(f"NOT {self.tombstone}").drop(self.tombstone)
            if self.tombstone
            else df
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return self._merge(df.select(*self.schema.names), self.keys).select(
            *self.schema.names
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows into the table. Pass a ``batch_id`` when the merge is not idempotent, as with sums."""
        self.append(self.merge(df), batch_id)


def overwrite_table(
    df: DataFrame, path: str, partition: str | None = None
) -> DataFrame:
    """Write a batch job's result to ``path`` and return the stored table. A rerun overwrites the whole table."""
    table = Table(df.sparkSession, path, df.schema, partition)
    table.replace(df, whole=True)
    return table.read()
