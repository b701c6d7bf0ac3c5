"""Directory operations on any Hadoop-compatible file system that Spark can resolve."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return (
            self._fs.getContentSummary(self._resolve("")).getLength()
            if self.exists()
            else 0
        )

    def glob(self, pattern: str) -> list[str]:
        """List the relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._resolve(name))

    def reserve(self, prefix: str) -> str:
        """Generate a unique relative path owned by this instance, which allows ``discard`` to delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def move(self, source: str, target: str) -> None:
        """Rename a completed entry into place so that it becomes visible to readers atomically."""
        self.make(posixpath.dirname(target))
        if self.exists(target) or not self._fs.rename(
            self._resolve(source), self._resolve(target)
        ):
            raise OSError(
                f"Cannot commit {self / target}. Is another job writing to {self.path}?"
            )
        self._made.add(target)

    def write_text(self, name: str, text: str) -> None:
        staging_file = self.reserve("_draft")
        stream = self._fs.create(self._resolve(staging_file))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_file, name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def note_once(self, name: str, text: str) -> str:
        """Write ``text`` to a small file unless it already exists, then return the file's contents."""
        if not self.exists(name):
            self.write_text(name, text)
        return self.read_text(name)

    def discard(self, name: str) -> None:
        """Delete an entry only if this instance created it. Pre-existing entries are left untouched."""
        if name in self._made:
            self._made.remove(name)
            self._fs.delete(self._resolve(name), True)

    def discard_all(self) -> None:
        """Delete every entry that this instance created."""
        for name in list(self._made):
            self.discard(name)

    @contextmanager
    def drafts(
        self, df: DataFrame, partition: str | None = None, **options: int
    ) -> Iterator[dict[str, str]]:
        """Write ``df`` as Parquet to a hidden staging directory, ready to be moved into place.

        Yields a mapping from each partition, such as ``dt=2024-01-15``, to its staging directory. Unpartitioned data
        is keyed by the empty string, and an empty DataFrame yields an empty mapping.
        """
        staging_dir = self.reserve("_draft")
        try:
            if partition:
                df.write.options(**options).partitionBy(partition).parquet(
                    self / staging_dir
                )
                yield {
                    posixpath.basename(name): name
                    for name in self.glob(f"{staging_dir}/{partition}=*")
                }
            else:
                # Unlike an unpartitioned write, a partitioned write creates no data file for an empty DataFrame.
                df.withColumn("draft", lit(0)).write.options(**options).partitionBy(
                    "draft"
                ).parquet(self / staging_dir)
                yield {"": name for name in self.glob(f"{staging_dir}/draft=*")}
        finally:
            self.discard(staging_dir)

    @cached_property
    def _hadoop_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _fs(self):
        return self._resolve("").getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(self / name)
