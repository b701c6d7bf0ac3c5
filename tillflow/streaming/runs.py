"""Orchestration of streaming jobs: output locations, checkpoints and query lifecycle."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.schemas import TEXT, build_schema
from tillflow.session import apply_defaults, run_concurrently
from tillflow.sources.feeds import create_empty_df
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import cached, create_scratch_path, scratch_scope
from tillflow.sources.tables import Table
from tillflow.sources.topics import Broker, FolderBroker
from tillflow.sources.upkeep import Compactor
from tillflow.streaming.sizing import partitions_for, small_tasks

BatchHandler = Callable[[DataFrame, int], None]
AnyTable = TypeVar("AnyTable", bound=Table)

# Arrival time of the end-of-input sentinel row: 9999-01-01, in epoch seconds.
END_OF_INPUT = 253_370_764_800
# Interval for progress logging and table compaction while jobs run.
ROUTINE_SECONDS = 30
STOP_GRACE_SECONDS = 30

log = logging.getLogger(__name__)


class Run:
    """Context manager that starts streaming jobs and awaits their termination on exit.

    By default, jobs process the available data and stop; a later run with the same ``output`` and ``progress`` resumes
    from the checkpoints. With a trigger interval in ``every``, such as ``"5 seconds"``, they keep running. ``final``
    marks the input as complete, so pending unmatched rows are finalized too. ``lateness`` is the grace period in
    seconds before a pending row times out; a match that arrives after that corrects the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        progress: str,
        every: str | None = None,
        final: bool = False,
        lateness: int = 5,
        broker: Broker | None = None,
    ):
        if every and final:
            raise ValueError("A run that keeps following its inputs cannot be final.")
        apply_defaults(spark)
        self.spark = spark
        self.output = Folder(spark, output)
        self.progress = Folder(spark, progress)
        self.every = every
        self.final = final
        self.lateness = lateness
        self.broker = broker or FolderBroker(spark, self.output / "topics")
        self.quarantines: dict[str, Table] = {}
        self._upkeep: dict[str, Compactor] = {}
        self._running: dict[str, StreamingQuery] = {}
        self._reported: dict[str, int] = {}
        self._settings = ExitStack()

    @classmethod
    def one_off(cls, spark: SparkSession) -> "Run":
        """Create a final run in a new scratch directory."""
        root = create_scratch_path(spark, "run")
        return cls(spark, f"{root}/output", f"{root}/progress", final=True)

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        try:
            if exc_value is None:
                self._wait(set(self._running))
                self.tidy()
        finally:
            self.stop()

    def start(
        self,
        job_name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        reject: Column | None = None,
        checkpoint: str | None = None,
    ) -> None:
        """Start a query that passes each micro-batch of ``stream_df`` to ``handler`` and checkpoints after it returns.

        Batches are replayed after a failure, so the handler must be idempotent. Rows for which ``reject`` returns a
        non-null reason go to the job's quarantine table instead. A job that tracks its progress externally passes a
        temporary ``checkpoint``.
        """
        default_checkpoint = f"{job_name}/checkpoint"
        writer_marker = f"_written_by/{job_name}"
        if (
            not checkpoint
            and self.output.exists(writer_marker)
            and not self.progress.exists(default_checkpoint)
        ):
            # Batch IDs would restart at 0, and the tables would treat the new batches as replays.
            raise ValueError(
                f"{job_name} has written to {self.output.path} before, but not with this progress location."
            )
        if reject is not None:
            stream_df = stream_df.withColumn("reason", reject)
            handler = self._quarantining(job_name, stream_df, handler)
        empty_df = create_empty_df(self.spark, stream_df.schema)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The union rebinds the batch from the stream's cloned session to the caller's, so the caller's config applies.
            with scratch_scope():
                handler(empty_df.union(batch_df), batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.queryName(f"{job_name} {self.progress.path}")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        self._settings.enter_context(small_tasks(self.spark))
        self._running[job_name] = writer.start(
            checkpointLocation=checkpoint or self.progress / default_checkpoint
        )
        self.output.make(writer_marker)

    def tend(self, table: AnyTable) -> AnyTable:
        """Register one of this run's output tables for compaction and return it."""
        self._upkeep[table.folder.path] = Compactor(table)
        return table

    def tidy(self) -> None:
        """Compact the registered tables. Runs on the thread awaiting the jobs, outside their micro-batches."""
        for compactor in self._upkeep.values():
            compactor.tidy()

    def quarantine(self, job_name: str, schema: StructType) -> Table:
        """Register and return the quarantine table for a job's rejected rows, with an added ``reason`` column."""
        self.quarantines[job_name] = Table(
            self.spark,
            self.output / f"quarantine/{job_name}",
            build_schema(schema, reason=TEXT),
        )
        return self.tend(self.quarantines[job_name])

    @contextmanager
    def stage(self) -> Iterator[None]:
        """Await the jobs started in a ``with`` block before downstream jobs start. With ``every``, jobs run concurrently."""
        existing_jobs = set(self._running)
        yield
        if not self.every:
            self._wait(self._running.keys() - existing_jobs)

    def stop(self) -> None:
        """Stop all jobs, allowing a grace period for in-flight batches. Interrupted batches are replayed on restart."""
        deadline = time.monotonic() + STOP_GRACE_SECONDS
        with self._settings:
            while self._running:
                _, query = self._running.popitem()
                while query.status["isTriggerActive"] and time.monotonic() < deadline:
                    time.sleep(0.05)
                query.stop()

    def with_end(self, job_name: str, stream_df: DataFrame) -> DataFrame:
        """Union ``stream_df`` with a source that emits an end-of-input sentinel row in a final run.

        The sentinel is null except for a far-future ``arrived_at``, which times out all pending rows. Other rows may
        still arrive after it and correct the results that were finalized without them.
        """
        marker_dir = Folder(self.spark, self.progress / f"{job_name}/end")
        marker_dir.make()
        if self.final:
            # A new marker forces a repeated final run to process a batch and complete any unfinished work.
            marker_dir.write_text(f"marker-{len(marker_dir.glob('marker-*'))}", "end")
        elif marker_dir.glob("marker-*"):
            raise ValueError(
                f"A final run has closed {job_name}. Start it afresh with new output and progress locations."
            )
        sentinel_df = self.spark.readStream.text(marker_dir.path).selectExpr(
            f"timestamp_seconds({END_OF_INPUT}) AS arrived_at"
        )
        return stream_df.unionByName(sentinel_df, allowMissingColumns=True)

    def together(self, *steps: Callable[[], None]) -> None:
        """Run a batch's independent writes concurrently, so the batch only takes as long as the slowest write."""
        run_concurrently(self.spark, *steps)

    def _quarantining(
        self, job_name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> BatchHandler:
        quarantine_table = self.quarantine(job_name, stream_df.schema)

        @computed_once
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.together(
                lambda: handler(
                    batch_df.filter("reason IS NULL").drop("reason"), batch_id
                ),
                lambda: quarantine_table.append(
                    batch_df.filter("reason IS NOT NULL"), batch_id
                ),
            )

        return process_batch

    def _wait(self, job_names: set[str]) -> None:
        """Wait for the given jobs to terminate, raising as soon as any job in the run fails."""
        next_maintenance_at = time.monotonic() + ROUTINE_SECONDS
        while pending_jobs := job_names & self._running.keys():
            self._running[pending_jobs.pop()].awaitTermination(1)
            is_maintenance_due = time.monotonic() >= next_maintenance_at
            for job_name, query in list(self._running.items()):
                is_terminated = not query.isActive
                if is_terminated or is_maintenance_due:
                    self._report(job_name, query)
                if is_terminated:
                    self._running.pop(job_name).awaitTermination()
            if is_maintenance_due:
                self.tidy()
                next_maintenance_at = time.monotonic() + ROUTINE_SECONDS

    def _report(self, job_name: str, query: StreamingQuery) -> None:
        """Log the batches that a job has finished since its last report."""
        for progress in query.recentProgress:
            if (
                progress.batchId <= self._reported.get(job_name, -1)
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._reported[job_name] = progress.batchId
            log.info(
                "Batch %d of %s: %d rows in %d ms.",
                progress.batchId,
                job_name,
                progress.numInputRows,
                progress.batchDuration,
            )


def computed_once(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each micro-batch, avoiding recomputation across multiple actions.

    The handler's shuffle partition count is scaled to the batch's row count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Without the alias, Spark would flatten a union of the batch with another DataFrame and miss the cache.
        with cached(batch_df.alias("batch")) as cached_df, partitions_for(
            cached_df.sparkSession, cached_df.count()
        ):
            handler(cached_df, batch_id)

    return process_batch


def with_rebalancing(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to rebalance each micro-batch into small partitions, regardless of the source partitioning.

    One task reads a whole Parquet row group or Kafka partition, and would otherwise cache all of it as one block.
    """
    # Hash partitioning on seq avoids the sort that Spark performs before round-robin partitioning.
    return lambda batch_df, batch_id: handler(
        batch_df.hint("rebalance", "seq"), batch_id
    )


def make_preview_handler(limit: int = 1000) -> BatchHandler:
    """Return a handler that prints up to ``limit`` rows of each batch."""
    return lambda batch_df, _: batch_df.show(limit, truncate=False)
