"""Stream deduplication with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillflow.operators.picking import first_per_key
from tillflow.schemas import select_fields
from tillflow.sources.scratch import cached
from tillflow.sources.tables import Table
from tillflow.streaming.runs import BatchHandler, Run


class StreamDeduplicator:
    """Deduplicates a stream by anti-joining each batch against the keys seen in earlier batches.

    Spark's built-in streaming deduplication keeps an arbitrary row within a batch, expires its state, and sends all
    duplicates of a key to one task. The first column in ``keys`` should be a roughly increasing integer, such as an id
    or a timestamp, so that each batch can skip most of the state table. A job that already stores its rows under these
    keys can supply that table as ``passed``.

    Inputs must be delivered in ``seq`` order. An out-of-order row, whose ``seq`` is lower than that of the row already
    emitted for its key, is written to the ``<job>_overtaken`` quarantine.
    """

    def __init__(
        self,
        run: Run,
        job: str,
        schema: StructType,
        keys: Sequence[str] = ("id",),
        passed: Table | None = None,
    ):
        self._run = run
        self._keys = list(keys)
        self._keeps_keys = passed is None
        state_schema = select_fields(schema, *keys, "seq")
        self._passed = passed or run.tend(
            Table(run.spark, run.progress / f"{job}/passed", state_schema, keys=keys)
        )
        self._overtaken = run.quarantine(f"{job}_overtaken", schema)

    def admit(self, batch: DataFrame, batch_id: int, handler: BatchHandler) -> None:
        """Call ``handler`` with the lowest-``seq`` row of each new key. Replaying a batch yields the same rows."""
        deduplicated = first_per_key(batch, self._keys)
        write_tasks = []
        if commits := self._passed.commits(before=batch_id):
            seen = self._passed.scan(commits, matching=batch.select(self._keys[0]))
            deduplicated = deduplicated.join(
                seen.groupBy(*self._keys).agg(F.min("seq").alias("passed_seq")),
                self._keys,
                "left",
            )
            out_of_order = deduplicated.filter("seq < passed_seq").withColumn(
                "reason", lit("overtaken")
            )
            write_tasks.append(lambda: self._overtaken.append(out_of_order, batch_id))
        new_rows = (
            deduplicated.filter("passed_seq IS NULL").select(*batch.columns)
            if commits
            else deduplicated
        )
        if self._keeps_keys:
            write_tasks.append(lambda: self._passed.append(new_rows, batch_id))
        with cached(deduplicated):
            self._run.together(lambda: handler(new_rows, batch_id), *write_tasks)

    def before(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` so that it receives only the first delivery of each key."""
        return lambda batch, batch_id: self.admit(batch, batch_id, handler)
