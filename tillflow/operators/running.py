"""Skew-tolerant running aggregates (sum, min and max) within groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tillflow.operators.skew import (
    measure_key_skew,
    get_split_count,
    estimate_task_count,
)
from tillflow.session import get_shuffle_partitions
from tillflow.sources.scratch import materialize

Aggregate = tuple[Callable[[Column | str], Column], Column | str]

_RANGE, _UNSPLIT = "_range", -1
_MERGE_FUNCTIONS = {
    F.sum: lambda local, carry: coalesce(local + carry, local, carry),
    F.max: greatest,
    F.min: least,
}


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Running aggregates over rows grouped by a non-null ``key`` and sorted by ``order``.

    A window function processes each group in one task. Groups matching the ``hot`` predicate are instead split into
    equal ranges; each range is aggregated independently, then merged with the totals of preceding or following ranges.
    Call ``arrange`` once, then ``before`` and ``after`` as often as needed.
    ``size`` is the row count, if known. It scales the number of ranges and tasks to keep their size bounded.
    """

    key: str
    order: Sequence[str]
    hot: Column | None = None
    size: int = 0

    @classmethod
    def sized_by(cls, df: DataFrame, key: str, order: Sequence[str]) -> "OrderedGroups":
        """Create an instance by measuring key skew in ``df`` to find which groups, if any, need splitting."""
        return cls(key, order, *measure_key_skew(df, key))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition hot-key rows. Bounds are sampled, so the assignment is materialized to keep it stable."""
        if self.hot is None:
            return df
        # Use the input partition ID as a tiebreaker so that tied rows, such as duplicates, can also be split.
        hot_rows = df.filter(self.hot).withColumn(_RANGE, spark_partition_id())
        num_ranges = max(
            get_split_count(df.sparkSession), estimate_task_count(self.size)
        )
        ranges = hot_rows.repartitionByRange(num_ranges, self.key, *self.order, _RANGE)
        materialized = materialize(
            ranges.withColumn(_RANGE, spark_partition_id()), "ranges"
        )
        combined = materialized.unionByName(
            df.filter(~self.hot).withColumn(_RANGE, lit(_UNSPLIT))
        )
        num_tasks = estimate_task_count(self.size or materialized.count())
        if num_tasks <= df.sparkSession.sparkContext.defaultParallelism:
            return combined
        # Spark would coalesce partitions by compressed size, which can put millions of narrow rows in one sort.
        return combined.repartition(
            max(num_tasks, get_shuffle_partitions(df.sparkSession)), self.key, _RANGE
        )

    def before(self, df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add a column for each ``name=(F.sum | F.max | F.min, value)`` over the group's preceding rows."""
        return self._scan(df, aggregates, asc)

    def after(self, df: DataFrame, **aggregates: Aggregate) -> DataFrame:
        """Add aggregate columns as in ``before``, but over the group's following rows."""
        return self._scan(df, aggregates, desc)

    def _scan(
        self,
        df: DataFrame,
        aggregates: dict[str, Aggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
            return (
                Window.partitionBy(*keys)
                .orderBy(*map(direction, order))
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        partition_cols = [self.key] if self.hot is None else [self.key, _RANGE]
        local_window = build_window(partition_cols, self.order)
        local_df = df.withColumns(
            {
                name: func(value).over(local_window)
                for name, (func, value) in aggregates.items()
            }
        )
        if self.hot is None:
            return local_df

        carry_window = build_window([self.key], [_RANGE])
        carry_df = (
            df.filter(col(_RANGE) != _UNSPLIT)
            .groupBy(*partition_cols)
            .agg(
                *[func(value).alias(name) for name, (func, value) in aggregates.items()]
            )
            .select(
                *partition_cols,
                *[
                    func(name).over(carry_window).alias(f"_far_{name}")
                    for name, (func, _) in aggregates.items()
                ],
            )
        )
        merged_cols = {
            name: _MERGE_FUNCTIONS[func](col(name), col(f"_far_{name}"))
            for name, (func, _) in aggregates.items()
        }
        return (
            local_df.join(carry_df, partition_cols, "left")
            .withColumns(merged_cols)
            .select(*local_df.columns)
        )


def with_row_number(
    df: DataFrame, order: Sequence[str], within: str | None = None
) -> DataFrame:
    """Add a 1-based row number, ``place``, per ``within`` group or globally. ``order`` must be a total ordering."""
    if within:
        groups = OrderedGroups.sized_by(df, within, order)
        keyed_df = df
    else:
        groups = OrderedGroups("_all", order, hot=lit(True))
        keyed_df = df.withColumn("_all", lit(0))
    running_counts = groups.before(groups.arrange(keyed_df), _ahead=(F.sum, lit(1)))
    return running_counts.select(
        *df.columns, (coalesce("_ahead", lit(0)) + 1).alias("place")
    )
