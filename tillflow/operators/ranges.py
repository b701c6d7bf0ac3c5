"""Range predicates built from a small DataFrame to prune scans of a large table."""

import heapq
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, shiftright

MAX_BLOCKS = 4096
MAX_RANGES = 64


@dataclass(frozen=True)
class Ranges:
    """A small set of inclusive ranges covering ``count`` integer values, possibly with false positives.

    The predicates are simple comparisons, so they can be pushed down to Parquet file and page statistics. If the
    table is clustered by the column, the scan skips files and pages outside the ranges.
    """

    bounds: Sequence[tuple[int, int]]
    count: int

    @classmethod
    def of(cls, df: DataFrame, column: str, block_bits: int = 10) -> "Ranges":
        """Build ranges by bucketing a column into fixed-width blocks, so that outliers do not widen a range.

        Blocks are merged across all but the largest gaps. If there are too many to collect, retry with wider blocks.
        """
        blocks = df.filter(isnotnull(column)).groupBy(
            shiftright(col(column).cast("long"), min(block_bits, 63))
        )
        block_stats = (
            blocks.agg(F.min(column), F.max(column), F.count("*"))
            .limit(MAX_BLOCKS + 1)
            .collect()
        )
        if len(block_stats) > MAX_BLOCKS:
            return cls.of(df, column, block_bits + 10)
        if not block_stats:
            return cls([], 0)
        _, lows, highs, counts = zip(*sorted(block_stats))
        gaps = {
            i: lows[i] - highs[i - 1]
            for i in range(1, len(lows))
            if (lows[i] - highs[i - 1]) >> block_bits
        }
        splits = [0, *sorted(heapq.nlargest(MAX_RANGES - 1, gaps, gaps.get)), len(lows)]
        return cls(
            [
                (lows[start], highs[stop - 1])
                for start, stop in itertools.pairwise(splits)
            ],
            sum(counts),
        )

    def hold(self, column: str, margin: int = 0) -> Column:
        """Return a predicate matching values inside any range, extended by ``margin`` on both sides."""
        return self.reach(column, column, margin)

    def reach(self, start: str, end: str, margin: int = 0) -> Column:
        """Return a predicate matching ``[start, end]`` intervals that overlap any range, extended by ``margin``."""
        overlaps = [
            f"(`{end}` >= {low - margin} AND `{start}` <= {high + margin})"
            for low, high in self.bounds
        ]
        return expr(" OR ".join(overlaps) or "false")
