"""Reduce by key when each document has hundreds of keys, making one row per key too expensive.

Hashed keys and their values are shuffled as arrays, one row per batch and key bucket. Each shuffle fans out to at most
about a thousand buckets, or the arrays would shrink to single pairs; larger bucket counts use multiple levels.
Values are pre-aggregated in every batch and at every level, so a hot key found in every document causes no skew.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tillflow.llm.arrays import flatten_lists, to_list_array, run_starts

BITS_PER_LEVEL = 10
BUCKET_SCHEMA = "bucket long, keys array<long>, values array<long>"


@dataclass(frozen=True)
class PackedReduction:
    """A reduce-by-key over ``2 ** bits`` buckets, partitioned by the low-order bits of each key.

    ``merge`` takes values sorted by key and the start offset of each key, and returns one value per key.
    """

    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bits: int
    bits_per_level: int

    @classmethod
    def sized(
        cls, merge: Callable, num_pairs: int, pairs_per_bucket: int
    ) -> "PackedReduction":
        """Create a reduction with enough buckets for ``num_pairs`` key-value pairs."""
        return cls(merge, (num_pairs // pairs_per_bucket).bit_length(), BITS_PER_LEVEL)

    def deal(self, keys: np.ndarray, values: np.ndarray, level: int = 1) -> pa.Table:
        """Pre-aggregate a batch of pairs and partition it into ``BUCKET_SCHEMA`` rows. Runs inside a task."""
        keys, values = self._merged(keys, values)
        buckets = keys & ((1 << min(level * self.bits_per_level, self.bits)) - 1)
        order = np.argsort(
            (buckets >> (level - 1) * self.bits_per_level).astype(np.int16),
            kind="stable",
        )
        starts = run_starts(buckets[order])
        packed = [
            to_list_array(column[order], np.append(starts, len(order)))
            for column in (keys, values)
        ]
        return pa.table([buckets[order[starts]], *packed], ["bucket", "keys", "values"])

    def finish(
        self,
        bucketed: DataFrame,
        finalize: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Complete the reduction and apply ``finalize`` to the distinct keys and merged values of each bucket."""

        def apply_per_bucket(
            func: Callable, df: DataFrame, num_salts: int, output_schema: str, **kwargs
        ) -> DataFrame:
            groups = df.withColumn("share", spark_partition_id() % num_salts).groupBy(
                "bucket", "share"
            )
            return groups.applyInArrow(
                lambda t: func(
                    flatten_lists(t["keys"])[0], flatten_lists(t["values"])[0], **kwargs
                ),
                output_schema,
            )

        for level in range(1, -(-self.bits // self.bits_per_level)):
            # Salt each coarse bucket into as many groups as it has final buckets, so no group outgrows a final bucket.
            bucketed = apply_per_bucket(
                self.deal,
                bucketed,
                1 << self.bits - level * self.bits_per_level,
                BUCKET_SCHEMA,
                level=level + 1,
            )
        return apply_per_bucket(
            lambda keys, values: finalize(*self._merged(keys, values)),
            bucketed,
            1,
            schema,
        )

    def _merged(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        return keys[order[starts]], self.merge(values[order], starts)
