"""Dimension lookups and point-in-time (as-of) joins."""

import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lead,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import LongType

from tillflow.operators.ranges import Ranges
from tillflow.operators.running import OrderedGroups
from tillflow.sources.scratch import materialize

# For keys with up to this many changes, comparing a fact to each version is cheaper than sorting the facts.
SHORT_HISTORY = 256
# Maximum size of a broadcast key set, including each key's text and its hash table entry.
MAX_BROADCAST_KEY_BYTES = 128 << 20
BYTES_PER_ENTRY = 24


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join facts to a dimension on ``key`` (``left``, ``inner`` or ``left_semi``). Null keys never match.

    There is no broadcast hint: Spark broadcasts the dimension if it is small at runtime, and otherwise splits skewed
    partitions. It can only split a join that shuffles both sides, but a just-aggregated dimension would reuse its
    partitioning. Null-safe equality hashes differently, which forces a shuffle and keeps the join splittable.
    """
    keyed = dimension.filter(col(key).isNotNull()).withColumnRenamed(key, "_key")
    keys_match = col(key).eqNullSafe(col("_key"))
    return facts.join(
        keyed, keys_match if condition is None else keys_match & condition, how
    ).drop("_key")


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to the rows whose key appears in the single column of ``keys``.

    By default, Spark starts shuffling the table before it knows the size of the key set. The keys are therefore
    measured first and broadcast if small enough, so the table is only scanned. For integer keys, range filters are
    also pushed down to the scan.
    """
    (key,) = keys.columns
    if keys.schema[key].dataType == LongType():
        ranges = Ranges.of(keys, key)
        table = table.filter(ranges.hold(key))
        size_bytes = ranges.count * (8 + BYTES_PER_ENTRY)
    else:
        size_bytes = (
            keys.agg(
                F.sum(octet_length(col(key).cast("string")) + BYTES_PER_ENTRY)
            ).first()[0]
            or 0
        )
    lookup_keys = keys.filter(isnotnull(key)).select(col(key).alias("_wanted"))
    lookup_keys = (
        broadcast(lookup_keys)
        if size_bytes <= MAX_BROADCAST_KEY_BYTES
        else lookup_keys.distinct()
    )
    return table.join(
        lookup_keys, col(key).eqNullSafe(lookup_keys["_wanted"]), "left_semi"
    )


@dataclass(frozen=True, eq=False)
class DimensionHistory:
    """A dimension's change log (``changes``), from which facts look up ``columns`` by the foreign key ``fact_key``.

    Changes may arrive out of ``seq`` order. They are counted per ``key`` to find long histories. ``sizes`` optionally
    provides rows with the same keys that are cheaper to count.
    """

    changes: DataFrame
    fact_key: str
    columns: Mapping[str, Column | str]
    key: str = "id"
    sizes: DataFrame | None = None

    def versions(self) -> DataFrame:
        """Return each change as a ``_version`` struct that sorts by ``seq``, with its arrival time as ``_since``."""
        values = {
            name: col(value) if isinstance(value, str) else value
            for name, value in self.columns.items()
        }
        version = struct(
            col("seq").alias("_seq"),
            *[value.alias(name) for name, value in values.items()],
        )
        keyed = self.changes.filter(isnotnull(self.key))
        return keyed.select(self.key, "arrived_at", version).toDF(
            self.fact_key, "_since", "_version"
        )

    def busy_keys(self) -> DataFrame:
        """Return the hot keys: those with more than ``SHORT_HISTORY`` changes."""
        counts = (
            (self.changes if self.sizes is None else self.sizes)
            .groupBy(self.key)
            .count()
        )
        hot_keys = counts.filter(isnotnull(self.key) & (col("count") > SHORT_HISTORY))
        return hot_keys.select(col(self.key).alias(self.fact_key))


def lookup_as_of(
    facts: DataFrame, *histories: DimensionHistory, at: str = "arrived_at"
) -> DataFrame:
    """Join each fact to the highest-``seq`` change of its key in each history that had arrived by its time ``at``.

    Facts with a null key or timestamp, or with no matching change, are kept with nulls.
    """
    hot_key_dfs = [history.busy_keys() for history in histories]
    index_dfs = [
        keys.select(lit(index).alias("number"))
        for index, keys in enumerate(hot_key_dfs)
    ]
    skewed_indices = {
        row.number
        for row in functools.reduce(DataFrame.union, index_dfs).distinct().collect()
    }
    for index, history in enumerate(histories):
        key, versions = history.fact_key, history.versions()
        if index in skewed_indices:
            hot_keys = materialize(hot_key_dfs[index], "busy-keys")
            regular_joined = _join_by_validity_range(
                *[df.join(hot_keys, key, "left_anti") for df in (facts, versions)],
                key,
                at,
            )
            hot_joined = _join_by_forward_fill(
                *[df.join(hot_keys, key, "left_semi") for df in (facts, versions)],
                key,
                at,
            )
            joined = regular_joined.unionByName(hot_joined)
        else:
            joined = _join_by_validity_range(facts, versions, key, at)
        facts = joined.select(
            *facts.columns, *[f"_version.{name}" for name in history.columns]
        )
    return facts


def _join_by_validity_range(
    facts: DataFrame, versions: DataFrame, key: str, at: str
) -> DataFrame:
    """Range-join the facts to each version's validity period, without sorting the facts."""
    window = Window.partitionBy(key).orderBy("_since")
    periods = versions.select(
        key,
        "_since",
        lead("_since").over(window).alias("_until"),
        F.max("_version").over(window).alias("_version"),
    )
    in_range = expr(f"`{at}` >= _since AND (_until IS NULL OR `{at}` < _until)")
    return lookup_join(facts, periods, key, condition=in_range).drop("_since", "_until")


def _join_by_forward_fill(
    facts: DataFrame, versions: DataFrame, key: str, at: str
) -> DataFrame:
    """Sort facts and versions into one timeline and forward-fill the highest version, avoiding join fan-out."""
    timeline = facts.withColumns(
        {"_since": col(at), "_is_fact": lit(True)}
    ).unionByName(
        versions.withColumnRenamed("_version", "_change").withColumn(
            "_is_fact", lit(False)
        ),
        allowMissingColumns=True,
    )
    groups = OrderedGroups(key, ["_since", "_is_fact"], hot=lit(True))
    filled = groups.before(groups.arrange(timeline), _version=(F.max, "_change"))
    return filled.filter("_is_fact").select(*facts.columns, "_version")
