"""Per-key deduplication and top-N selection. Tasks prune rows before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ("seq",)
) -> DataFrame:
    """Return the first row by ``order`` for each key. Tied rows must be exact duplicates."""
    if set(rows.columns) == set(keys):
        return rows.distinct()
    return top_per_key(rows, keys, order, 1, place="_place").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the last row by ``order`` for each key. Tied rows must be exact duplicates."""
    return first_per_key(rows, keys, [desc(name) for name in order])


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with their 1-based rank in the column ``place``.

    Spark optimizes the row number filter into a window group limit that also runs before the shuffle.
    """
    ranked = rows.withColumn(
        place, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(place) <= limit)


def sorted_page(
    rows: DataFrame, order: Sequence[Column | str], offset: int, size: int
) -> DataFrame:
    """Return ``size`` rows starting at ``offset`` in a total order, with their 1-based overall rank as ``place``."""
    if offset < 0 or size < 1:
        raise ValueError(
            "A page needs an offset of at least 0 and a size of at least 1."
        )
    page = rows.orderBy(*order).offset(offset).limit(size)
    return page.select(
        (row_number().over(Window.orderBy(*order)) + offset).alias("place"), "*"
    )
