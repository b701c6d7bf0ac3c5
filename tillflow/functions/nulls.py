"""Missing-value checks that support Parquet predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, when


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def missing_field_reason(required_columns: Sequence[str]) -> Column:
    """Return ``no_<column>`` for the first required column that is null, or null if none is missing."""
    return coalesce(*[when(isnull(name), f"no_{name}") for name in required_columns])


def is_non_empty(column: Column | str) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    column = col(column) if isinstance(column, str) else column
    return column.isNotNull() & (column != "")
