"""Tokenization and keyword matching for product names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    when,
)

# Matches letters and digits, including any combining marks that follow them.
_TOKEN_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and digits, preserving accents."""
    return regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 0)


def count_matching_tokens(text: Column | str, query: str) -> Column:
    """Count the distinct tokens of ``query`` that appear in ``text``. Return null if ``text`` is null."""
    query_tokens = tokenize(lit(query))
    # Prefilter by substring: most rows contain no query token, so they can skip tokenization.
    may_match = regexp_like(lower(text), array_join(query_tokens, "|"))
    return when(
        may_match, array_size(array_intersect(query_tokens, tokenize(text)))
    ).when(isnotnull(text), 0)
