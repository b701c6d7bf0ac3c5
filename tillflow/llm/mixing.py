"""Mix the sources of a corpus to target weights using Pareto order sampling (Rosén, 1997)."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    nanvl,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillflow.llm.arrays import to_utf8_buffers
from tillflow.llm.rows import (
    limit_arrow_batch_size,
    map_texts,
    deduplicate_by_id,
    quoted_columns,
    checkpoint_to_storage,
)
from tillflow.llm.words import find_words, non_whitespace_mask
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import with_row_number

MAX_COPIES = 3

# DuckDB reference query for the sizes and targets under weights 5, 2, 1. Sources reach their caps in order of cap per
# unit of weight. The final level (words per unit of weight for uncapped sources) is the maximum over every possible
# number of capped sources.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), weighted AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER fuller, 0))
              / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM weighted
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), targets AS (
    SELECT source, source_size, least(3 * source_size, weight * max(level) OVER ())::DOUBLE AS target FROM levels
)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        return pa.array(find_words(non_whitespace_mask(data), offsets)[2], pa.int64())

    return map_texts(count_words, text, "long")


def plan_mix(
    documents: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each of the ``documents`` ``(doc_id, text, source)`` the mix includes.

    The mix targets ``share`` times the total word count. ``weights`` is either a ``(source, weight)`` table, where
    missing sources get weight 0, or a sequence assigned round-robin to the sources in code point order, nulls last.
    Each source's ``target`` is capped at ``max_copies`` times its ``source_size``, and the excess is redistributed to
    the other sources by weight.

    Every document first gets ``floor(target / source_size)`` copies. The remaining words are sampled without
    replacement, with an ``inclusion`` probability proportional to ``priority``. The default priority is the logarithm
    of the size, which down-weights very short documents. Documents are ranked by their random odds divided by their
    inclusion odds. The sample size is fixed in words: the cutoff is the rank closest to the target, so the error is at
    most half a document. The randomness depends only on ``seed`` and the ids.

    Returns ``doc_id, size, source_size, target, taken, source, copies, inclusion``; ``taken`` is in words. Null is
    treated as its own source, and texts without words are never included. Rows with a null id are dropped, the rest
    are deduplicated by id, and other columns are ignored. A null or negative priority ranks last.
    """
    plan = _sample_documents(
        _with_document_sizes(deduplicate_by_id(documents, "doc_id"), priority),
        weights,
        share,
        max_copies,
        seed,
    )
    plan = plan.withColumn("copies", _copies(col("drawn")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def mix_corpus(
    documents: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus, repeating documents according to ``plan_mix`` with a 1-based index in ``copy``.

    All columns are preserved, except an existing ``copy`` column. A source's sample is all documents up to a cutoff
    rank, so each document's rank is recomputed and compared with that cutoff. Texts are therefore joined with one row
    per source rather than per document, and are not shuffled as long as those rows can be broadcast. ``priority`` must
    be deterministic.
    """
    documents = deduplicate_by_id(documents, "doc_id")
    sort_key = struct("rank", "doc_id")
    plan = _sample_documents(
        _with_document_sizes(documents, priority), weights, share, max_copies, seed
    )
    by_source = plan.groupBy("key", "whole", "rest", "mass")
    cutoffs = checkpoint_to_storage(
        by_source.agg(F.max(when(col("drawn"), sort_key)).alias("last")), "cut-offs"
    )
    row_struct = struct(*quoted_columns(documents.drop("copy"))).alias("row")
    ranked = _with_ranks(
        _with_document_sizes(documents, priority, row_struct), cutoffs, seed
    )
    selected = ranked.withColumn("copies", _copies(sort_key <= col("last"))).filter(
        "copies > 0"
    )
    return selected.select("row.*", explode(sequence(lit(1), "copies")).alias("copy"))


def _with_document_sizes(
    documents: DataFrame, priority: Column | None, *extra_cols: Column
) -> DataFrame:
    """Compute the per-document sampling inputs. The join ``key`` is a struct so that null sources also match."""
    limit_arrow_batch_size(documents.sparkSession)
    priority_cols = (
        [] if priority is None else [priority.cast("double").alias("priority")]
    )
    doc_sizes = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        *priority_cols,
        *extra_cols
    )
    priority_expr = (
        log1p("size")
        if priority is None
        else greatest(nanvl("priority", lit(0.0)), lit(0.0))
    )
    return doc_sizes.withColumns({"key": struct("source"), "priority": priority_expr})


def _sample_documents(
    doc_sizes: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Split each source's ``target`` into ``whole`` copies and ``rest`` words; flag sampled documents as ``drawn``."""
    doc_sizes = checkpoint_to_storage(doc_sizes, "sizes")
    totals = doc_sizes.groupBy("source").agg(
        count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        # Decimal sums are order-independent, which keeps the sample deterministic.
        F.sum((col("priority") * col("size")).cast("decimal(38,9)"))
        .cast("double")
        .alias("mass"),
    )
    sources = _with_targets(
        checkpoint_to_storage(
            _with_source_weights(checkpoint_to_storage(totals, "sources"), weights),
            "weights",
        ),
        share,
        max_copies,
    )

    base_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumns(
        {"whole": base_copies, "rest": col("target") - base_copies * col("source_size")}
    )
    ranked = _with_cumulative_words(
        _with_ranks(
            doc_sizes, sources.withColumn("key", struct("source")).drop("source"), seed
        )
    )
    return ranked.withColumn("drawn", col("ahead") + col("size") / 2 < col("rest"))


def _with_ranks(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Join each document to its source and add its ``inclusion`` probability and Pareto ``rank``."""
    inclusion = least(
        coalesce(try_divide(col("rest") * col("priority"), "mass"), lit(0.0)), lit(1.0)
    )
    joined = lookup_join(doc_sizes, sources, "key", "inner")
    return joined.withColumn("inclusion", inclusion).withColumn(
        "rank", _pareto_rank(seed)
    )


def _copies(is_sampled: Column) -> Column:
    return (
        when(col("size") == 0, 0)
        .when(is_sampled, col("whole") + 1)
        .otherwise(col("whole"))
    )


def _with_source_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        lookup = weights.groupBy(col("source").alias("named")).agg(
            F.max("weight").cast("double").alias("weight")
        )
        joined = sources.join(lookup, col("source").eqNullSafe(col("named")), "left")
        return joined.select(
            *sources.columns, greatest("weight", lit(0.0)).alias("weight")
        )
    if not weights or min(weights) < 0:
        raise ValueError("A mix needs at least one weight, and none may be negative.")
    numbered = with_row_number(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"]
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining_words = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * level)
            )
        level = next_level


def _pareto_rank(seed: int) -> Column:
    """Return the log odds ratio of a uniform draw to ``inclusion``. Documents with probability 1 rank first."""

    def log_odds(probability: Column) -> Column:
        return log(greatest(probability, lit(1e-100))) - log(
            greatest(1 - probability, lit(1e-100))
        )

    uniform = (
        shiftrightunsigned(xxhash64(lit("mix"), lit(seed), "doc_id"), 12) + 0.5
    ) / float(1 << 52)
    return log_odds(uniform) - log_odds(col("inclusion"))


def _with_cumulative_words(ranked: DataFrame) -> DataFrame:
    """Add ``ahead``, the cumulative word count of the earlier-ranked documents in the same source.

    To avoid sorting a whole source in one task, ranks are bucketed and the buckets pre-aggregated. Both the number of
    buckets and their size scale with the square root of the source's document count.
    """

    def sum_preceding(partition_by: Sequence[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("size").over(window), lit(0))

    keys = ["key", "slice"]
    bucketed = ranked.withColumn("slice", floor(col("rank") * sqrt("documents") / 8))
    offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum("size").alias("size"))
        .select(*keys, sum_preceding(["key"], "slice"))
    )
    joined = bucketed.join(offsets.toDF(*keys, "ahead"), keys)
    return joined.withColumn(
        "ahead", col("ahead") + sum_preceding(keys, "rank", "doc_id")
    )
