"""Exact near-duplicate detection for embeddings, using int8 quantisation with guaranteed error bounds.

A unit vector x is quantised as s * q with q in int8, and stored with the norm e of the residual. By the Cauchy-Schwarz
inequality, the dot product of two quantised vectors is within e1 + e2 + e1 * e2 of their cosine similarity. Tiles
receive only the codes, a quarter of the bytes, and resolve every pair whose error interval lies entirely on one side
of the threshold. Full vectors are joined back for the uncertain pairs, and only those pairs are recomputed.

Every pair is compared, so compute cost is quadratic in the number of distinct vectors. Work is spread evenly over
tiles of bounded size regardless of how the vectors cluster, and pairs are aggregated within each tile, never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillflow.llm.arrays import flatten_lists, to_list_array, counts_to_offsets
from tillflow.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    matching_pair_indices,
    iter_chunk_pairs,
    with_components,
)
from tillflow.llm.rows import deduplicate_by_id, checkpoint_to_storage
from tillflow.operators.joins import lookup_join
from tillflow.session import get_shuffle_partitions

BLOCK_BYTES = 16 << 20
_ROW_BYTES = 64
_CHUNK_ROWS = 1024
# Allows for rounding error in the bounds themselves and in scaling a dot product in single precision.
_COSINE_TOLERANCE = 1e-5
_UNCERTAIN_SCHEMA = "in_doubt boolean, block long, low long, high long"


def find_embedding_groups(
    embeddings: DataFrame, threshold: float = 0.95, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group near-duplicate ``embeddings`` ``(vec_id, embedding)`` by cosine similarity.

    Returns ``(vec_id, n_links, component_id, kept)``. Two vectors are linked when their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts direct links, ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks the vector with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored. ``block_bytes`` controls task size and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    fingerprint = struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    )
    vectors = deduplicate_by_id(vectors, "id").withColumn(
        "fingerprint", when(is_valid, fingerprint)
    )
    distinct = vectors.filter(isnotnull("fingerprint")).groupBy("fingerprint")
    distinct = distinct.agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    quantised = arrow_udf(_quantise, "codes array<byte>, scale double, error double")(
        "vector"
    )
    distinct = checkpoint_to_storage(
        distinct.withColumn("code", quantised).select(*distinct.columns, "code.*"),
        "codes",
    )

    tiles = _replicate_to_tiles(
        distinct.drop("fingerprint", "vector"), block_bytes
    ).groupBy("low", "high", "width")
    screened = checkpoint_to_storage(
        tiles.applyInArrow(
            lambda tile: _screen_quantised_pairs(tile, threshold),
            f"{LINK_STATS_SCHEMA}, {_UNCERTAIN_SCHEMA}",
        ),
        "screened",
    )
    uncertain = lookup_join(
        screened.filter("in_doubt").select("id", "block", "low", "high"),
        distinct,
        "id",
        "inner",
    )
    uncertain = (
        uncertain.drop("fingerprint")
        .withColumn("width", size("codes"))
        .groupBy("low", "high", "width")
    )
    recomputed = checkpoint_to_storage(
        uncertain.applyInArrow(
            lambda tile: _verify_uncertain_pairs(tile, threshold), LINK_STATS_SCHEMA
        ),
        "recomputed",
    )

    representatives = distinct.selectExpr(
        "fingerprint", "id AS representative", "copies"
    )
    records = lookup_join(
        vectors.select("id", "fingerprint"), representatives, "fingerprint"
    )
    records = records.withColumn(
        "representative", coalesce("representative", "id")
    ).fillna({"copies": 1})
    components = with_components(
        records, screened.select(*recomputed.columns).union(recomputed)
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _replicate_to_tiles(codes: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition the codes into blocks and replicate each block to every tile ``(low, high)`` that includes it."""
    spark = codes.sparkSession
    codes = codes.withColumn("width", size("codes"))
    total_bytes = codes.agg(F.sum(col("width") + _ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        math.isqrt(4 * spark.sparkContext.defaultParallelism),
    )
    other_block = explode(sequence(lit(0).cast("long"), lit(num_blocks - 1))).alias(
        "partner"
    )
    replicated = codes.select(
        "*", pmod(xxhash64("id"), num_blocks).alias("block"), other_block
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    # Tiles are small but compute-heavy, so repartition explicitly to prevent size-based coalescing.
    return tiles.drop("partner").repartition(
        get_shuffle_partitions(spark), "low", "high", "width"
    )


def _quantise(vectors: pa.Array) -> pa.Array:
    values, dimensions = flatten_lists(pa.chunked_array([vectors]))
    offsets = counts_to_offsets(dimensions)
    scaled = 127 * (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), dimensions)
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))
    error = scale * np.sqrt(np.add.reduceat((scaled - codes) ** 2, offsets[:-1]))
    fields = [to_list_array(codes.astype(np.int8), offsets), scale, error]
    return pa.StructArray.from_arrays(fields, ["codes", "scale", "error"])


def _find_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs that may reach ``threshold`` and a mask of certain matches. ``tile`` must be sorted by block."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    num_left_rows = (
        None if low == high else int((tile["block"].to_numpy() == low).sum())
    )
    codes = flatten_lists(tile["codes"])[0].reshape(len(tile), -1)
    scale = tile["scale"].to_numpy()
    error = tile["error"].to_numpy()
    # To use BLAS, compute the integer product in a floating-point type that represents all partial sums exactly.
    dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64

    for left, right in iter_chunk_pairs(num_left_rows, len(tile), _CHUNK_ROWS):
        products = codes[left].astype(dtype) @ codes[right].astype(dtype).T
        products *= scale[right].astype(dtype)
        min_product = (
            threshold - _cosine_error_bound(error[left], error[right].max())
        ) / scale[left]
        left_idx, right_idx = matching_pair_indices(
            products >= min_product.astype(dtype)[:, None], left, right
        )
        estimate = (
            products[left_idx - left.start, right_idx - right.start] * scale[left_idx]
        )
        margin = _cosine_error_bound(error[left_idx], error[right_idx])
        is_candidate = estimate + margin >= threshold
        yield left_idx[is_candidate], right_idx[is_candidate], (
            estimate - margin >= threshold
        )[is_candidate]


def _cosine_error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + right_error + left_error * right_error + _COSINE_TOLERANCE


def _screen_quantised_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute link statistics for pairs confirmed by their int8 codes, and flag the rows of uncertain pairs."""
    tile = tile.sort_by("block")
    stats = LinkStats(tile["id"].to_numpy(), tile["copies"].to_numpy())
    is_uncertain = np.zeros(len(tile), bool)
    for left_idx, right_idx, is_certain in _find_candidate_pairs(tile, threshold):
        stats.add(left_idx[is_certain], right_idx[is_certain])
        is_uncertain[left_idx[~is_certain]] = is_uncertain[right_idx[~is_certain]] = (
            True
        )
    result = stats.table().append_column("in_doubt", pa.array(is_uncertain))
    for name in ("block", "low", "high"):
        result = result.append_column(name, tile[name])
    return result.filter(is_uncertain | (result["n_links"].to_numpy() > 0))


def _verify_uncertain_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute link statistics for uncertain pairs using double-precision cosine similarity."""
    tile = tile.sort_by("block")
    vectors = flatten_lists(tile["vector"])[0].reshape(len(tile), -1)
    # Scaling by a power of two is lossless and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    stats = LinkStats(tile["id"].to_numpy(), tile["copies"].to_numpy())
    batch_size = (1 << 20) // vectors.shape[1] + 1
    for left_idx, right_idx, is_certain in _find_candidate_pairs(tile, threshold):
        uncertain_idx = np.flatnonzero(~is_certain)
        for batch in np.split(
            uncertain_idx, range(batch_size, len(uncertain_idx), batch_size)
        ):
            a, b = left_idx[batch], right_idx[batch]
            is_linked = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= threshold
            )
            stats.add(a[is_linked], b[is_linked])
    return stats.linked()
