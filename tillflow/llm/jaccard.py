"""Exact Jaccard similarity self-join on word n-grams, computed as a blocked sparse matrix product.

Row d of the incidence matrix A marks the shingles of document d, so A times its transpose gives every pairwise overlap.
Most overlaps fall below the threshold t and are pruned by set-size bounds without being computed:

1. Deduplicate identical sets.
2. Drop rows with too many exclusive shingles, since a set of n shingles must share ceil(t * n) of them with a match.
3. Partition the remaining rows into blocks of bounded size, co-locating most similar rows.
4. Apply a prefix filter: linked rows must also overlap in their rarest shingles. Count these overlaps between rows and
   blocks, and send a row only to the tiles where the count meets its bound. Very frequent shingles are not involved.
5. Multiply the two blocks of each tile and keep pairs whose overlap is at least t / (1 + t) of their combined size.

Pairs are never shuffled: each tile emits a link count and a group per row. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillflow.llm.arrays import (
    byte_batches,
    flatten_lists,
    to_list_array,
    members,
    counts_to_offsets,
    mix64,
    batch_slices,
    to_utf8_buffers,
)
from tillflow.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    matching_pair_indices,
    iter_chunk_pairs,
    with_components,
)
from tillflow.llm.packed import BUCKET_SCHEMA, PackedReduction
from tillflow.llm.rows import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    checkpoint_to_storage,
    checkpoint_and_cleanup,
    exclude_ids,
)
from tillflow.llm.words import find_words, hash_spans, non_whitespace_mask
from tillflow.operators.joins import filter_by_keys, lookup_join

BLOCK_ENTRIES = 1 << 20
# Per-row overhead added to the shingle count, which bounds the number of rows in a block of short documents.
_ROW_ENTRIES = 256
# Shingles in at most this many rows are treated as equally rare, so their counts need not be joined back.
_RARE_THRESHOLD = 8
# A row's prefix of rarest shingles is sized to include 1 / _PROBE_DIVISOR of its minimum required overlap.
_PROBE_DIVISOR = 16
_CHUNK_ROWS = 1024
_SHARED_OWNER = 0


def find_jaccard_groups(
    documents: DataFrame,
    ngram_size: int = 5,
    threshold_pct: int = 75,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Group near-duplicate ``documents`` ``(doc_id, text)`` by Jaccard similarity.

    Returns ``(doc_id, n_shingles, component_id, n_links)``. Text is split on ASCII whitespace, with A-Z lowercased.
    A document's set holds its distinct shingles of ``ngram_size`` words, or all its words as one shingle if it has
    fewer. Two documents are linked when their similarity is at least ``threshold_pct`` per cent. ``n_links`` counts
    direct links, and ``component_id`` is the smallest id in the connected component, including the document's own.

    Null and blank texts have an empty set and no links. Rows with a null id are dropped, rows are deduplicated by id,
    and other columns are ignored. ``block_entries`` controls task size and does not affect the result.
    """
    if ngram_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be above 0 and at most 100."
        )
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = deduplicate_by_id(texts, "doc_id")
    sets = checkpoint_to_storage(
        _build_shingle_sets(texts, ngram_size, with_shingles=False), "set-sizes"
    )
    distinct_sets = sets.filter("size > 0").groupBy("fingerprint", "size")
    distinct_sets = checkpoint_to_storage(
        distinct_sets.agg(F.min("id").alias("id"), count("*").alias("copies")),
        "equal-sets",
    )
    link_stats = checkpoint_and_cleanup(
        texts.sparkSession,
        lambda: _compute_link_stats(
            texts, distinct_sets, ngram_size, threshold_pct, block_entries
        ),
        "links",
    )

    records = lookup_join(
        sets,
        distinct_sets.selectExpr("fingerprint", "id AS representative", "copies"),
        "fingerprint",
    )
    records = records.withColumn(
        "representative", coalesce("representative", "id")
    ).fillna({"copies": 1})
    components = with_components(records, link_stats)
    return components.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, ngram_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_jaccard_groups``, with all its columns.

    All null and blank texts are kept. Rows with a null id are dropped, and at most one row is kept per id.
    """
    documents = deduplicate_by_id(documents, "doc_id")
    duplicate_ids = (
        find_jaccard_groups(documents, ngram_size, threshold_pct)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return exclude_ids(documents, duplicate_ids)


def _compute_link_stats(
    texts: DataFrame,
    distinct_sets: DataFrame,
    ngram_size: int,
    threshold_pct: int,
    block_entries: int,
) -> DataFrame:
    """Compute link statistics for every tile of the matrix product, which has one row per distinct shingle set."""
    exclusive_counts = _count_exclusive_shingles(
        texts,
        ngram_size,
        distinct_sets.agg(F.sum("size")).first()[0] or 0,
        block_entries,
    )
    with_counts = distinct_sets.join(
        exclusive_counts, col("fingerprint.owner") == exclusive_counts["owner"], "left"
    )
    candidates = with_counts.filter(
        col("size") - coalesce("private", lit(0))
        >= _min_overlap(col("size"), threshold_pct)
    )
    candidates = checkpoint_to_storage(
        candidates.select("id", "copies"), "hopeful-rows"
    )
    matrix = _build_shingle_sets(
        filter_by_keys(texts, candidates.selectExpr("id AS doc_id")),
        ngram_size,
        with_shingles=True,
    )
    matrix = checkpoint_to_storage(matrix.drop("fingerprint"), "incidence")

    candidate_blocks = _find_candidate_blocks(
        _assign_blocks(_build_probes(matrix, threshold_pct), block_entries),
        threshold_pct,
    )
    tiles = matrix.join(candidates, "id").join(candidate_blocks, "id")
    tiles = tiles.withColumns(
        {"low": least("block", "visited"), "high": greatest("block", "visited")}
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _multiply_tile(tile, threshold_pct), LINK_STATS_SCHEMA
    )


def _min_overlap(size: Column, threshold_pct: int) -> Column:
    """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
    return ceil(size * threshold_pct / 100)


@dataclass(frozen=True)
class _Sets:
    """Sorted, distinct shingle hashes for each text in a batch, concatenated into one array."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ngram_size: int) -> "_Sets":
        data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
        starts, lengths, word_counts = find_words(non_whitespace_mask(data), offsets)
        # Padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
        padded_offsets = counts_to_offsets(word_counts + ngram_size)
        word_hashes = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
        text_idx, position = members(word_counts)
        word_hashes[padded_offsets[text_idx] + position] = hash_spans(
            data, starts, lengths
        )
        window_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(ngram_size):
            window_hashes ^= window_hashes >> np.uint64(29)
            window_hashes *= np.uint64(0x9E3779B97F4A7C15)
            window_hashes += word_hashes[step : step + len(window_hashes)]

        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - ngram_size + 1, 1), 0
        )
        text_idx, position = members(window_counts)
        shingles = mix64(window_hashes[padded_offsets[text_idx] + position])
        for text_shingles in np.split(shingles, counts_to_offsets(window_counts)[1:-1]):
            text_shingles.sort()
        is_first = (position == 0) | (shingles != np.roll(shingles, 1))
        return cls(
            shingles[is_first],
            np.bincount(text_idx[is_first], minlength=len(word_counts)),
        )

    def checksums(self, salt: int) -> np.ndarray:
        """Return a salted 64-bit hash of each set."""
        prefix_sums = np.zeros(len(self.shingles) + 1, np.uint64)
        np.cumsum(mix64(self.shingles + np.uint64(salt)), out=prefix_sums[1:])
        return np.diff(prefix_sums[counts_to_offsets(self.sizes)]).view(np.int64)


def _build_shingle_sets(
    texts: DataFrame, ngram_size: int, with_shingles: bool
) -> DataFrame:
    """Return each text's ``id``, set ``size``, 128-bit set ``fingerprint`` and, optionally, its ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in byte_batches(batch["text"])
        ):
            sets = _Sets.of(chunk["text"], ngram_size)
            fingerprint = pa.StructArray.from_arrays(
                [sets.checksums(0), sets.checksums(1)], ["owner", "check"]
            )
            columns = {
                "id": chunk["doc_id"],
                "size": sets.sizes,
                "fingerprint": fingerprint,
            }
            if with_shingles:
                columns["shingles"] = to_list_array(
                    sets.shingles.view(np.int64), counts_to_offsets(sets.sizes)
                )
            yield pa.record_batch(columns)

    schema = "id long, size long, fingerprint struct<owner: long, check: long>"
    return texts.mapInArrow(
        shingle_batches, schema + (", shingles array<long>" if with_shingles else "")
    )


def _count_exclusive_shingles(
    texts: DataFrame, ngram_size: int, num_entries: int, block_entries: int
) -> DataFrame:
    """Return ``(owner, private)``: a lower bound, per set, on the number of shingles found in no other set.

    This is the only shuffle that scales with the size of the whole corpus. Any lower bound is valid, so only shingles
    with a positive hash (about half) are counted.
    """
    owners_by_shingle = PackedReduction.sized(
        _sole_owner, num_entries // 2, block_entries
    )
    counts_by_owner = PackedReduction.sized(
        np.add.reduceat, num_entries // 2, block_entries
    )

    def emit_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in byte_batches(batch["text"], 2 << 20)
        ):
            sets = _Sets.of(chunk, ngram_size)
            shingles = sets.shingles.view(np.int64)
            owners = np.repeat(sets.checksums(0), sets.sizes)
            yield from owners_by_shingle.deal(
                shingles[shingles > 0], owners[shingles > 0]
            ).to_batches()

    def count_exclusive(shingles: np.ndarray, owners: np.ndarray) -> pa.Table:
        return counts_by_owner.deal(
            *np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        )

    partial_counts = owners_by_shingle.finish(
        texts.select("text").mapInArrow(emit_shingle_owners, BUCKET_SCHEMA),
        count_exclusive,
        BUCKET_SCHEMA,
    )
    counts = counts_by_owner.finish(
        partial_counts,
        lambda *columns: pa.table(columns, ["key", "sum"]),
        "key long, sum long",
    )
    return counts.toDF("owner", "private")


def _sole_owner(owners: np.ndarray, starts: np.ndarray) -> np.ndarray:
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return np.where(min_owner == max_owner, min_owner, _SHARED_OWNER)


def _build_probes(matrix: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute each row's prefix of rarest shingles (``probe``) and its blocking key (``anchor``).

    The anchor is the minimum hash among the row's more frequent shingles, so near-duplicates tend to share it. If two
    rows share m shingles, the first k of those in any global order are among each row's first size - m + k.
    """
    entries = matrix.select("id", explode("shingles").alias("shingle"))
    frequent = checkpoint_to_storage(
        entries.groupBy("shingle").count().filter(col("count") > _RARE_THRESHOLD),
        "frequent-shingles",
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    frequent_by_id = (
        lookup_join(entries, frequent, "shingle", "inner")
        .groupBy("id")
        .agg(by_frequency.alias("common"))
    )
    ordered = coalesce(concat(array_except("shingles", "common"), "common"), "shingles")
    size = col("size")
    min_overlap = _min_overlap(col("size"), threshold_pct)
    probe = F.slice(
        "ordered",
        1,
        (size - min_overlap + ceil(min_overlap / _PROBE_DIVISOR)).cast("int"),
    )
    blocking_key = array_min(
        F.slice(
            "ordered", (size - min_overlap + 1).cast("int"), min_overlap.cast("int")
        )
    )
    rows = matrix.join(frequent_by_id, "id", "left").withColumn("ordered", ordered)
    return checkpoint_to_storage(
        rows.select("id", "size", probe.alias("probe"), blocking_key.alias("anchor")),
        "probes",
    )


def _assign_blocks(probes: DataFrame, block_entries: int) -> DataFrame:
    """Assign each row a ``block`` by hashing its ``anchor``, salting skewed keys that do not fit in one block."""
    blocks_needed = ceil(F.sum(col("size") + _ROW_ENTRIES) / block_entries).alias(
        "parts"
    )
    num_blocks = probes.agg(blocks_needed).first()[0] or 1
    skewed_keys = checkpoint_to_storage(
        probes.groupBy("anchor").agg(blocks_needed).filter("parts > 1"),
        "crowded-anchors",
    )
    salt = pmod(xxhash64("id"), coalesce("parts", lit(1)))
    block = (pmod(xxhash64("anchor"), num_blocks) + salt) % num_blocks
    return lookup_join(probes, skewed_keys, "anchor").select(
        "id", "size", "probe", block.alias("block")
    )


def _find_candidate_blocks(probes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(id, block, visited)`` for each block ``visited`` that may hold a match, including the row's own."""
    entries = probes.select("id", "size", "block", explode("probe").alias("shingle"))
    inverted_index = entries.groupBy("shingle", col("block").alias("visited")).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        count("*").alias("rows"),
    )
    size = col("size")
    size_filter = (col("largest") * 100 >= size * threshold_pct) & (
        size * 100 >= col("smallest") * threshold_pct
    )
    hits = lookup_join(
        entries,
        inverted_index,
        "shingle",
        "inner",
        size_filter & expr("visited != block OR rows > 1"),
    )
    overlap_bound = _min_overlap(_min_overlap(size, threshold_pct), threshold_pct)
    overlaps = hits.groupBy("id", "size", "block", "visited").count()
    return overlaps.filter(col("count") >= ceil(overlap_bound / _PROBE_DIVISOR)).select(
        "id", "block", "visited"
    )


def _multiply_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Compute link statistics between the rows of block ``low`` and the rows of block ``high``."""
    tile = tile.sort_by([("block", "ascending"), ("size", "ascending")])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    num_left_rows = (
        None if low == high else int((tile["block"].to_numpy() == low).sum())
    )
    shingles, sizes = flatten_lists(tile["shingles"])
    distinct_shingles, columns = np.unique(shingles, return_inverse=True)
    offsets = counts_to_offsets(sizes)

    def slice_matrix(rows: slice) -> _Slab:
        return _Slab(
            sizes[rows],
            columns[offsets[rows.start] : offsets[rows.stop]],
            len(distinct_shingles),
        )

    stats = LinkStats(tile["id"].to_numpy(), tile["copies"].to_numpy())
    for left, right in iter_chunk_pairs(num_left_rows, len(sizes), _CHUNK_ROWS):
        if (
            sizes[left][-1] * 100 >= sizes[right][0] * threshold_pct
            and sizes[right][-1] * 100 >= sizes[left][0] * threshold_pct
        ):
            is_linked = (
                slice_matrix(left).overlaps(slice_matrix(right)) * (100 + threshold_pct)
                >= (sizes[left, None] + sizes[right]) * threshold_pct
            )
            stats.add(*matching_pair_indices(is_linked, left, right))
    return stats.linked()


class _Slab:
    """Consecutive rows of the incidence matrix in sparse coordinate (COO) format."""

    def __init__(self, sizes: np.ndarray, columns: np.ndarray, num_columns: int):
        self.height = len(sizes)
        self.rows = np.repeat(np.arange(len(sizes)), sizes)
        self.columns = columns
        self.filled = np.bincount(columns, minlength=num_columns)

    def overlaps(self, other: "_Slab") -> np.ndarray:
        """Multiply by the transpose of ``other``, handling sparse columns entry by entry and dense ones with matmul."""
        num_cells = self.height * other.height
        pair_counts = self.filled * other.filled
        is_dense = pair_counts * 256 > num_cells
        is_sparse = (pair_counts > 0) & ~is_dense
        product = np.zeros(num_cells, np.int64)

        left_entries = np.flatnonzero(is_sparse[self.columns])
        right_entries = np.flatnonzero(is_sparse[other.columns])
        right_rows = other.rows[right_entries[np.argsort(other.columns[right_entries])]]
        right_offsets = counts_to_offsets(other.filled * is_sparse)
        for batch in batch_slices(other.filled[self.columns[left_entries]], 1 << 20):
            rows = self.rows[left_entries[batch]]
            columns = self.columns[left_entries[batch]]
            entry, offset = members(other.filled[columns])
            np.add.at(
                product,
                rows[entry] * other.height
                + right_rows[right_offsets[columns][entry] + offset],
                1,
            )

        product = product.reshape(self.height, other.height)
        dense_columns = np.flatnonzero(is_dense)
        for column_batch in (
            dense_columns[start : start + 4096]
            for start in range(0, len(dense_columns), 4096)
        ):
            product += (
                self._dense(column_batch) @ other._dense(column_batch).T
            ).astype(np.int64)
        return product

    def _dense(self, selected_columns: np.ndarray) -> np.ndarray:
        column_map = np.full(len(self.filled), len(selected_columns))
        column_map[selected_columns] = np.arange(len(selected_columns))
        matrix = np.zeros((self.height, len(selected_columns) + 1), np.float32)
        matrix[self.rows, column_map[self.columns]] = 1
        return matrix[:, :-1]
