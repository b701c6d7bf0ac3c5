"""Detect benchmark contamination by approximate string matching, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of w characters that matches a text with at most k edits shares at least
w + 1 - q * (k + 1) q-grams with it, all within k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991; Rasmussen, Stoye
and Myers, 2006). Shared q-grams are counted in diagonal bands that overlap by half, and only bands that meet the bound
are aligned. The filter has no false negatives, and the alignment removes all false positives.

The benchmark is indexed in shards of bounded size, each broadcast for one pass over the documents. Texts are never
shuffled.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tillflow.llm.arrays import (
    to_list_array,
    members,
    counts_to_offsets,
    run_starts,
    batch_slices,
)
from tillflow.llm.rows import broadcast, map_texts, sanitize_utf8, checkpoint_to_storage
from tillflow.operators.running import OrderedGroups

SHARD_CHARS = 2_000_000
MATCHES_SCHEMA = "array<struct<item_id: long, edits: int, passages: int>>"
_HITS_AT_ONCE = 1 << 19
_ALIGNMENT_BATCH_SIZE = 4096
_SPACE = ord(" ")
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages, allowing at most ``error_rate`` edits per character.

    Items are split into sliding windows (passages) of ``passage_chars`` characters, about 13 words by default, starting
    every ``stride`` characters. A shorter item is a single passage, and items under ``min_chars`` are skipped as too
    common to indicate contamination. Matching is case-insensitive, and each run of non-alphanumeric characters is
    collapsed to a single space.
    """

    passage_chars: int = 80
    stride: int = 10
    error_rate: float = 0.1
    min_chars: int = 21
    q: int = 7

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            min(self.stride, self.q, len(lengths)) < 1
            or self.error_rate < 0
            or self.shared_needed(lengths).min() < 1
        ):
            raise ValueError(
                "The q-gram lemma needs a smaller q or error rate, or longer passages."
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_needed(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams that a match must share for each passage length."""
        return lengths + 1 - self.q * (self.edit_budget(lengths) + 1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Search ``documents`` ``(doc_id, text)`` for items from ``benchmark`` ``(item_id, text)``.

    Returns ``(doc_id, contaminated, matches)``. ``matches`` is a sorted array of the matched items, each with the
    minimum edit distance of any passage (``edits``) and the number of matched ``passages``. Texts are searched in full.
    Null and empty texts on either side never match. The result has one row per id, including null, with the distinct
    matches of all rows that share the id. Other columns are ignored.
    """
    shard_results = [
        documents.select("doc_id", matches.alias("matches"))
        for matches in _iter_shard_matches(benchmark, matching, shard_chars)
    ]
    matches = sort_array(array_distinct(flatten(collect_set("matches")))).alias(
        "matches"
    )
    merged = (
        functools.reduce(DataFrame.union, shard_results).groupBy("doc_id").agg(matches)
    )
    return merged.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Return the rows whose ``text`` matches no ``benchmark`` item, unchanged. Each row is checked independently."""
    first_matches, *other_matches = _iter_shard_matches(
        benchmark, matching, shard_chars
    )
    if other_matches:
        # Search each remaining shard in a separate pass so that no task holds more than one index.
        digest = sha2("text", 256)
        shard_results = [
            documents.filter(size(matches) > 0).select(digest.alias("digest"))
            for matches in other_matches
        ]
        contaminated = checkpoint_to_storage(
            functools.reduce(DataFrame.union, shard_results).distinct(), "leaked-texts"
        )
        documents = documents.join(
            contaminated, digest == contaminated["digest"], "left_anti"
        )
    return documents.filter(size(first_matches) == 0)


def _iter_shard_matches(
    benchmark: DataFrame, matching: MatchConfig, shard_chars: int
) -> Iterator[Column]:
    """Yield one column of ``text`` matches per shard. A shard exceeds ``shard_chars`` by less than one item."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    items = items.filter(length("text") >= matching.min_chars)
    num_shards = (items.agg(F.sum(length("text"))).first()[0] or 0) // shard_chars + 1
    if num_shards == 1:
        items = items.withColumn("shard", lit(0))
    else:
        ordering = OrderedGroups("all", ["item_id", "text"], hot=lit(True))
        items = ordering.before(
            ordering.arrange(items.withColumn("all", lit(0))),
            ahead=(F.sum, length("text")),
        )
        items = checkpoint_to_storage(
            items.withColumn("shard", expr(f"coalesce(ahead, 0) div {shard_chars}")),
            "benchmark",
        )

    def build_matches_column(shard: pa.Table) -> Column:
        index = broadcast(benchmark.sparkSession, _QGramIndex(shard, matching))
        return map_texts(
            lambda texts: index.value.search(texts), "text", MATCHES_SCHEMA
        )

    for shard_id in range(num_shards):
        yield build_matches_column(
            items.filter(col("shard") == shard_id).select("item_id", "text").toArrow()
        )


def _build_case_fold_table() -> np.ndarray:
    """Map each Basic Multilingual Plane character to lower case if it is alphanumeric, and to a space otherwise."""
    return np.array(
        [
            ord(c.lower()[0]) if c.isalnum() else _SPACE
            for c in map(chr, range(1 << 16))
        ],
        np.uint32,
    )


def _normalise(
    texts: list[str], fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated, normalised code points of ``texts`` and each text's start and stop offsets."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    chars = fold_table.take(code_points, mode="clip")
    np.copyto(chars, code_points, where=code_points >= len(fold_table))
    is_space = chars == _SPACE
    repeated_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    starts = 1 + counts_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    starts -= np.searchsorted(repeated_spaces, starts)
    return (
        np.delete(chars, repeated_spaces),
        starts[:-1],
        np.maximum(starts[1:] - 1, starts[:-1]),
    )


def _slots(chars: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add false hits, which the alignment rejects."""
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - bits)


class _QGramIndex:
    """Inverted index of q-gram positions in one benchmark shard, with the passage boundaries of its items."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self.matching = matching
        self.folding = _build_case_fold_table()
        self.item_ids = items["item_id"].combine_chunks()
        self.chars, starts, stops = _normalise(items["text"].to_pylist(), self.folding)
        lengths = np.where(stops - starts >= matching.min_chars, stops - starts, 0)

        self.length = np.minimum(lengths, matching.passage_chars)
        self.needed = matching.shared_needed(self.length)
        last_start = lengths - self.length
        self.passage_item, offset = members(
            np.where(lengths > 0, 1 - last_start // -matching.stride, 0)
        )
        item = self.passage_item
        self.passage_start = starts[item] + np.minimum(
            offset * matching.stride, last_start[item]
        )
        self.passage_stop = self.passage_start + self.length[item]

        item, offset = members(np.maximum(lengths - matching.q + 1, 0))
        self.bits = min(len(item).bit_length() + 4, 23)
        slots = _slots(self.chars, matching.q, self.bits)[starts[item] + offset]
        order = np.argsort(slots)
        self.gram_item = item[order].astype(np.int32)
        self.gram_start = (starts[item] + offset)[order].astype(np.int32)
        self.first_gram = counts_to_offsets(
            np.bincount(slots, minlength=1 << self.bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.first_gram) > 0

    @property
    def half_band(self) -> int:
        """Maximum number of diagonals a match can span. Bands are twice as wide, so every match fits in one."""
        return int(self.matching.edit_budget(np.array(self.matching.passage_chars))) + 1

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of benchmark matches for each text."""
        chars, starts, stops = _normalise(texts.to_pylist(), self.folding)
        candidates = np.unique(
            np.concatenate([np.zeros((0, 3), np.int64), *self._regions(chars, starts)]),
            axis=0,
        )
        batches = np.split(
            candidates,
            range(_ALIGNMENT_BATCH_SIZE, len(candidates), _ALIGNMENT_BATCH_SIZE),
        )
        edits = np.concatenate(
            [
                self._align(chars, starts[b[:, 0]], stops[b[:, 0]], b[:, 1], b[:, 2])
                for b in batches
            ]
        )
        is_match = edits <= self.matching.edit_budget(
            self.length[self.passage_item[candidates[:, 1]]]
        )
        (text_idx, passage, _), edits = candidates[is_match].T, edits[is_match]

        item = self.passage_item[passage]
        group_starts = run_starts(text_idx * len(self.length) + item)
        distinct_passages = run_starts(text_idx * len(self.passage_item) + passage)
        passage_counts = np.diff(
            np.searchsorted(distinct_passages, np.append(group_starts, len(text_idx)))
        )
        fields = [
            self.item_ids.take(item[group_starts]),
            np.minimum.reduceat(edits, group_starts),
            passage_counts.astype(np.int32),
        ]
        matches = pa.StructArray.from_arrays(fields, ["item_id", "edits", "passages"])
        return to_list_array(
            matches, np.searchsorted(text_idx[group_starts], np.arange(len(texts) + 1))
        )

    def _regions(self, chars: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate ``(text, passage, band)`` rows where a passage shares enough q-grams with a text."""
        slots = _slots(chars, self.matching.q, self.bits)
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots[positions]
        posting_starts = self.first_gram.take(slots)
        hit_counts = self.first_gram.take(slots + 1) - posting_starts
        for batch in batch_slices(hit_counts, _HITS_AT_ONCE):
            # Overlap batches by the maximum match length so that every match fits in a single batch.
            batch = slice(
                batch.start, batch.stop + self.matching.passage_chars + self.half_band
            )
            position_idx, offset = members(hit_counts[batch])
            position = positions[batch][position_idx]
            gram = posting_starts[batch][position_idx] + offset
            yield from self._full_passages(*self._full_bands(position, gram), starts)

    def _full_bands(
        self, position: np.ndarray, gram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``(position, q-gram, band)`` hits in bands where an item meets the q-gram bound, sorted by band.

        Diagonals are bucketed into strips half a band wide. A cell key packs the item index into the upper 32 bits and
        the strip into the lower 32. Each band spans two cells and is keyed by the first.
        """
        strip = (
            position - self.gram_start[gram] + len(self.chars)
        ) // self.half_band + 1
        cell = (self.gram_item[gram].astype(np.int64) << 32) + strip
        sorted_cells = np.sort(cell)
        # A band can meet the bound only if the hit needed - 1 positions ahead is in the same or the next cell.
        lookahead = sorted_cells.take(
            np.arange(len(sorted_cells)) + self.needed[sorted_cells >> 32] - 1,
            mode="clip",
        )
        candidate_cells = np.unique(sorted_cells[lookahead - sorted_cells <= 1])
        bands = np.union1d(candidate_cells - 1, candidate_cells)
        hit_counts = np.searchsorted(sorted_cells, bands + 2) - np.searchsorted(
            sorted_cells, bands
        )
        bands = bands[hit_counts >= self.needed[bands >> 32]]

        strip_mask = np.zeros(strip.max() + 2, bool)
        strip_mask[bands & _LOW_32_BITS_MASK] = strip_mask[
            (bands & _LOW_32_BITS_MASK) + 1
        ] = True
        hit_idx = np.repeat(np.flatnonzero(strip_mask[strip]), 2)
        band = cell[hit_idx] - np.arange(len(hit_idx)) % 2
        selected = np.flatnonzero(np.isin(band, bands))
        selected = selected[np.argsort(band[selected], kind="stable")]
        return position[hit_idx[selected]], gram[hit_idx[selected]], band[selected]

    def _full_passages(
        self,
        position: np.ndarray,
        gram: np.ndarray,
        band: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Recount hits per ``(text, passage, band)`` and yield the combinations that meet the q-gram bound."""
        text_idx = np.searchsorted(starts, position, "right") - 1
        group_starts = np.union1d(run_starts(band), run_starts(text_idx))
        group_sizes = np.diff(np.append(group_starts, len(band)))
        for batch in batch_slices(group_sizes, _HITS_AT_ONCE // 8):
            group_idx, offset = members(group_sizes[batch])
            gram_pos = self.gram_start[gram[group_starts[batch][group_idx] + offset]]
            first_passage = np.searchsorted(
                self.passage_stop, gram_pos + self.matching.q
            )
            hit_idx, offset = members(
                np.maximum(
                    np.searchsorted(self.passage_start, gram_pos, "right")
                    - first_passage,
                    0,
                )
            )
            keys, hit_counts = np.unique(
                (group_idx[hit_idx] << 32) + first_passage[hit_idx] + offset,
                return_counts=True,
            )
            first_hit = group_starts[batch][keys >> 32]
            passage = keys & _LOW_32_BITS_MASK
            candidates = np.column_stack(
                [
                    text_idx[first_hit],
                    passage,
                    (band[first_hit] & _LOW_32_BITS_MASK) - 1,
                ]
            )
            yield candidates[
                (hit_counts >= self.needed[self.passage_item[passage]])
                & (text_idx[first_hit] >= 0)
            ]

    def _align(
        self,
        chars: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        passage: np.ndarray,
        band: np.ndarray,
    ) -> np.ndarray:
        """Compute the minimum banded edit distance between each passage and any substring of its text."""
        penalty = np.int32(1 << 20)
        diagonals = np.arange(2 * self.half_band, dtype=np.int32)[:, None]
        passage_starts = self.passage_start[passage]
        lengths = self.length[self.passage_item[passage]]
        columns = np.arange(lengths.max(initial=0) + len(diagonals))[:, None]
        columns = columns + (band * self.half_band - len(self.chars) + passage_starts)
        text = chars.take(columns, mode="clip")
        boundary_costs = ((columns < starts) | (columns > stops)) * penalty

        costs = boundary_costs[: len(diagonals)]
        edits = np.zeros(len(passage), np.int32)
        for row in range(lengths.max(initial=0)):
            next_costs = costs + (
                text[row : row + len(diagonals)]
                != self.chars.take(passage_starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - diagonals) + diagonals
            np.maximum(
                costs, boundary_costs[row + 1 : row + 1 + len(diagonals)], out=costs
            )
            is_last_row = lengths == row + 1
            edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        return edits
