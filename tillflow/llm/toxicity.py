"""Toxicity scoring using cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

A single weight vector gives each passage a score s, and ordered thresholds map it to P(grade > k) = sigmoid(s - t[k]).
Features are counts of hashed words and word prefixes, so inflected forms share a weight. A document's score is the
maximum over its overlapping passages, and weights are non-negative, so clean padding can neither mask toxic content nor
accumulate into a toxic score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, xxhash64

from tillflow.llm.arrays import (
    Adam,
    byte_batches,
    flatten_lists,
    to_list_array,
    members,
    counts_to_offsets,
    run_starts,
    sigmoid,
    to_utf8_buffers,
)
from tillflow.llm.rows import (
    limit_arrow_batch_size,
    sample_labelled_documents,
    map_texts,
    checkpoint_to_storage,
)
from tillflow.llm.words import find_words, hash_spans
from tillflow.sources.scratch import scratch_scope

TRAINING_ROWS = 20_000
MAX_TERMS = 4096
PASSAGE_WORDS = 256
_STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum association with toxic labels for a term to be selected: the G statistic at p = 0.001.
_MIN_TERM_SCORE = 10.8
_TRAINING_STEPS = 400


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted term hashes, their weights, and the ascending thresholds between the grades 0, 1, 2 and so on."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def grade(self, texts: pa.Array) -> pa.Array:
        """Return the ``score_toxicity`` struct for each text."""
        scores, _ = _Passages.of(texts, self.terms).worst(self.weights)
        prob_above = sigmoid(scores[:, None] - self.thresholds)
        fields = [
            prob_above.sum(axis=1),
            (prob_above >= 0.5).sum(axis=1, dtype=np.int32),
            prob_above[:, 0],
            prob_above[:, 0] >= 0.5,
        ]
        return pa.StructArray.from_arrays(
            fields, ["severity", "grade", "probability", "toxic"]
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    num_toxic_grades: int = 3,
    max_rows: int = TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    l1_penalty: float = 0.5,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_rows`` of the ``documents`` graded in ``labels``; grade 0 is clean.

    The ``max_terms`` terms most associated with toxic labels are used as features, regularised by ``l1_penalty``.
    Binary 0/1 labels are first converted to ordinal grades: a binary model ranks the toxic documents by their highest
    passage score, and they are split into ``num_toxic_grades`` quantile bins. Without at least one toxic and one clean
    example, the model classifies everything as clean.
    """
    limit_arrow_batch_size(documents.sparkSession)
    with scratch_scope():
        sample = checkpoint_to_storage(
            sample_labelled_documents(documents, labels, label, max_rows),
            "toxicity-sample",
        )
        terms = _select_toxic_terms(sample, max_terms)
        if not len(terms):
            return ToxicityModel(terms, np.zeros(0), np.array([np.inf]))
        entries = map_texts(
            lambda texts: _Passages.of(texts, terms).to_arrow(),
            "text",
            _Passages.SCHEMA,
        )
        examples = sample.select(
            xxhash64("text").alias("order"), "label", entries.alias("entries")
        ).toArrow()
    examples = examples.sort_by("order").flatten()
    passages = _Passages.from_arrow(examples)
    grades = examples["label"].to_numpy().astype(np.int64)

    weights, thresholds = _fit_ordinal(passages, grades, len(terms), l1_penalty)
    if grades.max() == 1 and num_toxic_grades > 1:
        scores, _ = passages.worst(weights)
        bin_edges = np.unique(
            np.quantile(
                scores[grades == 1], np.arange(1, num_toxic_grades) / num_toxic_grades
            )
        )
        grades = grades * (1 + np.searchsorted(bin_edges, scores))
        weights, thresholds = _fit_ordinal(
            passages.having(weights > 0), grades, len(terms), l1_penalty
        )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], thresholds)


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a struct of expected ``severity``, median ``grade``, ``probability`` of a grade above 0, and ``toxic``.

    A text is toxic when that probability is at least 0.5. The full text is scored, and null is treated as empty.
    """
    return map_texts(
        model.grade,
        text,
        "severity double, grade int, probability double, toxic boolean",
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows whose ``text`` is not toxic, unchanged. Each row is scored independently, on ``text`` only."""
    return documents.filter(~score_toxicity("text", model)["toxic"])


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of every term in ``texts``, the index of its source word, and the word count of each text."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    word_mask = (
        ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
        | (data >= 0x80)
    )
    # These UTF-8 lead bytes cover the Latin-1 symbols and the general punctuation and symbol blocks.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        word_mask[
            (np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)).ravel()
        ] = False
    starts, lengths, word_counts = find_words(word_mask, offsets)
    hashes = [~hash_spans(data, starts, lengths)]
    word_indices = [np.arange(len(starts))]
    for prefix_length in _STEM_BYTES:
        word_indices.append(np.flatnonzero(lengths >= prefix_length))
        hashes.append(
            hash_spans(
                data,
                starts[word_indices[-1]],
                np.full(len(word_indices[-1]), prefix_length),
            )
        )
    return (
        np.concatenate(hashes).view(np.int64),
        np.concatenate(word_indices),
        word_counts,
    )


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms most significantly over-represented in toxic texts."""
    num_toxic, num_clean = sample.agg(
        count_if(col("label") > 0), count_if(col("label") == 0)
    ).first()
    if not num_toxic or not num_clean:
        return np.zeros(0, np.int64)

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in byte_batches(batch["text"], 2 << 20)
        ):
            hashes, word_indices, word_counts = _extract_terms(chunk["text"])
            terms, term_idx = np.unique(hashes, return_inverse=True)
            pair_keys = np.sort(
                term_idx * len(chunk) + members(word_counts)[0][word_indices]
            )
            term_idx, text_idx = np.divmod(pair_keys[run_starts(pair_keys)], len(chunk))
            toxic_freq = np.bincount(
                term_idx[chunk["label"].to_numpy()[text_idx] > 0], minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_freq,
                    "clean": np.bincount(term_idx) - toxic_freq,
                }
            )

    doc_freqs = sample.mapInArrow(
        count_document_frequencies, "term long, toxic long, clean long"
    ).groupBy("term")
    doc_freqs = doc_freqs.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic = col("toxic")
    clean = col("clean")
    base_rate = num_toxic / (num_toxic + num_clean)
    toxic_rate = toxic / (toxic + clean)
    g_statistic = 2 * (
        toxic * log(toxic_rate / base_rate)
        + coalesce(clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0))
    )
    # A term must at least triple the odds of toxicity. This excludes common words and keeps the training matrix sparse.
    candidates = doc_freqs.filter(
        (toxic * num_clean >= 3 * clean * num_toxic)
        & (g_statistic >= _term_score_threshold(num_toxic, base_rate))
    )
    top_terms = (
        candidates.orderBy(g_statistic.desc(), "term").limit(max_terms).select("term")
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _term_score_threshold(num_toxic: int, base_rate: float) -> float:
    """Return the minimum G statistic. In tiny samples, a term in half the toxic texts and no clean ones qualifies."""
    return min(_MIN_TERM_SCORE, -num_toxic * float(np.log(base_rate)))


@dataclass(frozen=True, eq=False)
class _Passages:
    """A sparse passage-term matrix. Entries are sorted by passage, and ``sizes`` holds the entry count of each text."""

    sizes: np.ndarray
    passage: np.ndarray
    term: np.ndarray
    value: np.ndarray

    SCHEMA = "passage array<long>, term array<long>, value array<double>"

    @classmethod
    def of(cls, texts: pa.Array, terms: np.ndarray) -> "_Passages":
        hashes, word_indices, word_counts = _extract_terms(texts)
        prefilter = np.zeros(1 << 18, bool)
        prefilter[terms >> 46] = True
        candidates = np.flatnonzero(prefilter[hashes >> 46])
        term_idx = np.minimum(
            np.searchsorted(terms, hashes[candidates]), len(terms) - 1
        )
        in_vocabulary = terms[term_idx] == hashes[candidates]
        term_idx = term_idx[in_vocabulary]
        word_idx = word_indices[candidates[in_vocabulary]]

        # Passages are sliding windows with 50% overlap, so each word belongs to two of them.
        word_offsets = counts_to_offsets(word_counts)
        passage_offsets = counts_to_offsets(word_counts // (PASSAGE_WORDS // 2) + 2)
        text_idx = np.searchsorted(word_offsets, word_idx, "right") - 1
        cell_idx = (
            passage_offsets[text_idx]
            + (word_idx - word_offsets[text_idx]) // (PASSAGE_WORDS // 2)
        ) * len(terms) + term_idx
        unique_cells, term_freqs = np.unique(
            np.concatenate([cell_idx, cell_idx + len(terms)]), return_counts=True
        )
        passage_idx, term_idx = np.divmod(unique_cells, max(len(terms), 1))
        return cls(
            np.diff(np.searchsorted(passage_idx, passage_offsets)),
            passage_idx,
            term_idx,
            np.log2(1 + term_freqs),
        )

    def to_arrow(self) -> pa.Array:
        fields = [
            to_list_array(values, counts_to_offsets(self.sizes))
            for values in (self.passage, self.term, self.value)
        ]
        return pa.StructArray.from_arrays(fields, ["passage", "term", "value"])

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "_Passages":
        (passage, sizes), (term, _), (value, _) = [
            flatten_lists(table[f"entries.{n}"]) for n in ("passage", "term", "value")
        ]
        is_passage_start = (members(sizes)[1] == 0) | (passage != np.roll(passage, 1))
        return cls(sizes, np.cumsum(is_passage_start), term, value)

    def having(self, term_mask: np.ndarray) -> "_Passages":
        """Return the matrix filtered to the terms selected by ``term_mask``."""
        entry_mask = term_mask[self.term]
        sizes = np.diff(counts_to_offsets(entry_mask)[counts_to_offsets(self.sizes)])
        return _Passages(
            sizes,
            self.passage[entry_mask],
            self.term[entry_mask],
            self.value[entry_mask],
        )

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score, and a mask of the entries in one top-scoring passage per text."""
        scores = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        starts = counts_to_offsets(self.sizes)[:-1][non_empty]
        sizes = self.sizes[non_empty]
        passage_scores = np.bincount(self.passage, weights[self.term] * self.value)[
            self.passage
        ]
        scores[non_empty] = np.maximum.reduceat(passage_scores, starts)
        top_passages = np.where(
            passage_scores == np.repeat(scores[non_empty], sizes), self.passage, -1
        )
        return scores, self.passage == np.repeat(
            np.maximum.reduceat(top_passages, starts), sizes
        )


def _fit_ordinal(
    passages: _Passages, grades: np.ndarray, num_terms: int, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood. Log-space gaps keep the thresholds ordered."""
    weights = np.zeros(num_terms)
    first_threshold = np.full(1, 2.0)
    log_gaps = np.zeros(grades.max() - 1)
    optimiser = Adam([weights, first_threshold, log_gaps])
    text_idx = members(passages.sizes)[0]
    for step in range(_TRAINING_STEPS):
        thresholds = np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores, top_mask = passages.worst(weights)
        prob_at_least = sigmoid(scores - edges[grades])
        prob_above = sigmoid(scores - edges[grades + 1])
        entry_grad = (prob_at_least + prob_above - 1)[
            text_idx[top_mask]
        ] * passages.value[top_mask]
        # The likelihood is prob_at_least - prob_above; this form keeps the gradients finite when both round to 0 or 1.
        gap_term = 1 / np.expm1(np.diff(edges)[grades])
        edge_grad = np.bincount(grades, 1 - prob_at_least + gap_term, len(edges))
        edge_grad -= np.bincount(grades + 1, prob_above + gap_term, len(edges))
        shift_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
        weight_grad = (
            np.bincount(passages.term[top_mask], entry_grad, num_terms) + l1_penalty
        )
        optimiser.step(
            [weight_grad, shift_grad[:1], shift_grad[1:] * np.exp(log_gaps)],
            0.15 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, thresholds
