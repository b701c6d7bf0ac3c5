"""Score text quality with a small byte-level convolutional network.

Each text is split into overlapping chunks. A byte embedding, a convolution, max pooling and a hidden layer produce the
log-odds of each chunk. Low-quality text is detected both by the filters that activate, as on runs of symbols, and by
those that do not, as when one word is repeated. The mean log-odds over all chunks gives one probability per text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tillflow.llm.arrays import (
    Adam,
    flatten_lists,
    to_list_array,
    members,
    counts_to_offsets,
    sigmoid,
    to_utf8_buffers,
)
from tillflow.llm.rows import (
    limit_arrow_batch_size,
    sample_labelled_documents,
    map_texts,
)

TRAINING_ROWS = 8000
TRAINING_CHUNKS = 8
MIN_QUALITY_SCORE = 0.3
CHUNK_BYTES, CHUNK_STRIDE = 192, 168
_EMBEDDING = 8
_WIDTH = 4
_FILTERS = 32
_HIDDEN = 32
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PAD = 0xFF
_CHUNK_BATCH_SIZE = 32
_TRAINING_BATCH_SIZE = 32


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The network's weights, in layer order."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Initialize a network that scores every text 0.5."""

        def init_layer(fan_in: int, fan_out: int, std: float) -> np.ndarray:
            return rng.normal(0, std, (fan_in, fan_out)).astype(np.float32)

        window_dim = _WIDTH * _EMBEDDING
        layers = (
            init_layer(256, _EMBEDDING, 0.5),
            init_layer(window_dim, _FILTERS, window_dim**-0.5),
            init_layer(_FILTERS + 2, _HIDDEN, 0.2),
        )
        return cls(*layers, np.zeros(_HIDDEN + 1, np.float32))

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        chunks, counts = _extract_chunks(texts)
        batches = np.split(
            chunks, range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE)
        )
        pooled = np.concatenate(
            [self._responses(self._windows(batch)).max(axis=0) for batch in batches]
        )
        log_odds = self._head(pooled, chunks)[1] @ self.output
        return pa.array(
            sigmoid(np.bincount(members(counts)[0], log_odds, len(counts)) / counts)
        )

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the per-layer gradients of the mean log loss. ``counts`` is the number of chunks per text."""
        windows = self._windows(chunks)
        activations = self._responses(windows)
        pooled = activations.max(axis=0)
        features, hidden = self._head(pooled, chunks)
        text_idx = members(counts)[0]
        error = sigmoid(np.bincount(text_idx, hidden @ self.output) / counts) - labels

        grad_log_odds = (error / counts / len(counts))[text_idx].astype(pooled.dtype)
        grad_hidden = np.outer(grad_log_odds, self.output[:-1]) * (hidden[:, :-1] > 0)
        grad_pooled = grad_hidden @ self.hidden[:_FILTERS].T
        # Max pooling routes each filter's gradient only to its argmax window.
        max_idx = (activations == pooled).argmax(axis=0)
        chunk_idx = np.arange(len(chunks))[:, None]
        grad_filters = np.einsum("cfw,cf->wf", windows[max_idx, chunk_idx], grad_pooled)
        grad_embedding = np.zeros_like(self.embedding)
        for tap, weights in enumerate(np.split(self.filters, _WIDTH)):
            flat_idx = chunks[chunk_idx, max_idx + tap].astype(
                np.int64
            ) * _FILTERS + np.arange(_FILTERS)
            grad_embedding += (
                np.bincount(
                    flat_idx.ravel(), grad_pooled.ravel(), 256 * _FILTERS
                ).reshape(256, -1)
                @ weights.T
            )
        return [
            grad_embedding,
            grad_filters,
            features.T @ grad_hidden,
            grad_log_odds @ hidden,
        ]

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return the embedded bytes of each convolution window, indexed by position and chunk."""
        byte_windows = sliding_window_view(chunks, _WIDTH, axis=1).transpose(1, 0, 2)
        return self.embedding.take(byte_windows, axis=0).reshape(
            *byte_windows.shape[:2], _WIDTH * _EMBEDDING
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return (windows.reshape(-1, _WIDTH * _EMBEDDING) @ self.filters).reshape(
            *windows.shape[:2], _FILTERS
        )

    def _head(
        self, pooled: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden layer's inputs and outputs. Padding is a feature, as short texts activate few filters."""
        ones = np.ones((len(chunks), 1), pooled.dtype)
        features = np.hstack(
            [
                pooled - 1,
                (chunks == _PAD).mean(axis=1, keepdims=True, dtype=pooled.dtype),
                ones,
            ]
        )
        return features, np.hstack([np.maximum(features @ self.hidden, 0), ones])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = TRAINING_ROWS,
    max_chunks: int = TRAINING_CHUNKS,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Train on at most ``max_rows`` of the ``documents`` that ``labels`` marks as good (above 0) or bad (0).

    Each example has at most ``max_chunks`` chunks, evenly spaced across its text, which limits the training set to a
    few megabytes. Training is deterministic for the same rows and ``seed``. With no examples, the model scores 0.5.
    """

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks, counts = _extract_chunks(texts, max_chunks)
        return to_list_array(
            chunks.ravel().view(np.int8), counts_to_offsets(counts * CHUNK_BYTES)
        )

    limit_arrow_batch_size(documents.sparkSession)
    sample = sample_labelled_documents(documents, labels, label, max_rows)
    chunks_col = map_texts(chunk_texts, "text", "array<byte>").alias("chunks")
    examples = (
        sample.select(xxhash64("text").alias("order"), "label", chunks_col)
        .toArrow()
        .sort_by("order")
    )
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    if not len(examples):
        return model

    data, sizes = flatten_lists(examples["chunks"])
    chunks = data.view(np.uint8).reshape(-1, CHUNK_BYTES)
    counts = sizes // CHUNK_BYTES
    offsets = counts_to_offsets(counts)
    targets = examples["label"].to_numpy() > 0
    optimiser = Adam([model.embedding, model.filters, model.hidden, model.output])
    for step in range(steps):
        sample_idx = rng.integers(len(counts), size=_TRAINING_BATCH_SIZE)
        text_idx, chunk_idx = members(counts[sample_idx])
        # Very short texts are rare in the training set, so augment it by randomly truncating some examples.
        max_lengths = np.where(
            rng.random(len(sample_idx)) < 0.1,
            rng.integers(CHUNK_BYTES, size=len(sample_idx)),
            CHUNK_BYTES,
        )
        batch = np.where(
            np.arange(CHUNK_BYTES) < max_lengths[text_idx, None],
            chunks[offsets[sample_idx][text_idx] + chunk_idx],
            _PAD,
        )
        optimiser.step(
            model.gradients(batch, counts[sample_idx], targets[sample_idx]),
            0.02 * (1 - step / steps),
        )
    return model


def score_quality(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that a text is high quality. The full text is scored, and null is treated as empty."""
    return map_texts(model.score, text, "double")


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows whose ``text`` scores at least ``min_score``. Rows are scored independently, on text only."""
    return documents.filter(score_quality("text", model) >= min_score)


def _extract_chunks(
    texts: pa.Array, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced chunks spanning each text from first byte to last, and the chunk count per text."""
    data, offsets = to_utf8_buffers(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = np.clip(1 - last_start // -CHUNK_STRIDE, 1, max_chunks)
    text_idx, chunk_idx = members(counts)
    starts = (
        offsets[text_idx]
        + chunk_idx * last_start[text_idx] // np.maximum(counts - 1, 1)[text_idx]
    )
    chunks = sliding_window_view(
        np.concatenate([data, np.zeros(CHUNK_BYTES, np.uint8)]), CHUNK_BYTES
    )[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < CHUNK_BYTES)
    chunks[short_idx] = np.where(
        np.arange(CHUNK_BYTES) < lengths[text_idx[short_idx], None],
        chunks[short_idx],
        _PAD,
    )
    return chunks, counts
