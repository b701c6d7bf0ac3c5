"""Compute exact token counts without holding all the tokens of a long text in memory.

Texts are split at boundaries that no token in the vocabulary can cross, and the segments are batched by byte size, so
one huge text spans many batches and many tiny texts share one. Each distinct segment is encoded once per batch, and
only the counts are returned from Python.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillflow.llm.arrays import (
    byte_batches,
    counts_to_offsets,
    batch_slices,
    to_utf8_buffers,
)
from tillflow.llm.rows import broadcast, sanitize_utf8

BATCH_BYTES = 16 << 20
MAX_VOCABULARY_BYTES = 64 << 20
_ENCODE_BATCH_BYTES = 128 << 10

# True for bytes that are never the last UTF-8 byte of a Unicode whitespace character.
_IS_WORD_END = np.ones(256, bool)
_IS_WORD_END[
    [
        chr(code).encode()[-1]
        for code in range(0x3001)
        if chr(code).isspace() or code == 0x180E
    ]
] = False
_IS_ALPHANUMERIC = np.array(
    [byte < 0x80 and chr(byte).isalnum() for byte in range(256)]
)


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary ``name`` in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def count_tokens(
    documents: DataFrame, vocabulary: str | Path, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add or replace the columns ``n_bytes`` (UTF-8) and ``n_tokens``, computed from each document's ``text``.

    ``vocabulary`` is a ``.json`` file for ``tokenizers`` or a ``.model`` file for ``sentencepiece``, read on the
    driver. No special tokens are added, and nothing is truncated or padded; special token strings within a text follow
    the library's behaviour. Null is treated as empty, and each row is counted independently.
    """
    path = Path(vocabulary)
    vocab_classes = {".json": _JsonVocabulary, ".model": _PieceVocabulary}
    if path.suffix not in vocab_classes or path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is not a .json or .model vocabulary of at most {MAX_VOCABULARY_BYTES} bytes."
        )
    broadcast_vocab = broadcast(
        documents.sparkSession, vocab_classes[path.suffix].read(path)
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find_splits = broadcast_vocab.value.cuts
        encode = broadcast_vocab.value.encoder()
        for texts in batches:
            sub_batches = [
                texts[rows] for rows in byte_batches(texts, batch_bytes)
            ] or [texts]
            yield pa.array(
                np.concatenate(
                    [
                        _count_tokens_batched(batch, find_splits, encode, batch_bytes)
                        for batch in sub_batches
                    ]
                )
            )

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    # Marked nondeterministic only to stop the optimizer from duplicating the UDF into each expression that uses it.
    n_tokens = arrow_udf(count_batch_tokens, "long").asNondeterministic()(
        sanitize_utf8("text")
    )
    return documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def _count_tokens_batched(
    texts: pa.Array,
    find_splits: Callable,
    encode: Callable[[list[str]], list],
    batch_bytes: int,
) -> np.ndarray:
    data, offsets = to_utf8_buffers(texts)
    data, offsets, is_boundary = find_splits(data, offsets)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    counts = np.zeros(len(segments), np.int64)
    for batch in batch_slices(np.diff(boundaries), batch_bytes):
        dict_array = segments[batch].dictionary_encode()
        sub_batches = (
            dict_array.dictionary[rows].to_pylist()
            for rows in byte_batches(dict_array.dictionary, _ENCODE_BATCH_BYTES)
        )
        lengths = np.fromiter(
            (len(tokens) for sub_batch in sub_batches for tokens in encode(sub_batch)),
            np.int64,
        )
        counts[batch] = lengths[dict_array.indices.to_numpy()]
    return np.diff(counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)])


@dataclass(frozen=True)
class _JsonVocabulary:
    """A ``tokenizers`` file. Texts are split only if it uses the byte-level regex and leaves the text unmodified."""

    definition: str
    can_cut: bool

    @classmethod
    def read(cls, path: Path) -> "_JsonVocabulary":
        definition = path.read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
        added_tokens = config.get("added_tokens") or []
        spans_boundary = any(
            token.get("rstrip") or re.search(r"[\s.,\u3000-\u303f]", token["content"])
            for token in added_tokens
        )
        return cls(
            definition, bool(uses_regex and not alters_text and not spans_boundary)
        )

    def encoder(self) -> Callable[[list[str]], list]:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda segments: tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )

    def cuts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark split points where whitespace begins, and before a full stop or comma that follows a letter or digit.

        The pre-tokenizer regex never matches across these boundaries and has no lookbehind.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.can_cut:
            is_boundary[1:-1] = (
                (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            ) & _IS_WORD_END[data[:-1]]
            punct_idx = 1 + np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[punct_idx] = _IS_ALPHANUMERIC[data[punct_idx - 1]]
            # Also split before an ideographic comma or full stop (U+3001, U+3002) after an ideograph in U+5000-U+8FFF.
            punct_idx = 3 + np.flatnonzero((data[3:-2] == 0xE3) & (data[4:-1] == 0x80))
            is_boundary[punct_idx] = np.isin(
                data[punct_idx + 2], (0x81, 0x82)
            ) & np.isin(data[punct_idx - 3], range(0xE5, 0xE9))
        return data, offsets, is_boundary


@dataclass(frozen=True)
class _PieceVocabulary:
    """A ``sentencepiece`` file.

    Texts are split only if the model does not normalize them, adds a prefix space and has no multi-word tokens.
    """

    definition: bytes
    can_cut: bool

    @classmethod
    def read(cls, path: Path) -> "_PieceVocabulary":
        model = SentencePieceProcessor(model_proto=path.read_bytes())
        has_multiword_tokens = any(
            "▁" in piece.lstrip("▁")
            for piece in model.id_to_piece(list(range(len(model))))
        )
        preserves_text = model.normalize("a  \x01\u200bﬁ ") == "▁a▁▁\x01\u200bﬁ▁"
        return cls(path.read_bytes(), preserves_text and not has_multiword_tokens)

    def encoder(self) -> Callable[[list[str]], list]:
        model = SentencePieceProcessor(model_proto=self.definition)
        return lambda segments: model.encode(segments, num_threads=1)

    def cuts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark a split point at the space after a word and drop the space, as the model prepends one per segment."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.can_cut:
            is_boundary[1:-1] = (
                (data[1:] == ord(" "))
                & _IS_WORD_END[data[:-1]]
                & (data[:-1] != "▁".encode()[-1])
            )
            is_boundary[offsets] = is_boundary[offsets - 1] = False
        space_idx = np.flatnonzero(is_boundary)
        return (
            np.delete(data, space_idx),
            offsets - np.searchsorted(space_idx, offsets),
            np.delete(is_boundary, space_idx + 1),
        )
