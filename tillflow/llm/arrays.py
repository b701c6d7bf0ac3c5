"""Vectorised NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20
# Per-row overhead added to each text's size, so that batches of empty texts are also bounded.
_ROW_BYTES = 16


def batch_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        limit = (cumulative_weights[start - 1] if start else 0) + max_weight
        stop = max(start + 1, int(np.searchsorted(cumulative_weights, limit, "right")))
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def members(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``batch_bytes`` bytes each, without splitting any text."""
    return batch_slices(np.diff(to_utf8_buffers(texts)[1]) + _ROW_BYTES, batch_bytes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(
        np.int64
    )


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the arrays in ``parameters`` in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
