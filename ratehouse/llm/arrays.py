"""Executor-side NumPy and Arrow helpers. Short sequences are stored as segments of a flat array, split by `offsets`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd multiplier of the rolling hash, and the two multipliers of the SplitMix64 finalizer.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    sums[..., nonempty_indices] = np.add.reduceat(
        values, offsets[nonempty_indices], axis=-1, dtype=dtype
    )
    return sums


def slices_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split all elements into consecutive slices, each exceeding `budget` by at most its last element's cost."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // budget)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(costs)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Compute a well-distributed 64-bit hash of each uint64 value using the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(values: np.ndarray, starts: np.ndarray, window_size) -> np.ndarray:
    """Compute the Karp-Rabin hash of the window at each start index. Runtime is independent of `window_size`."""
    powers, inverse_powers = (
        np.full(len(values), base, np.uint64).cumprod()
        for base in (_ROLLING_HASH_BASE, pow(_ROLLING_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + window_size] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the raw bytes of each matrix row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
