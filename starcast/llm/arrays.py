"""NumPy helpers for ragged arrays, hashing and grouping within a single Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX64_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _SPLITMIX64_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX64_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def chained(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's running hash with its next value."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def row_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row over one or more integer columns."""
    hashes = np.ones(1, np.uint64)
    for column in columns:
        hashes = chained(hashes, column)
    return hashes


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two shorter, possibly overlapping windows."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort``, optimized for uint64 keys that mostly differ in their high bits.

    Packing the index into the low bits of each key lets a plain sort do nearly all of the work.
    """
    index_bits = len(keys).bit_length()
    packed_keys = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    approx_order = (packed_keys & ((1 << index_bits) - 1)).view(np.int64)
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the keys, returning zero-based codes and the index of one occurrence of each code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[codes] = np.arange(len(codes))
    return codes, positions


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert numeric lists to matrix rows, right-padding shorter lists with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a flat array as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and offsets of an Arrow string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark transfers much faster than a numeric array."""
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return from_binary(values, dtype)[0].reshape(len(values), -1)
