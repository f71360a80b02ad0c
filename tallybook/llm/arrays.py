"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

Segments are delimited by an offsets array: segment i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=totals.dtype
    )
    return totals


def segment_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index in `values` of each segment's first maximum. Segments must be non-empty."""
    maxima = np.repeat(np.maximum.reduceat(values, bounds[:-1]), np.diff(bounds))
    indices = np.flatnonzero(values == maxima)
    return indices[np.searchsorted(indices, bounds[:-1])]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit keys.

    NumPy's sort is much faster than argsort, so each index is packed into the low bits of its key.
    Keys too wide to pack are radix-sorted in multiple passes, least significant bits first.
    """
    order = indices = np.arange(len(keys))
    index_bits = len(keys).bit_length()
    for shift in range(0, int(keys.max(initial=0)).bit_length(), 64 - index_bits):
        packed = ((keys[order] >> shift) << index_bits) | indices
        packed.view(np.uint64).sort()
        order = order[packed & ((1 << index_bits) - 1)]
    return order


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    bounds = run_bounds(values)
    return values[bounds[:-1]], np.diff(bounds)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, sorted by value, and each value's 0-based dense rank."""
    order = np.argsort(values)
    bounds = run_bounds(values[order])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = segment_ids(bounds)
    return order[bounds[:-1]], ranks


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending array `sorted_values`, or -1 if missing."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and bounds of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each segment."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary column, which must have no nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
