"""Whole-array helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text, or list items, that are worked on at once. Temporaries of this size stay in the CPU cache.
CHUNK_SIZE = 1 << 17


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where each text or list begins in the array's data, and where the last one ends."""
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        return values.offsets.to_numpy().astype(np.int64)
    values = values.cast(pa.large_binary())
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def iter_chunks(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``size`` bytes or items. A larger value is a slice of its own."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield values[start:stop]
        start = stop


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as one array of numbers, and the bounds of each value in it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    offsets = get_offsets(values)
    data = memoryview(values.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return (
        np.frombuffer(data, dtype),
        (offsets - offsets[0]) // np.dtype(dtype).itemsize,
    )


def pack_binary(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`unpack`."""
    offsets = (bounds * numbers.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Zero, then the running totals."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each start, that many consecutive numbers; all in one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_length_encode(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and the bounds of each run of equal values."""
    begins = np.ones(len(ordered), bool)
    begins[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(begins)
    return ordered[starts], np.append(starts, len(ordered))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit numbers, one to one. The constants are those of SplitMix64."""
    values = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values
