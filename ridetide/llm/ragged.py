"""NumPy helpers for ragged arrays (flat values plus offsets) and integer hashing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0."""
    totals = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) bounds of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous chunks, each smaller than ``limit`` excluding its last item."""
    return iter_runs(lengths_to_offsets(sizes)[:-1] // limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, using the SplitMix64 constants."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the unsigned integers along the last axis."""
    hashes = np.zeros(rows.shape[:-1], np.uint64)
    for column in np.moveaxis(rows, -1, 0):
        hashes += column
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return mix64(hashes)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by ``as_binary`` into values and offsets."""
    blobs = column.to_pylist()
    values = np.frombuffer(b"".join(blobs), dtype)
    return values, lengths_to_offsets([len(blob) // values.itemsize for blob in blobs])


class RaggedBuffer:
    """A growable ragged array whose backing arrays double in capacity when full."""

    def __init__(self, dtype: type):
        self._values = np.zeros(1, dtype)
        self._byte_offsets = np.zeros(1, np.int64)
        self._count = 0

    def __len__(self) -> int:
        return self._count

    @property
    def nbytes(self) -> int:
        """The total size of the stored values in bytes."""
        return int(self._byte_offsets[self._count])

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        """Append the sequences ``values[offsets[i] : offsets[i + 1]]``."""
        itemsize = self._values.itemsize
        used_bytes = self.nbytes
        self._values = _write_with_resize(
            self._values, used_bytes // itemsize, values[offsets[0] : offsets[-1]]
        )
        end_offsets = used_bytes + (offsets[1:] - offsets[0]) * itemsize
        self._byte_offsets = _write_with_resize(
            self._byte_offsets, self._count + 1, end_offsets
        )
        self._count += len(end_offsets)

    def truncate(self, count: int) -> None:
        """Discard all but the first ``count`` sequences."""
        self._count = count

    def as_binary(self) -> pa.Array:
        """Return a zero-copy Arrow array with one binary value per sequence."""
        buffers = [None, pa.py_buffer(self._byte_offsets), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.large_binary(), self._count, buffers)


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if (end := start + len(values)) > len(array):
        array = np.pad(array[:start], (0, max(end, 2 * len(array)) - start))
    array[start:end] = values
    return array
