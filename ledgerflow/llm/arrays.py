"""Helpers to convert between Arrow batches and NumPy arrays within a task, in bounded blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

BLOCK_BYTES = 4 * 2**20


def iter_block_bounds(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that exceed ``block_bytes`` by at most their last text."""
    sizes = pc.binary_length(texts).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    return pairwise([*find_run_starts(block_ids).tolist(), len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``block_bytes`` of ``column``."""
    for batch in batches:
        for start, stop in iter_block_bounds(batch[column], block_bytes):
            yield batch[start:stop]


def iter_tuples(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Python tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their zero-based offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sort_in_place(keys: np.ndarray) -> np.ndarray:
    """Sort non-negative 64-bit integers in place and return their original indices.

    If the indices fit in the keys' unused bits, uses a plain sort, which is several times faster
    than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        keys[:] = keys[order]
        return order
    order = np.arange(len(keys))
    keys <<= index_bits
    keys |= order
    keys.sort()
    np.bitwise_and(keys, 2**index_bits - 1, out=order)
    keys >>= index_bits
    return order


def compress_ints(values: np.ndarray, dtype: type = np.int32) -> bytes:
    """Compress integers for a shuffle, grouping bytes by significance for a better ratio."""
    byte_planes = (
        np.ascontiguousarray(values, dtype)
        .view(np.uint8)
        .reshape(-1, dtype().itemsize)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int32) -> np.ndarray:
    """Decompress integers compressed by :func:`compress_ints`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype().itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)
