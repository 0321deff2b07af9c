"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On random integers, sorting is much faster than hash-based ``np.unique``."""
    sorted_values = np.sort(values)
    return np.compress(run_start_mask(sorted_values), sorted_values)


def rank_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct 64-bit hash, in ascending hash order, and every hash's dense rank.

    Indices are packed into the low bits of the sort keys, since a plain sort is several times faster than
    ``argsort``. A second sort on the nearly sorted values fixes the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = np.arange(len(hashes), dtype=np.uint64)
    order |= hashes & ~index_mask
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        order = order.take(fixup_order)
        sorted_hashes = sorted_hashes.take(fixup_order)
    is_run_start = run_start_mask(sorted_hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return np.compress(is_run_start, order), ranks


def chunk_row_ranges(
    offsets: np.ndarray, max_values: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` row ranges of bounded size. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_values, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield start, end
        start = end


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column holding the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compress(values: np.ndarray) -> bytes:
    """Downcast, byte-shuffle and zstd-compress non-negative integers. The first byte stores the item size."""
    downcast = np.ascontiguousarray(values, np.min_scalar_type(values.max(initial=0)))
    byte_planes = np.ascontiguousarray(
        downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    )
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.ravel(), 1)


def decompress(data: bytes, dtype: type[np.integer]) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(memoryview(data)[1:]), np.uint8
    ).reshape(data[0], -1)
    return (
        np.stack(byte_planes, axis=1)
        .view(f"u{data[0]}")
        .ravel()
        .astype(dtype, copy=False)
    )
