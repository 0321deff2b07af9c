"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block of 256 values consists of:

- a header: the base (minimum) value, the bit width, the exception count and the bytes per exception's high bits;
- the low ``width`` bits of each value's delta from the base, bit-packed least significant bit first;
- the exceptions (deltas that need more bits): their positions, then their high bits one byte plane at a time.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbstone.llm.arrays import lengths_to_offsets, spans

BLOCK_VALUES = 256
BYTES_PER_BIT = BLOCK_VALUES // 8
HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and the size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its deltas. A partial final
    block is padded with its last value.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    bases = blocks.min(axis=1)
    deltas = blocks - bases[:, None]
    rank = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    widths = _bit_lengths(np.partition(deltas, rank, axis=1)[:, rank])
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    high_bytes = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8
    block_idx, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_VALUES)
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))

    sizes = HEADER.itemsize + widths * BYTES_PER_BIT + n_exceptions * (1 + high_bytes)
    starts = lengths_to_offsets(sizes)[:-1]
    data = np.empty(sizes.sum(), np.uint8)
    headers = np.rec.fromarrays([bases, widths, n_exceptions, high_bytes], dtype=HEADER)
    _sliding_windows(data, HEADER.itemsize)[starts] = np.frombuffer(
        headers, np.uint8
    ).reshape(len(blocks), -1)
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        bits = np.unpackbits(
            deltas[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        packed = np.packbits(bits, bitorder="little").reshape(-1, width * BYTES_PER_BIT)
        _sliding_windows(data, packed.shape[1])[
            starts[has_width] + HEADER.itemsize
        ] = packed

    offsets = spans(starts + HEADER.itemsize + widths * BYTES_PER_BIT, n_exceptions)
    data[offsets] = positions
    patches = high_bits[block_idx, positions]
    for plane in range(high_bytes.max()):
        mask = high_bytes[block_idx] > plane
        data[offsets[mask] + (plane + 1) * n_exceptions[block_idx[mask]]] = (
            patches[mask] >> 8 * plane
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts``, including any padding in the final block."""
    headers = _sliding_windows(data, HEADER.itemsize)[starts].view(HEADER).ravel()
    widths = headers["width"].astype(np.int64)
    n_exceptions = headers["exceptions"].astype(np.int64)
    blocks = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        packed = _sliding_windows(data, width * BYTES_PER_BIT)[
            starts[has_width] + HEADER.itemsize
        ]
        bits = np.zeros((len(packed) * BLOCK_VALUES, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        blocks[has_width] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_VALUES)
        )

    block_idx = np.repeat(np.arange(len(starts)), n_exceptions)
    offsets = spans(starts + HEADER.itemsize + widths * BYTES_PER_BIT, n_exceptions)
    for plane in range(headers["high_bytes"].max()):
        mask = headers["high_bytes"][block_idx] > plane
        patch_blocks = block_idx[mask]
        patch_offsets = offsets[mask]
        patches = data[patch_offsets + (plane + 1) * n_exceptions[patch_blocks]].astype(
            np.uint32
        )
        blocks[patch_blocks, data[patch_offsets]] |= patches << (
            widths[patch_blocks] + 8 * plane
        ).astype(np.uint32)
    return (blocks + headers["base"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _sliding_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i:i + size]``."""
    return sliding_window_view(data, size, writeable=data.flags.writeable)
