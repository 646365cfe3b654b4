"""Vectorized CRC-32C for arrays of byte strings, implemented in NumPy.

Because a CRC is linear, each string can be split into small blocks whose remainders are computed
independently, shifted to their position in the string and combined with XOR.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CASTAGNOLI = np.uint32(0x82F63B78)
_ALL_ONES = np.uint32(0xFFFFFFFF)
_BLOCK_BYTES = 32


def crc32c(values: pa.BinaryArray) -> np.ndarray:
    """Return the unsigned CRC-32C checksum of each non-null value."""
    if not len(values):
        return np.zeros(0, np.uint32)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    table = _build_lookup_table()

    # Blocks are aligned to the end of each string, so only the first block can be partial or empty.
    block_counts = np.diff(offsets) // _BLOCK_BYTES + 1
    first_block_indices = np.cumsum(block_counts) - block_counts
    trailing_blocks = np.repeat(
        first_block_indices + block_counts - 1, block_counts
    ) - np.arange(block_counts.sum())
    ends = np.repeat(offsets[1:], block_counts) - trailing_blocks * _BLOCK_BYTES
    starts = np.maximum(ends - _BLOCK_BYTES, np.repeat(offsets[:-1], block_counts))

    remainders = np.zeros(len(ends), np.uint32)
    remainders[first_block_indices] = _ALL_ONES
    for offset_from_end in range(int((ends - starts).max()), 0, -1):
        updated = table[
            (remainders ^ data.take(ends - offset_from_end, mode="clip")) & 0xFF
        ] ^ (remainders >> 8)
        remainders = np.where(ends - offset_from_end >= starts, updated, remainders)
    return (
        np.bitwise_xor.reduceat(
            _shift_remainders(remainders, trailing_blocks, table), first_block_indices
        )
        ^ _ALL_ONES
    )


def _build_lookup_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _CASTAGNOLI
    return table


def _shift_remainders(
    remainders: np.ndarray, trailing_blocks: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Advance each remainder over its ``trailing_blocks`` count of zero-filled blocks, using repeated squaring."""
    shift_table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(_BLOCK_BYTES):
        shift_table = table[shift_table & 0xFF] ^ (shift_table >> 8)

    def apply_shift(words: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [shift_table[byte][(words >> 8 * byte) & 0xFF] for byte in range(4)]
        )

    for bit in range(int(trailing_blocks.max()).bit_length()):
        indices = np.flatnonzero(trailing_blocks >> bit & 1)
        remainders[indices] = apply_shift(remainders[indices])
        shift_table = apply_shift(shift_table)
    return remainders
