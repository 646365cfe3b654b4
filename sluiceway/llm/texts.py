"""Vectorized tokenization and hashing of text batches, using flat arrays.

Per-text lists are stored as a flat values array plus an ``offsets`` array: the values of text ``i`` are
``values[offsets[i]:offsets[i + 1]]``. This matches Arrow's list layout, which avoids row-by-row conversion.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SLICE_BYTES = 2**18
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """A tokenized batch: each word's hash and byte range in the concatenated texts, plus per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return row slices of about 256 KB of text each, to keep intermediate arrays small."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = [
        0,
        *(np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1),
        len(texts),
    ]
    return [slice(start, end) for start, end in pairwise(split_points)]


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per :func:`slice_by_bytes` slice of its first (text) argument.

    The UDF is marked nondeterministic only to stop Spark from evaluating it again for a filter on its result.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in slice_by_bytes(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def bytes_isin(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_values``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


def split_words(
    data: bytes, offsets: np.ndarray, separators: bytes = WHITE_SPACE
) -> Words:
    """Split each text into words, defined as maximal runs of non-separator bytes."""
    in_word = np.pad(~bytes_isin(data, separators), 1)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return Words(
        hash_bytes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    block_counts = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, block_counts) + 8 * positions_in_lists(
        block_counts
    )
    remaining = np.repeat(ends, block_counts) - block_starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    values = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return segment_sums(
        mix64(mix64(values) + remaining.view(np.uint64)),
        counts_to_offsets(block_counts),
    )


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit rolling hash of each ``hashes[start:end]``, at a cost independent of its length."""
    base = 0x9E3779B97F4A7C15
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(base, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = counts_to_offsets(hashes * powers)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: their cumulative sum with a leading 0."""
    totals = np.cumsum(counts)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_lists(counts: np.ndarray) -> np.ndarray:
    """Return each value's index within its list, given the list lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), totals.dtype)
    sums[non_empty] = totals
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
