"""Word shingling: converts a text to a set of hashed word n-grams."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from sluiceway.functions.columns import ColumnOrName
from sluiceway.llm.texts import (
    counts_to_offsets,
    hash_runs,
    list_array,
    parent_indices,
    positions_in_lists,
    mix64,
    split_words,
    struct_array,
    segment_sums,
    text_bytes,
    text_udf,
)

BITMAP_WORDS = 8

_SET_TYPE = (
    "size long, digest long, checksum long, bitmap array<long>, shingles array<long>"
)


def shingle_set(text: ColumnOrName, width: int, sample_fraction: float = 1.0) -> Column:
    """Compute a text's distinct shingles of ``width`` words, as 64-bit hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``width`` words yields
    one shingle, and a text with no words yields none. The result is a struct of:

    - ``size``: the number of distinct shingles;
    - ``digest`` and ``checksum``: together, a 128-bit fingerprint of the set;
    - ``bitmap``: a parity bitmap; the Hamming distance of two is at most the size of their sets' symmetric difference;
    - ``shingles``: the shingles whose hash falls in a fixed ``sample_fraction`` of the hash space.
    """
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1)

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = _distinct_shingles(texts, width)
        is_sampled = shingles <= max_hash
        return struct_array(
            size=np.diff(offsets),
            digest=segment_sums(shingles, offsets).view(np.int64),
            checksum=segment_sums(mix64(shingles), offsets).view(np.int64),
            bitmap=_parity_bitmaps(shingles, offsets),
            shingles=list_array(
                shingles[is_sampled].view(np.int64),
                counts_to_offsets(is_sampled)[offsets],
            ),
        )

    return text_udf(build_shingle_sets, _SET_TYPE)(text)


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = text_bytes(texts)
    words = split_words(data.lower(), text_offsets)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = np.repeat(words.bounds[:-1], counts) + positions_in_lists(counts)
    shingles = hash_runs(
        words.hashes, starts, starts + np.repeat(np.minimum(lengths, width), counts)
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], counts_to_offsets(is_first)[offsets]


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one bitmap per set. Each shingle flips one bit, so shared shingles cancel when two bitmaps are XORed."""
    num_bits = 64 * BITMAP_WORDS
    num_sets = len(offsets) - 1
    bitmaps = np.zeros(num_sets * BITMAP_WORDS, np.uint64)
    word_indices = parent_indices(offsets) * BITMAP_WORDS + (
        shingles % num_bits // 64
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
    return list_array(bitmaps.view(np.int64), np.arange(num_sets + 1) * BITMAP_WORDS)
