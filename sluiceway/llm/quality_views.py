"""Feature extraction for the two co-training views of a document: text content and page metadata.

Each view is a fixed-length vector packed as float16. The two feature sets are disjoint.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.llm.texts import (
    bytes_isin,
    parent_indices,
    mix64,
    split_words,
    struct_array,
    segment_sums,
    text_bytes,
    text_udf,
)

_ENDING_BINS = 192
_LONGEST_WORD = 16
_REPEAT_CLASSES = 8
_ATTRIBUTE_BINS = 64
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    " \t",
    "\n",
]

DIMENSIONS = {
    "content": _ENDING_BINS + _LONGEST_WORD + 2 * _REPEAT_CLASSES,
    "metadata": _ATTRIBUTE_BINS + len(_CHARACTER_CLASSES) + 3,
}


def document_views(text: ColumnOrName, attributes: Sequence[ColumnOrName]) -> Column:
    """Return a struct column with both feature views.

    ``content`` holds word-level features: suffixes, word lengths, and unigram and bigram repetition.
    ``metadata`` has no word-level features. It holds the page's hashed ``attributes``, such as source and language
    (null is its own category), plus its size, line count, character class frequencies and compression ratio.
    """

    def extract_features(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return struct_array(
            content=_pack_view(_content_features(data, offsets)),
            metadata=_pack_view(_metadata(data, offsets, hashes)),
        )

    hashes = (
        F.xxhash64(F.lit(index), as_column(value).cast("string"))
        for index, value in enumerate(attributes)
    )
    return text_udf(extract_features, "content binary, metadata binary")(
        text, F.array(*hashes).cast("array<long>")
    )


def unpack_view(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Unpack one view's binary column into a feature matrix with one row per document."""
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), np.float16)
        .reshape(-1, DIMENSIONS[view])
        .astype(np.float64)
    )


def _content_features(data: bytes, offsets: np.ndarray) -> np.ndarray:
    data = data.lower()
    words = split_words(data, offsets)
    text_indices = parent_indices(words.bounds)
    values = np.frombuffer(data, np.uint8)
    num_texts = len(offsets) - 1
    suffixes = mix64(
        values[words.ends - 1].astype(np.uint64) << 8
        | values[np.maximum(words.ends - 2, words.starts)]
    )
    histograms = [
        _histograms(
            text_indices,
            (suffixes % _ENDING_BINS).view(np.int64),
            num_texts,
            _ENDING_BINS,
        ),
        _histograms(
            text_indices,
            np.minimum(words.ends - words.starts, _LONGEST_WORD) - 1,
            num_texts,
            _LONGEST_WORD,
        ),
    ]
    next_word_hashes = np.where(
        np.diff(text_indices, append=-1) == 0, np.roll(words.hashes, -1), 0
    )
    for hashes in (words.hashes, mix64(words.hashes) + next_word_hashes):
        unique_keys, counts = np.unique(
            text_indices << 32 | (hashes >> 32).view(np.int64), return_counts=True
        )
        frequency_bins = np.minimum(
            np.log2(counts).astype(np.int64), _REPEAT_CLASSES - 1
        )
        histograms.append(
            _histograms(
                unique_keys >> 32, frequency_bins, num_texts, _REPEAT_CLASSES, counts
            )
        )
    return np.sqrt(
        np.hstack(histograms) / np.maximum(np.diff(words.bounds), 1)[:, None]
    )


def _metadata(
    data: bytes, offsets: np.ndarray, attribute_hashes: pa.Array
) -> np.ndarray:
    sizes = np.maximum(np.diff(offsets), 1)
    counts = np.column_stack(
        [
            segment_sums(bytes_isin(data, chars.encode()), offsets)
            for chars in _CHARACTER_CLASSES
        ]
    )
    compressed_sizes = np.array(
        [len(zlib.compress(data[start:end], 1)) for start, end in pairwise(offsets)]
    )
    bins = pc.list_flatten(attribute_hashes).to_numpy() % _ATTRIBUTE_BINS
    attributes = _histograms(
        pc.list_parent_indices(attribute_hashes).to_numpy(),
        bins,
        len(sizes),
        _ATTRIBUTE_BINS,
    )
    log_sizes = np.log1p(np.column_stack([sizes, counts[:, -1]]))
    return np.column_stack(
        [
            attributes / 10,
            np.sqrt(counts / sizes[:, None]),
            log_sizes / 10,
            np.minimum(compressed_sizes / sizes, 1),
        ]
    )


def _histograms(
    row_indices: np.ndarray,
    bins: np.ndarray,
    height: int,
    width: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    return np.bincount(row_indices * width + bins, weights, height * width).reshape(
        height, width
    )


def _pack_view(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix.astype(np.float16)], pa.binary())
