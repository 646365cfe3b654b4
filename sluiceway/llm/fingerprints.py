"""Similarity digests from improbable features (Roussev, "Data Fingerprinting with Similarity Digests", 2010).

Each sliding window of bytes gets an entropy score, and scores are ranked by their rarity in the corpus.
A window is selected as a feature if it is the rarest in enough of the neighbourhoods containing it. Selection
depends only on nearby bytes, so an edit affects only the features around it. A text's features are inserted into
a chain of small Bloom filters, and two chains are compared by their bit overlap, adjusted for chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.llm.frames import limit_arrow_batches
from sluiceway.llm.texts import (
    counts_to_offsets,
    hash_bytes,
    parent_indices,
    positions_in_lists,
    slice_by_bytes,
    text_bytes,
    text_udf,
)

WINDOW_BYTES = 32
MIN_POPULARITY = 8
ENTROPY_SCORES = 1001
FILTER_BYTES = 256
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

_FILTER_BITS = 8 * FILTER_BYTES
_NO_WINDOW_SCORE = ENTROPY_SCORES
_NOISE_STDDEVS = 3
_FRACTION_BITS = 16
# Reduction from the maximum entropy score when a byte occurs n times in a window: scaled n log n, in fixed point.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_LOSSES = (
    _COUNTS
    * np.log(np.maximum(_COUNTS, 1))
    / (WINDOW_BYTES * np.log(WINDOW_BYTES))
    * (ENTROPY_SCORES - 1)
)
_ENTROPY_LOSS_DELTAS = np.diff(np.round(_ENTROPY_LOSSES * 2**_FRACTION_BITS)).astype(
    np.int32
)


def fit_rarity_ranks(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Rank entropy scores by their frequency across all windows in the corpus, rarest first.

    Save the result: fingerprints are comparable only if they were built with the same ranks.
    """

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NO_WINDOW_SCORE + 1, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch[0]):
                counts += np.bincount(
                    entropy_scores(*text_bytes(batch[0][chunk])), minlength=len(counts)
                )
        observed_scores = np.flatnonzero(counts[:ENTROPY_SCORES])
        yield pa.record_batch(
            {"score": observed_scores, "windows": counts[observed_scores]}
        )

    limit_arrow_batches(documents.sparkSession)
    partial_counts = documents.select(text_column).mapInArrow(
        count_scores, "score long, windows long"
    )
    totals = dict(partial_counts.groupBy("score").agg(F.sum("windows")).collect())
    return np.argsort(
        np.argsort(
            [totals.get(score, 0) for score in range(ENTROPY_SCORES)], kind="stable"
        )
    )


def fingerprint(text: ColumnOrName, rarity_ranks: np.ndarray) -> Column:
    """Compute a text's fingerprint as a binary chain of Bloom filters, about 256 bytes per 5 KB of text.

    Identical texts have identical fingerprints. A text shorter than one window is a single feature, duplicate
    features count once, and null or empty text produces no filters.
    """
    ranks = np.append(rarity_ranks, _NO_WINDOW_SCORE).astype(np.int64)

    def digest(texts: pa.Array) -> pa.Array:
        return _build_bloom_chains(*_extract_features(*text_bytes(texts), ranks))

    return text_udf(digest, "binary")(text)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of features shared by two fingerprints, from 0 to 1.

    Identical fingerprints score 1, even if empty. Empty against non-empty scores 0. Null is treated as empty.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null(b"").to_pylist(),
            right_batch.fill_null(b"").to_pylist(),
        )
        return pa.array([_chain_similarity(*pair) for pair in pairs], pa.float64())

    return F.arrow_udf(compare, "double")(left, right)


def entropy_scores(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy (0 to 1000) of the window starting at each byte, or 1001 if it runs past the end of its text.

    Uses a rolling sum, updated from the counts of the incoming and outgoing bytes within the window.
    """
    values = np.frombuffer(data + bytes(WINDOW_BYTES), np.uint8)
    matches_before, matches_after = np.zeros((2, len(values)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (values[distance:] == values[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    deltas = _ENTROPY_LOSS_DELTAS.take(matches_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_LOSS_DELTAS.take(matches_after[:-WINDOW_BYTES])
    losses = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 : -1]
    scores = ENTROPY_SCORES - 1 - (losses >> _FRACTION_BITS)
    tail_lengths = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    scores[
        np.repeat(offsets[1:] - tail_lengths, tail_lengths)
        + positions_in_lists(tail_lengths)
    ] = _NO_WINDOW_SCORE
    return scores


def select_popular_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the positions with the lowest rank in at least ``MIN_POPULARITY`` neighbourhoods (leftmost on ties).

    Neighbourhoods are the same length as windows, so they never contain windows from two different texts.
    """
    padding = WINDOW_BYTES - 1
    minima = np.pad(ranks, padding, constant_values=_NO_WINDOW_SCORE) << 32
    minima |= np.arange(len(minima))
    for level in range(padding.bit_length()):
        minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
    run_offsets = np.concatenate(
        [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
    )
    popular = minima[run_offsets[:-1][np.diff(run_offsets) >= MIN_POPULARITY]]
    return (popular[popular >> 32 != _NO_WINDOW_SCORE] & 0xFFFFFFFF) - padding


def _extract_features(
    data: bytes, offsets: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes in order of appearance, as flat values and list offsets."""
    lengths = np.diff(offsets)
    short_text_starts = offsets[:-1][(0 < lengths) & (lengths < WINDOW_BYTES)]
    starts = np.sort(
        np.concatenate(
            [
                select_popular_windows(ranks.take(entropy_scores(data, offsets))),
                short_text_starts,
            ]
        )
    )
    text_indices = parent_indices(np.searchsorted(starts, offsets))
    hashes = hash_bytes(
        data, starts, np.minimum(starts + WINDOW_BYTES, offsets[text_indices + 1])
    )
    first_indices = np.sort(
        np.unique(hashes + text_indices.view(np.uint64), return_index=True)[1]
    )
    return hashes[first_indices], np.searchsorted(starts[first_indices], offsets)


def _build_bloom_chains(features: np.ndarray, feature_offsets: np.ndarray) -> pa.Array:
    counts = np.diff(feature_offsets)
    chain_offsets = counts_to_offsets(-(-counts // FILTER_FEATURES))
    filter_indices = (
        np.repeat(chain_offsets[:-1], counts)
        + positions_in_lists(counts) // FILTER_FEATURES
    )
    bits = np.zeros((chain_offsets[-1], _FILTER_BITS), bool)
    for hash_index in range(BITS_PER_FEATURE):
        bits[filter_indices, features // _FILTER_BITS**hash_index % _FILTER_BITS] = True
    byte_offsets = (chain_offsets * FILTER_BYTES).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(np.packbits(bits))],
    )


def _chain_similarity(left: bytes, right: bytes) -> float:
    """Score two chains, matching each filter against adjacent pairs in the other because insertions shift features."""
    if left == right or not left or not right:
        return float(left == right)
    shorter, longer = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for chain in sorted((left, right), key=len)
    )
    short_bits, long_bits = (
        np.bitwise_count(chain).sum(axis=1, dtype=float) for chain in (shorter, longer)
    )
    matched_in_longer = 0.0
    matched_in_shorter = 0.0
    prev_overlap = 0.0
    for bloom, bits in zip(shorter, short_bits):
        overlap = _chance_adjusted_overlap(
            np.bitwise_count(bloom & longer).sum(axis=1), bits, long_bits
        )
        matched_in_longer += min(np.convolve(overlap, [1, 1]).max(), bits)
        matched_in_shorter = np.maximum(matched_in_shorter, prev_overlap + overlap)
        prev_overlap = overlap
    matched_bits = matched_in_longer + np.minimum(matched_in_shorter, long_bits).sum()
    return matched_bits / (short_bits.sum() + long_bits.sum())


def _chance_adjusted_overlap(
    overlap: np.ndarray, bits: float, other_bits: np.ndarray
) -> np.ndarray:
    """Rescale filter overlap so that chance maps to 0 and full containment to the smaller set-bit count."""
    expected = bits * other_bits / _FILTER_BITS
    max_overlap = np.minimum(bits, other_bits)
    is_significant = overlap >= np.minimum(
        expected + _NOISE_STDDEVS * np.sqrt(expected) + BITS_PER_FEATURE / 2,
        max_overlap,
    )
    return (
        is_significant * max_overlap * (overlap - expected) / (max_overlap - expected)
    )
