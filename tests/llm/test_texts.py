"""Tests for vectorized word splitting and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm.texts import (
    hash_runs,
    slice_by_bytes,
    split_words,
    segment_sums,
    text_bytes,
)

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n\x0b\x1c", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_bytes_split_with_one_hash_per_distinct_word(texts):
    data, offsets = text_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    words = split_words(data, offsets)
    word_bytes = [data[start:end] for start, end in zip(words.starts, words.ends)]
    words_per_text = [
        word_bytes[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert words_per_text == [(text or "").encode().split() for text in texts]
    assert (
        len(set(word_bytes))
        == len(set(words.hashes))
        == len(set(zip(word_bytes, words.hashes)))
    )


def test_hash_runs_is_position_independent_and_order_sensitive():
    words = split_words(*text_bytes(pa.array(["a b c x a b c b a c"])))
    original, repeated, reordered, prefix = hash_runs(
        words.hashes, np.array([0, 4, 7, 0]), np.array([3, 7, 10, 2])
    )
    assert original == repeated and len({original, reordered, prefix}) == 3


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_slices_cover_all_rows_and_end_after_a_long_text():
    texts = pa.array(["a", "b" * 600_000, None, "c", "d" * 300_000, "e"])
    assert [(batch.start, batch.stop) for batch in slice_by_bytes(texts)] == [
        (0, 2),
        (2, 5),
        (5, 6),
    ]
