"""Tests for similarity digests built from statistically improbable features."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm.fingerprints import (
    FILTER_BYTES,
    MIN_POPULARITY,
    WINDOW_BYTES,
    entropy_scores,
    fingerprint,
    fit_rarity_ranks,
    fingerprint_similarity,
    select_popular_windows,
)
from sluiceway.llm.texts import text_bytes
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_sentences, table


def compare_fingerprints(spark, pairs):
    pairs_df = table(spark, pairs, "text string, other string")
    rarity_ranks = fit_rarity_ranks(pairs_df)
    digests_df = pairs_df.select(
        fingerprint("text", rarity_ranks).alias("one"),
        fingerprint("other", rarity_ranks).alias("other"),
    )
    return digests_df.select(
        "*",
        fingerprint_similarity("one", "other").alias("near"),
        fingerprint_similarity("other", "one").alias("back"),
    ).collect()


def test_rolling_entropy_matches_per_window_entropy():
    texts = [
        generate_sentences(5, random.Random(8)),
        "",
        "short",
        "a" * 50 + "é😀" * 20,
    ]
    scores = iter(entropy_scores(*text_bytes(pa.array(texts))))
    for text in map(str.encode, texts):
        for window in (
            text[start : start + WINDOW_BYTES] for start in range(len(text))
        ):
            probabilities = [count / WINDOW_BYTES for count in Counter(window).values()]
            entropy = -1000 * sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)
            assert next(scores) == (
                pytest.approx(entropy, abs=1.01)
                if len(window) == WINDOW_BYTES
                else 1001
            )


def test_selects_windows_meeting_min_popularity():
    ranks = np.random.default_rng(9).integers(0, 40, 2000)
    neighbourhoods = (
        range(max(start, 0), min(start + WINDOW_BYTES, 2000))
        for start in range(1 - WINDOW_BYTES, 2000)
    )
    popularity = Counter(
        min(positions, key=ranks.__getitem__) for positions in neighbourhoods
    )
    assert select_popular_windows(ranks).tolist() == [
        pos for pos, count in popularity.items() if count >= MIN_POPULARITY
    ]


def test_most_frequent_entropy_score_ranks_last(spark):
    assert fit_rarity_ranks(table(spark, [(1, "a" * 500), (2, "ab" * 100)]))[
        [0, 200]
    ].tolist() == [1000, 999]


@pytest.mark.parametrize("sentences", [30, 900])
def test_similarity_is_proportional_to_overlap(spark, sentences):
    rng = random.Random(10)
    text = generate_sentences(sentences, rng)
    other = generate_sentences(sentences, rng)
    third = len(text) // 3
    pairs = [
        (text, text),
        (text, text[:-third] + other[:third]),
        (text, other[:third] + text),
        (text, other),
    ]
    results = compare_fingerprints(spark, pairs)
    assert [row.near for row in results] == pytest.approx([1, 2 / 3, 6 / 7, 0], abs=0.1)
    assert [row.back for row in results] == pytest.approx([row.near for row in results])
    assert (
        len(results[0].one) % FILTER_BYTES == 0
        and len(results[0].one) < FILTER_BYTES + len(text) / 10
    )


def test_edge_case_fingerprints_are_deterministic_and_dissimilar_to_prose(spark):
    text = generate_sentences(20, random.Random(11))
    results = compare_fingerprints(
        spark,
        [
            pair
            for edge_case in EDGE_CASE_TEXTS
            for pair in ((edge_case, edge_case or ""), (edge_case, text))
        ],
    )
    assert [row.near for row in results] == [1.0, 0.0] * len(EDGE_CASE_TEXTS)
    assert all(
        self_pair.one == self_pair.other == prose_pair.one
        for self_pair, prose_pair in zip(results[::2], results[1::2])
    )
    assert results[0].one == b""
