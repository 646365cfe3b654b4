"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sluiceway.llm import expected_sql, jaccard_join, reports
from sluiceway.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    generate_words,
    table,
    extract_words,
)


def generate_near_duplicates():
    """Generate texts by cumulative word edits, so many pairs are near any threshold and no text is a cluster centre."""
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two"]
    for length in (6, 9, 14, 20, 30, 45, 80, 200):
        variants = [generate_words(length, rng)]
        for _ in range(30):
            words = list(rng.choice(variants))
            pos = rng.choice([0, length, rng.randrange(length)])
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                ["red", "GREEN", "blue"], k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += map(" ".join, variants[1:])
    return rng.sample(texts, len(texts))


def brute_force_similar_pairs(texts, width, threshold):
    def build_shingles(words):
        return frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )

    shingle_sets = [build_shingles(extract_words(text)) for text in texts]
    pairs = itertools.combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return shingle_sets, {
        pair: float(score)
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


@pytest.mark.parametrize("width, threshold, boundary", [(4, 0.85, None), (5, 0.8, 40)])
def test_components_match_brute_force(spark, monkeypatch, width, threshold, boundary):
    monkeypatch.setattr(jaccard_join, "LANE_SETS", 4)
    texts = generate_near_duplicates()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, width, threshold)
    expected = zip(
        itertools.count(),
        map(len, shingle_sets),
        map(min, find_connected_components(len(texts), similar_pairs)),
    )
    result_df = jaccard_components(
        table(spark, enumerate(texts)), width, threshold, boundary=boundary
    )
    assert_rows_equal(result_df.drop("text_hash"), expected)


@pytest.mark.parametrize(
    "width, threshold, boundary", [(4, 0.85, 0), (2, 0.6, 28), (3, 0.8, 10**6)]
)
def test_finds_all_similar_pairs_for_any_size_boundary(
    spark, width, threshold, boundary
):
    texts = generate_near_duplicates()
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts, width, threshold)
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    result = jaccard_links(
        table(spark, enumerate(texts)), width, threshold, boundary=boundary
    )
    assert_rows_equal(result.members, enumerate(canonical_ids))
    assert_rows_equal(
        result.pairs,
        [
            (a, b, score)
            for (a, b), score in similar_pairs.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_threshold_is_inclusive_and_ids_do_not_affect_matching(spark):
    words = generate_words(23, random.Random(3))
    long_text, medium_text, short_text = (
        " ".join(words[:length]) for length in (23, 20, 17)
    )
    rows = [
        (7, long_text),
        (7, long_text),
        (7, "other text"),
        (None, medium_text),
        (1, short_text),
        (3, "other TEXT"),
        (None, "alone"),
    ]
    documents_df = table(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("size", "id", "component_id")}
    )
    expected = [
        (7, 20, 7),
        (7, 20, 7),
        (7, 1, 3),
        (None, 17, 7),
        (1, 14, 1),
        (3, 1, 3),
        (None, 1, None),
    ]
    assert_rows_equal(
        jaccard_components(documents_df, 4, 0.85).drop("text_hash"), expected
    )


def test_deduplicates_large_cluster_to_one_row_and_preserves_columns(spark):
    rng = random.Random(4)
    original = generate_words(120, rng)
    near_duplicates = [
        " ".join([*original[: n % 120], f"edit{n}", *original[n % 120 + 1 :]])
        for n in range(1500)
    ]
    rows = [
        *enumerate([*near_duplicates, *[" ".join(original)] * 1500, None, ""]),
        (0, near_duplicates[0]),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows).withColumn("_key", F.lit("own"))
    )
    assert_rows_equal(
        deduplicated_df,
        [(0, near_duplicates[0], "own"), (3000, None, "own"), (3001, "", "own")],
    )


def test_longer_posting_lists_increase_size_boundary(spark):
    def compute_boundary(list_length):
        rows = [
            (size, list(range(size // 5)), list_length * (size // 5))
            for size in range(10, 600, 5)
        ]
        return choose_size_boundary(
            table(spark, rows, "size long, prefix array<long>, list_entries long")
        )

    assert 10 < compute_boundary(2) < 30 < 200 < compute_boundary(200) < 400


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0.5), (5, 1.1)])
def test_rejects_invalid_settings(spark, width, threshold):
    with pytest.raises(ValueError):
        jaccard_components(table(spark, []), width, threshold)


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        reports.near_duplicate_documents(spark, sample_dir),
        sample_dir,
        expected_sql.JACCARD_COMPONENTS,
    )
