"""Tests for embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import expected_sql, reports
from sluiceway.llm.embedding_dedup import LshConfig, find_near_duplicate_vectors
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import table


@pytest.fixture(scope="module")
def clustered_dir(spark, tmp_path_factory):
    """Write clustered embeddings with cosine similarities above and below 0.93 and return their directory.

    One cluster holds a third of all rows, and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(5)
    centroids = rng.standard_normal((40, 24))[np.maximum(rng.integers(-20, 40, 600), 0)]
    vectors = (centroids + 0.29 * rng.standard_normal(centroids.shape)) * rng.uniform(
        0.1, 10, (600, 1)
    )
    rows = [
        (vec_id, vector.tolist(), vec_id % 2)
        for vec_id, vector in enumerate(vectors[[*range(600), *[3] * 30, 8]])
    ]
    data_dir = tmp_path_factory.mktemp("clusters")
    table(spark, rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return str(data_dir)


def test_report_matches_reference_sql(spark, clustered_dir):
    report_df = reports.near_duplicate_embeddings(spark, clustered_dir)
    assert_matches_sql(report_df, clustered_dir, expected_sql.COSINE_COMPONENTS)
    assert 100 < report_df.filter("kept").count() < 500


def test_splitting_buckets_into_blocks_preserves_results(spark, clustered_dir):
    embeddings_df = spark.read.parquet(f"{clustered_dir}/embeddings.parquet")
    result_df = find_near_duplicate_vectors(
        embeddings_df, within="label", block_vectors=16
    )
    assert_matches_sql(result_df, clustered_dir, expected_sql.COSINE_COMPONENTS)


def test_multi_pass_buckets_match_single_pass():
    vectors = pa.array([*np.random.default_rng(7).standard_normal((50, 8)), np.ones(3)])
    lsh = LshConfig.for_threshold(0.93, 10_000, miss_rate=1e-4)
    buckets_by_pass = [
        lsh.buckets(vectors, slice(start, start + 7)).to_pylist()
        for start in range(0, lsh.tables, 7)
    ]
    assert (
        len(buckets_by_pass) > 1
        and np.hstack(buckets_by_pass).tolist() == lsh.buckets(vectors).to_pylist()
    )


@pytest.mark.parametrize(
    "setting", ["threshold", "miss_rate", "block_vectors", "tables_per_pass"]
)
def test_rejects_zero_valued_settings(spark, setting):
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(
            table(spark, [], "vec_id long, embedding array<float>"), **{setting: 0}
        )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0, 0.0], 0),
    ]
    rows += [
        (30, [1.0, 0.0], 0),
        (30, [1.0, 0.0], 0),
        (31, [1e300, 1e299], 0),
        (None, [1e-300, -0.0], 0),
    ]
    input_df = table(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).withColumn("node", F.lit("clash"))
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 23)]
    duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(input_df, within="label"), singletons + duplicates
    )


@pytest.mark.parametrize("vectors", [1_000, 10**7])
def test_lsh_meets_recall_and_collision_bounds_at_any_corpus_size(vectors):
    rng = np.random.default_rng(6)
    base, orthogonal = np.linalg.qr(rng.standard_normal((4000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    lsh = LshConfig.for_threshold(0.93, vectors, miss_rate=0.02)

    def find_collisions(other):
        base_buckets, other_buckets = (
            np.array(lsh.buckets(pa.array(list(side))).to_pylist())
            for side in (base, other)
        )
        return base_buckets == other_buckets

    assert (
        find_collisions(0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal)
        .any(axis=1)
        .mean()
        > 0.97
    )
    assert find_collisions(orthogonal).mean() * vectors < 400
