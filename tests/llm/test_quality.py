"""Tests for the co-trained quality classifier."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluiceway.llm.quality import (
    CoTrainingConfig,
    LogisticModel,
    co_train,
    fit_logistic,
    build_labelled_views,
    score_quality,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]


def test_per_view_and_combined_accuracy_on_held_out_labels(corpus):
    documents_df, labels_df = corpus
    scores_df = score_quality(documents_df, labels_df.where("doc_id % 2 = 0"))
    held_out_pdf = scores_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    for column in ("content_score", "metadata_score", "quality_score"):
        assert ((held_out_pdf[column] >= 0.5) == held_out_pdf.quality).groupby(
            held_out_pdf.quality
        ).mean().min() >= 0.8
    assert (held_out_pdf.keep == held_out_pdf.quality).mean() >= 0.97
    assert ((held_out_pdf.quality_score - held_out_pdf.quality) ** 2).mean() < 0.03
    assert scores_df.count() == documents_df.count()


def test_pseudo_labels_per_view_are_capped(corpus):
    model = co_train(
        build_labelled_views(*corpus),
        CoTrainingConfig(max_labelled=100, exchanges=2, pseudo_labels=30),
    )
    assert model.pseudo_labelled == {"content": 60, "metadata": 60}


def test_fit_logistic_recovers_known_weights():
    rng = np.random.default_rng(19)
    features = rng.standard_normal((20_000, 2))
    labels = rng.logistic(size=20_000) < features @ [2, -1] + 0.5
    assert np.append(
        *fit_logistic(features, labels, LogisticModel(np.zeros(2)), 1.0)
    ) == pytest.approx([2, -1, 0.5], abs=0.1)


def test_edge_case_rows_score_one_half_without_valid_labels(spark):
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    ]
    documents_df = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"label": F.lit(1), "content": F.lit("clash")}
    )
    labels_df = table(
        spark,
        [(0, None), (1, 7), (2, 0), (2, 1), (None, 1), (99, 0)],
        "doc_id long, quality int",
    )
    assert_rows_equal(
        score_quality(documents_df, labels_df),
        [(row[0], 0.5, 0.5, 0.5, True) for row in rows],
    )


def test_scores_with_single_class_labels(spark):
    documents_df = table(
        spark,
        [(doc_id, text, "web", "en") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
        DOCUMENT_SCHEMA,
    )
    labels_df = table(
        spark,
        [(doc_id, 0) for doc_id in (0, 1, 2, 3, 3, 4, 5)],
        "doc_id long, quality int",
    )
    assert all(
        0 <= row.quality_score < 0.5
        for row in score_quality(documents_df, labels_df, attributes=[]).collect()
    )
