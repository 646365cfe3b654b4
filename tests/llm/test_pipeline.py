"""Tests for the corpus pipeline and for running every report on empty tables."""

import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluiceway.llm import reports
from sluiceway.sources.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_sentences, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
REPORTS = [
    reports.page_languages,
    reports.near_duplicate_documents,
    reports.near_duplicate_embeddings,
    reports.source_mix,
    reports.document_quality,
    reports.document_shards,
    reports.token_digests,
    reports.document_licenses,
    reports.documents_without_repeats,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "labels", "pages"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, f"{name}.parquet")).empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(20)
    clean_texts = dict(enumerate(generate_sentences(12, rng) for _ in range(60)))
    unique_text = generate_sentences(8, rng)
    long_text = generate_sentences(3000, rng)
    injected_texts = {
        60: clean_texts[0],
        61: f"{clean_texts[1]} more",
        62: f"{unique_text}\n{clean_texts[2]}",
        63: f"{clean_texts[3]} {clean_texts[4]}",
        64: long_text,
    }
    rows = [
        (doc_id, text, "xx", ["a", "b", None][doc_id % 3], None)
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    rows += [rows[5], (None, generate_sentences(3, rng), None, None, None)]
    rows += [
        (doc_id, text, None, "a", 0)
        for doc_id, text in enumerate([None, "", "1234", "漢字だけの文章"], 70)
    ]
    documents_df = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("own") for name in ("language", "size", "removed", "a.b")}
    )

    stage_dfs = [documents_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    language_filtered, doc_deduped, span_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs[1:]
    )

    assert_rows_equal(
        [(row.doc_id,) for row in language_filtered],
        [(doc_id,) for doc_id in (*range(65), 5, None)],
    )
    assert_rows_equal(
        [(row.doc_id,) for row in doc_deduped],
        [(doc_id,) for doc_id in (*range(60), 62, 63, 64, None)],
    )
    assert {
        row.doc_id: row.text for row in span_deduped if row.doc_id is not None
    } == clean_texts | {62: unique_text, 64: long_text}
    assert all(
        row.n_chars == len(row.text) and row[5:] == ("own",) * 4 for row in span_deduped
    )
    assert set(mixed) < set(span_deduped) and len(set(mixed)) < len(mixed)
    assert_rows_equal(
        [(row.doc_id, row.is_lossless) for row in encoded],
        [(row.doc_id, True) for row in mixed],
    )


def test_shard_manifest_reports_size_and_checksum_of_edge_case_texts(spark, tmp_path):
    table(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    manifest_df = reports.document_shards(spark, str(tmp_path))
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), True)
        for doc_id, content in enumerate(contents)
    ]
    assert_rows_equal(
        manifest_df.selectExpr(
            "doc_id", "size", "text_crc32", "grown_shard IN (shard, 16)"
        ),
        expected,
    )


def test_mix_report_does_not_aggregate_rows_with_duplicate_ids(spark, tmp_path):
    rows = [
        (1, "word " * 92, "a"),
        *[(2, "two words", "b"), (None, "two more", "b")] * 2,
    ]
    table(spark, rows, "doc_id long, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = reports.source_mix(spark, str(tmp_path))
    assert_rows_equal(
        report_df.filter("source_size = 8"),
        [(2, 2, 8, 24.0, 6), (None, 2, 8, 24.0, 6)] * 2,
    )


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_produce_empty_result(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
