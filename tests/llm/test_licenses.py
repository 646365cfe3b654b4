"""Tests for license detection. The notices here are synthetic test data and grant no license."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from sluiceway.llm import expected_sql, reports
from sluiceway.llm.licenses import NOTICES, scan_licenses
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table, extract_words

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEMPLATES = [
    (label, extract_words(text, WORD_PATTERN))
    for label, texts in NOTICES.items()
    for text in texts
]


def brute_force_license_matches(text, threshold):
    bigrams = list(pairwise(extract_words(text, WORD_PATTERN)))
    stride = max(len(words) for _, words in TEMPLATES)
    matches = set()
    for label, template_bigrams in (
        (label, set(pairwise(words))) for label, words in TEMPLATES
    ):
        for start in range(0, len(bigrams), stride):
            positions = [
                pos
                for pos, bigram in enumerate(bigrams[start : start + 2 * stride], start)
                if bigram in template_bigrams
            ]
            if (
                containment := len({bigrams[pos] for pos in positions})
                / len(template_bigrams)
            ) >= threshold:
                matches.add((positions[0], positions[-1] + 1, label, containment))
    return sorted(matches)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(13)

    def generate_noisy_notice():
        words = [word for word in rng.choice(TEMPLATES)[1] if rng.random() > 0.08]
        return " ".join([*generate_words(rng.randrange(50), rng), *words])

    texts = ["\n".join(generate_noisy_notice() for _ in range(4)) for _ in range(150)]
    expected = [
        (doc_id, brute_force_license_matches(text, threshold))
        for doc_id, text in enumerate(texts)
    ]
    result_df = scan_licenses(table(spark, enumerate(texts)), threshold=threshold)
    assert_rows_equal(result_df.select("doc_id", "matches"), expected)
    assert any(match[3] < 1 for _, matches in expected for match in matches)


def test_report_matches_reference_sql_and_adds_labels(spark, tmp_path):
    labels_by_text = {
        "Licensed under CC BY-NC 4.0. ALL\nRIGHTS_reserved; cc by": "cc-by,cc-by-nc,reserved",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        " * Distributed under the Apache\n * License, Version 2.0": "apache-2.0",
        "word " * 50_000 + "Released under the MIT License.": "mit",
        "écc by, a license for the general public, and all rights": "",
        "reserved for the MIT students under the terms of use": "",
    }
    table(spark, enumerate([*labels_by_text, *EDGE_CASE_TEXTS])).coalesce(
        1
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = reports.document_licenses(spark, str(tmp_path))
    assert_matches_sql(
        report_df.drop("labels", "score"), str(tmp_path), expected_sql.LICENSE_PHRASES
    )
    expected = [
        *zip(labels_by_text.values(), [1.0, 1.0, 6 / 7, 1.0, 0.0, 0.0]),
        *[("", 0.0)] * len(EDGE_CASE_TEXTS),
    ]
    assert [
        (row.labels, row.score) for row in report_df.orderBy("doc_id").collect()
    ] == expected


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    rows = [
        (1, "CC0 1.0 Universal"),
        (1, "CC0 1.0 Universal"),
        (1, "nothing"),
        (None, "under the MIT license"),
    ]
    documents_df = table(spark, rows).withColumns(
        {"row": F.lit(0), "labels": F.lit("clash")}
    )
    result_df = scan_licenses(documents_df, phrases={}).select("doc_id", "labels")
    assert_rows_equal(result_df, [(1, ["cc0"]), (1, ["cc0"]), (1, []), (None, ["mit"])])
