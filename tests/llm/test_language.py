"""Tests for language identification. The language samples, pages and URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from sluiceway.llm import reports
from sluiceway.llm.language import identify_languages, train_language_model
from sluiceway.llm.web_pages import (
    declared_language,
    extract_host,
    extract_visible_text,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import table

TEXT_BY_LANGUAGE = {"de": "zug weg berg zwerg", "fr": "oui non chat chien"}
AMBIGUOUS_WORD = "taxi"
PAGE_SCHEMA = "name string, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(
            spark,
            [
                (f"{text} {AMBIGUOUS_WORD}", lang)
                for lang, text in TEXT_BY_LANGUAGE.items()
            ],
            "text string, lang string",
        )
    )


def predict_page_languages(spark, model, rows):
    predictions_df = identify_languages(
        table(spark, rows, PAGE_SCHEMA), model, host="host", declared="declared"
    )
    return {
        row.name: row.language if row.accepted else None
        for row in predictions_df.where("name IS NOT NULL").collect()
    }


def test_accuracy_on_held_out_documents(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    trained_model = train_language_model(documents_df.where("doc_id % 2 = 0"))
    predictions_pdf = identify_languages(
        documents_df.where("doc_id % 2 = 1"), trained_model, host="source"
    ).toPandas()
    assert (
        (predictions_pdf.language == predictions_pdf.lang) & predictions_pdf.accepted
    ).mean() >= 0.97


def test_predictions_match_declared_languages(spark, sample_dir):
    pages_pdf = reports.page_languages(spark, sample_dir).toPandas()
    text_agreement, combined_agreement = (
        (pages_pdf[name] == pages_pdf.declared_language).mean()
        for name in ("text_language", "language")
    )
    assert 0.95 <= text_agreement <= combined_agreement


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    background_rows = [
        (None, TEXT_BY_LANGUAGE[lang], f"www.{lang}-site.example", None)
        for lang in TEXT_BY_LANGUAGE
    ] * 100
    rows = [
        ("nothing", AMBIGUOUS_WORD, None, "unknown"),
        ("host", AMBIGUOUS_WORD, "www.fr-site.example", None),
        ("domain", AMBIGUOUS_WORD, "new.de-site.example", None),
        ("suffix", AMBIGUOUS_WORD, "made-up.fr", None),
        ("declaration", AMBIGUOUS_WORD, None, "de"),
        ("text", TEXT_BY_LANGUAGE["de"] * 5, "www.fr-site.example", "fr"),
    ]
    expected = {
        "nothing": None,
        "host": "fr",
        "domain": "de",
        "suffix": "fr",
        "declaration": "de",
        "text": "de",
    }
    assert predict_page_languages(spark, model, background_rows + rows) == expected


def test_unreliable_declared_language_is_downweighted(spark, model):
    unreliable_rows = [
        (None, text, None, "de") for text in TEXT_BY_LANGUAGE.values()
    ] * 200
    assert predict_page_languages(
        spark, model, [*unreliable_rows, ("page", AMBIGUOUS_WORD, None, "de")]
    ) == {"page": None}


def test_handles_edge_case_texts_excluded_languages_and_column_collisions(spark, model):
    long_text = " ".join(
        random.Random(18).choices(TEXT_BY_LANGUAGE["de"].upper().split(), k=100_000)
    )
    texts = [
        None,
        "",
        "12 + 34",
        "漢字だけの文章",
        TEXT_BY_LANGUAGE["fr"],
        TEXT_BY_LANGUAGE["fr"],
        long_text,
    ]
    input_df = table(
        spark,
        [(text, "old", "own") for text in texts],
        "text string, Language string, _evidence string",
    )
    result_df = identify_languages(input_df, model, wanted=["de"])
    assert result_df.columns == [
        "text",
        "_evidence",
        "language",
        "confidence",
        "text_language",
        "accepted",
    ]
    expected = [
        *[("und", 0.0, False)] * 3,
        ("und", 1.0, False),
        *[("fr", 1.0, False)] * 2,
        ("de", 1.0, True),
    ]
    assert_rows_equal(
        result_df.select("language", F.round("confidence", 3), "accepted"), expected
    )


def test_extracts_visible_text_declared_language_and_host(spark):
    html = "<HTML dir=ltr xml:LANG = 'De-AT'><script>a='</p>'</script><nav>menu</nav>"
    html += "<!-- <b>ad --><p>1 < 2&nbsp;wahr<style>"
    rows = [
        (html, "HTTPS://user@Www.Made-Up.example.:8080/a?b=//c"),
        ("<html><p lang=fr>x", "no address"),
        (None, None),
    ]
    pages_df = table(spark, rows, "html string, url string")
    result_df = pages_df.select(
        F.split(F.trim(extract_visible_text("html")), " +"),
        declared_language("html"),
        extract_host("url"),
    )
    assert_rows_equal(
        result_df,
        [
            (["1", "<", "2", "wahr"], "de", "www.made-up.example"),
            (["x"], None, None),
            (None, None, None),
        ],
    )
