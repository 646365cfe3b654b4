"""Tests for deduplicating repeated sentence spans."""

import random

from pyspark.sql import functions as F

from sluiceway.llm.substring_dedup import SpanRule, remove_repeated_spans
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_sentences, table


def run_span_dedup(spark, texts, *args):
    return (
        remove_repeated_spans(table(spark, enumerate(texts)), *args)
        .orderBy("doc_id")
        .collect()
    )


def brute_force_span_dedup(documents, rule):
    """Yield deduplicated texts by checking sentence spans of every length in document order."""
    seen_spans = set()
    for sentences in documents:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                num_words = len(" ".join(span).split())
                if num_words >= rule.ample_words or (
                    len(span) >= rule.sentences and num_words >= rule.min_words
                ):
                    removed_indices.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        yield " ".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )


def test_minimal_span_dedup_matches_brute_force(spark):
    rng, rule = random.Random(14), SpanRule(3, 9, 14)
    sentence_pool = [
        generate_sentences(1, rng, num_words, "abcdé😀")
        for num_words in (1, 1, 2, 3, 4, 5, 6, 8, 15)
    ]
    documents = [rng.choices(sentence_pool, k=rng.randrange(25)) for _ in range(120)]
    texts = [" ".join(sentences) for sentences in documents]
    results = run_span_dedup(spark, texts, rule)
    assert [row.text for row in results] == list(
        brute_force_span_dedup(documents, rule)
    )
    for text, row in zip(texts, results):
        removed_offsets = {
            offset for start, end in row.removed for offset in range(start, end)
        }
        assert row.text == "".join(
            char for offset, char in enumerate(text) if offset not in removed_offsets
        )
        assert (row.n_removed_chars, row.n_sentences - row.n_removed_sentences) == (
            len(removed_offsets),
            row.text.count("."),
        )


def test_removes_long_duplicate_passages_and_keeps_short_boilerplate(spark):
    rng = random.Random(15)
    passage = generate_sentences(6, rng)
    long_sentence = generate_sentences(1, rng, 55)
    boilerplate = generate_sentences(3, rng, 4)
    a, b, c, d, e, f = (generate_sentences(2, rng) for _ in range(6))
    original = f"{boilerplate}\n{passage}\n{a}\n{long_sentence}\n"
    texts = [
        original,
        f"{b}\n{passage.replace(' ', '  ')}\n{c}",
        f'{d}" {long_sentence}\r\n{e}',
        f" {boilerplate}\n{f} ",
        original,
    ]
    assert [row.text for row in run_span_dedup(spark, texts)] == [
        original,
        f"{b}\n{c}",
        f'{d}"\r\n{e}',
        texts[3],
        "",
    ]


def test_removes_duplicate_51_word_passage_mid_sentence(spark):
    rng = random.Random(18)
    passages = [
        generate_sentences(5, rng, length).split()[3:54]
        for length in (12, 20, 30, 60)
        for _ in range(10)
    ]

    def add_unique_context(doc_id, words):
        return " ".join(
            [
                *(f"before{doc_id}x{n}" for n in range(7)),
                *words,
                *(f"after{doc_id}x{n}" for n in range(7)),
            ]
        )

    inserted_passages = [*passages, *(passage[:39] for passage in passages), *passages]
    texts = [
        add_unique_context(doc_id, words)
        for doc_id, words in enumerate(inserted_passages)
    ]
    results = run_span_dedup(spark, texts)
    assert [row.text for row in results[:80]] == texts[:80]
    for passage, row in zip(passages, results[80:], strict=True):
        allowed_remainders = (
            passage[:head] + passage[51 - tail :]
            for head in range(12)
            for tail in range(12 - head)
        )
        assert row.text in {
            add_unique_context(row.doc_id, words) for words in allowed_remainders
        }
    assert (
        run_span_dedup(spark, texts, SpanRule(passage_words=None))[-1].text == texts[-1]
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(16)
    passage = generate_sentences(5, rng)
    unique_texts = [generate_sentences(1, rng) for _ in range(3000)]
    results = run_span_dedup(spark, [f"{text} {passage}" for text in unique_texts])
    assert [row.text for row in results] == [
        f"{unique_texts[0]} {passage}",
        *unique_texts[1:],
    ]


def test_handles_edge_case_texts_ids_and_column_collisions(spark):
    passage = generate_sentences(5, random.Random(17))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (21, "other"),
    ]
    documents_df = table(
        spark, [*unchanged_rows, (21, passage), (None, f"{passage} {passage}")]
    )
    result_df = remove_repeated_spans(
        documents_df.withColumns({"removed": F.lit("old"), "_seen": F.lit("own")})
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "_seen",
        "n_sentences",
        "n_removed_sentences",
        "n_removed_chars",
        "removed",
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text"), [*unchanged_rows, (21, ""), (None, passage)]
    )
