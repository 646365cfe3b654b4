"""Tests for the prefix-table tokenizer against the reference sentencepiece library."""

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sluiceway.llm import reports
from sluiceway.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceTokenizer,
    read_vocabulary,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, table

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
VOCABULARY = read_vocabulary(MODEL_PATH.read_bytes())


def assert_encoding_matches_reference(texts):
    assert VOCABULARY.encode(pa.array(texts, pa.string())).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r\t=-*.aelnst<>/0"), max_size=5))
def test_encode_matches_reference_for_arbitrary_text(texts):
    assert_encoding_matches_reference(texts)


def test_encode_matches_reference_for_single_and_concatenated_pieces():
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(token_id)
        for token_id in range(REFERENCE_TOKENIZER.vocab_size())
    ]
    rng = random.Random(12)
    assert_encoding_matches_reference(
        [*pieces, *("".join(rng.choices(pieces, k=6)) for _ in range(10_000))]
    )


def test_equal_rank_merges_apply_left_to_right():
    assert_encoding_matches_reference(
        [
            f"{affix}{char * n}{affix}"
            for char in " =-a.\r"
            for n in range(80)
            for affix in ("", "the", "é")
        ]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 275)
            | st.sampled_from([0, 1, 2, 35, 28705])
            | st.integers(0, 31_999)
        ),
        max_size=4,
    )
)
@example([[197, 1, 131], [], [1], [1, 197, 131, 2]])
def test_decode_matches_reference_for_arbitrary_ids(id_lists):
    assert VOCABULARY.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) or "" for ids in id_lists
    ]


def test_spark_tokenizer_handles_edge_case_texts_and_ids(spark):
    tokenizer = SentencePieceTokenizer(spark, str(MODEL_PATH))
    encoded_df = table(spark, enumerate(EDGE_CASE_TEXTS * 2)).select(
        tokenizer.encode("text").alias("ids")
    )
    expected = [
        (REFERENCE_TOKENIZER.encode(text or ""), text or "")
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert [
        tuple(row)
        for row in encoded_df.select("ids", tokenizer.decode("ids")).collect()
    ] == expected
    ids_df = table(spark, [(None,), ([1, None, 272, 2],)], "ids array<long>")
    assert_rows_equal(ids_df.select(tokenizer.decode("ids")), [("",), ("the",)])


def test_rejects_non_bpe_models():
    model = sentencepiece_model_pb2.ModelProto.FromString(MODEL_PATH.read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="other than BPE"):
        read_vocabulary(model.SerializeToString())


def test_report_digests_match_reference(spark, sample_dir):
    def compute_digests(text):
        ids = REFERENCE_TOKENIZER.encode(text)
        return len(ids), *(
            sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )

    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    assert_rows_equal(
        reports.token_digests(spark, sample_dir),
        [(row.doc_id, *compute_digests(row.text)) for row in documents],
    )
