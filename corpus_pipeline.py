"""Convert raw documents to token IDs: ``spark-submit corpus_pipeline.py <data folder> <output folder>``.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, including any extra ones. Empty input produces empty output. See each
operator's docstring for how null and duplicate IDs are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.jaccard_join import drop_near_duplicates
from sluiceway.llm.language import identify_languages, train_language_model
from sluiceway.llm.mixing import cyclic_weights, mix_sources
from sluiceway.llm.reports import SOURCE_WEIGHTS
from sluiceway.llm.sentence_pieces import SentencePieceTokenizer
from sluiceway.llm.substring_dedup import remove_repeated_spans
from sluiceway.session import build_session
from sluiceway.sources.scratch import materialize
from sluiceway.sources.tables import load_repartitioned

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus languages, including null and empty ones.

    The language model is trained on rows with a ``lang`` label, and ``source`` is used as the document's host.
    """
    classified_df = identify_languages(
        _alias_extra_columns(docs), train_language_model(docs), host="source"
    )
    return _restore_columns(docs, classified_df.filter("accepted"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document of each near-duplicate cluster.

    Documents are clustered by Jaccard similarity of five-word shingles, with a threshold of 0.8.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans, recompute ``n_chars``, and drop documents that lose all their sentences."""
    deduplicated_df = remove_repeated_spans(_alias_extra_columns(docs))
    is_fully_removed = (F.col("n_removed_sentences") > 0) & (
        F.col("n_removed_sentences") == F.col("n_sentences")
    )
    return _restore_columns(
        docs,
        deduplicated_df.filter(~is_fully_removed).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including the null source, to weights cycling through 1, 2 and 3. IDs are unchanged."""
    return _restore_columns(
        docs, mix_sources(_alias_extra_columns(docs), cyclic_weights(SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and flag whether it round-trips losslessly. Null text has no tokens."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        SentencePieceTokenizer(spark).round_trip("text").alias("coded"),
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = load_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _DOCUMENT_COLUMNS else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Project a result derived from :func:`_alias_extra_columns` back to the original columns of ``docs``."""
    return result_df.select(*_alias_extra_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a table of documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("sluiceway corpus"), arguments.data_dir).write.parquet(
        arguments.output
    )
