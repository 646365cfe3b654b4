"""Reports that run the corpus operators with production settings on a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.embedding_dedup import find_near_duplicate_vectors
from sluiceway.llm.jaccard_join import jaccard_components
from sluiceway.llm.language import identify_languages, train_language_model
from sluiceway.llm.licenses import scan_licenses
from sluiceway.llm.mixing import cyclic_weights, mix_sources
from sluiceway.llm.quality import score_quality
from sluiceway.llm.sentence_pieces import SentencePieceTokenizer
from sluiceway.llm.sharding import assign_shards, shard_for_key
from sluiceway.llm.substring_dedup import remove_repeated_spans
from sluiceway.llm.web_pages import (
    declared_language,
    extract_host,
    extract_visible_text,
)
from sluiceway.sources.tables import load, load_repartitioned

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL. The text model is trained on ``documents``."""
    model = train_language_model(load(spark, data_dir, "documents"))
    pages = load_repartitioned(
        spark, data_dir, "pages", "page_id", "url", "html"
    ).select(
        "page_id",
        extract_host("url").alias("host"),
        declared_language("html").alias("declared_language"),
        extract_visible_text("html").alias("text"),
    )
    return identify_languages(
        pages, model, host="host", declared="declared_language"
    ).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    documents = load_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return jaccard_components(documents, width=4, threshold=0.85).drop("text_hash")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster within its label, using a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling through 1, 2, 3.

    Rows with a duplicate or null id are reported separately, so none is sampled more than three times.
    """
    documents = load_repartitioned(
        spark, data_dir, "documents", "doc_id", "text", "source"
    )
    with_row_ids = documents.withColumn("row", F.monotonically_increasing_id())
    copies = mix_sources(with_row_ids, cyclic_weights(SOURCE_WEIGHTS), keep_unused=True)
    per_document = copies.groupBy("row", "doc_id", "size", "source_size", "target")
    return per_document.agg((F.count("copy") * F.col("size")).alias("taken")).drop(
        "row"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using a classifier trained on ``labels``."""
    documents = load_repartitioned(
        spark, data_dir, "documents", "doc_id", "text", "source", "lang"
    )
    return score_quality(documents, load(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest for 16 shards.

    Lists each document's shard and slot, byte size including a separator, checksum, and shard after resharding to 17.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    entries = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(entries, SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", SHARDS + 1)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = SentencePieceTokenizer(spark)
    documents = load_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    return documents.withColumn("coded", tokenizer.round_trip("text")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's licence phrase matches (``base`` findings) and its phrase and licence notice labels."""
    return scan_licenses(
        load_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, plus a report of the removals."""
    return remove_repeated_spans(
        load_repartitioned(spark, data_dir, "documents", "doc_id", "text")
    )
