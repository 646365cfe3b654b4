"""TF-IDF scores and inverted indexes that map words to their documents and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import index_terms, letter_words, format_delimited
from sluiceway.operators.joins import join_by_key
from sluiceway.operators.metrics import Metrics, Report, counter
from sluiceway.operators.rows import flatten, with_computed
from sluiceway.operators.side_inputs import with_random_side_value
from sluiceway.operators.user_code import map_text_ranges
from sluiceway.plans.words.counts import load_corpus
from sluiceway.sources.scratch import materialize
from sluiceway.sources.sequences import sequence
from sluiceway.sources.tables import WriteDisposition, load, read_table, write_table
from sluiceway.sources.text import Sharding, write_text

LONG_WORD_LENGTH = 9


def compute_tf_idf(
    documents_df: DataFrame, doc_id_col: str, text_col: str
) -> DataFrame:
    """Compute the unsmoothed ``tf_idf`` of each ``word`` in each document, excluding empty documents.

    The text is read and tokenized once, then materialized with one row per document. Term frequencies
    are computed within each row, so the only large shuffle is the join with the vocabulary. That
    shuffle is avoided when the vocabulary is small enough to broadcast.
    """
    terms_df = materialize(
        _compute_term_frequencies(
            documents_df.filter(F.col(text_col) != ""), doc_id_col, text_col
        )
    )
    term_freq_df = terms_df.select(doc_id_col, F.inline("terms"))
    doc_freq_df = (
        terms_df.select(F.explode("terms.word").alias("word")).groupBy("word").count()
    )
    idf = F.log(terms_df.groupBy().count().scalar() / F.col("count"))
    joined_df = join_by_key(
        term_freq_df, doc_freq_df.select("word", idf.alias("rarity")), ["word"]
    )
    return joined_df.select(
        doc_id_col, "word", (F.col("frequency") * F.col("rarity")).alias("tf_idf")
    )


def _compute_term_frequencies(
    documents_df: DataFrame, doc_id_col: str, text_col: str
) -> DataFrame:
    """Compute term frequencies by sorting and run-length encoding each document's words."""
    words = F.col("words")
    ends = F.col("ends")
    sorted_words_df = with_computed(
        documents_df, "words", F.sort_array(index_terms(text_col))
    )
    positions = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words)))
    run_ends = F.filter(
        positions, lambda end: ~F.get(words, end).eqNullSafe(F.get(words, end - 1))
    )

    def build_term_struct(end: Column, run_index: Column) -> Column:
        term_count = end - F.zeroifnull(F.get(ends, run_index - 1))
        return F.struct(
            F.get(words, end - 1).alias("word"),
            (term_count / F.size(words)).alias("frequency"),
        )

    return with_computed(sorted_words_df, "ends", run_ends).select(
        doc_id_col, F.transform(ends, build_term_struct).alias("terms")
    )


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF score of each word in each document of the corpus."""
    return compute_tf_idf(load_corpus(spark, data_dir, "doc_id"), "doc_id", "text")


def run_tf_idf(spark: SparkSession, *, source: str, output: str) -> None:
    """Compute TF-IDF for a folder with one text file per document, and write word, document and score as CSV."""
    documents_df = spark.read.text(source, wholetext=True).select(
        F.col("_metadata.file_path").alias("document"), "value"
    )
    line = F.to_csv(F.struct("word", "document", "tf_idf")).alias("line")
    write_text(
        compute_tf_idf(documents_df, "document", "value").select(line),
        output,
        Sharding(suffix=".csv"),
    )


def extract_word_source_pairs(documents_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``word`` and non-empty ``source``."""
    return flatten(
        documents_df.filter(F.col("source") != ""),
        letter_words("text"),
        "word",
        ["source"],
    ).distinct()


def list_sources(pairs_df: DataFrame, min_length: int = LONG_WORD_LENGTH) -> DataFrame:
    """Return each word of at least ``min_length`` letters with its sorted, comma-separated ``all_sources``."""
    all_sources = F.array_join(F.sort_array(F.collect_list("source")), ",")
    return (
        pairs_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(all_sources.alias("all_sources"))
    )


def sources_per_long_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources that contain each word of nine or more letters."""
    return list_sources(
        extract_word_source_pairs(load_corpus(spark, data_dir, "source"))
    )


def run_sources_per_long_word(
    spark: SparkSession, *, source: str, output: str, min_length: int = LONG_WORD_LENGTH
) -> Report:
    """Overwrite a table with the sources of each long word in a documents table."""
    metrics = Metrics()
    short_word_counter = counter("short_word_pairs", F.length("word") < min_length)
    pairs_df = metrics.watch(
        extract_word_source_pairs(read_table(spark, source)), short_word_counter
    )
    write_table(list_sources(pairs_df, min_length), output, WriteDisposition.TRUNCATE)
    return metrics.report()


def assign_groups(
    documents_df: DataFrame,
    num_groups: int,
    excluded_source: str,
    excluded_word: str,
    seed: int = 0,
) -> DataFrame:
    """Create ``num_groups`` groups and assign each a ``source`` and a ``word`` sampled from the documents."""
    sources_df = documents_df.filter(~F.col("source").isin("", excluded_source))
    words_df = flatten(documents_df, letter_words("text"), "word").filter(
        F.col("word") != excluded_word
    )
    groups_df = sequence(documents_df.sparkSession, 0, num_groups).select(
        F.concat(F.lit("id"), "number").alias("group_id")
    )
    with_source_df = with_random_side_value(
        groups_df, "group_id", sources_df, "source", seed
    )
    return with_random_side_value(with_source_df, "group_id", words_df, "word", seed)


def random_group_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create as many groups as there are documents, each with a random source and a random word."""
    num_groups = load(spark, data_dir, "documents").count()
    return assign_groups(
        load_corpus(spark, data_dir, "source"), num_groups, "src0", "the"
    )


def run_random_group_assignment(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    groups: int,
    excluded_source: str = "",
    excluded_word: str = "",
    seed: int = 0,
) -> None:
    """Assign each group a random source and word from a documents table and write the result as text."""
    assignments_df = assign_groups(
        read_table(spark, source), groups, excluded_source, excluded_word, seed
    )
    write_text(
        assignments_df.select(format_delimited(*assignments_df.columns).alias("line")),
        output,
    )


def words_starting_in(piece: Column, before: Column) -> Column:
    """Count the words that start in the text chunk ``piece``, given the preceding character ``before``."""
    return (
        F.size(letter_words(F.concat(before, piece))) - F.size(letter_words(before))
    ).cast("long")


def range_split_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into 1,000-character ranges and independently count the words that start in each."""
    documents_df = load(spark, data_dir, "documents").select("doc_id", "text")
    return map_text_ranges(documents_df, "text", 1_000, words_starting_in, "words")
