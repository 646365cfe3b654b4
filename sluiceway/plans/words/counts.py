"""Word and line counts for a text corpus."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.functions.regex import full_match
from sluiceway.functions.text import (
    ascii_words,
    letter_words,
    lines,
    format_delimited,
    trim_spaces_and_controls,
)
from sluiceway.operators.aggregates import count_per_element
from sluiceway.operators.assertions import assert_same_rows
from sluiceway.operators.metrics import Metrics, Report, counter, distribution
from sluiceway.operators.ordering import with_row_number
from sluiceway.operators.rows import TaggedOutputs, cached, flatten
from sluiceway.sources.entities import EntityStore
from sluiceway.sources.scratch import materialize, create_scratch_folder
from sluiceway.sources.tables import load_repartitioned
from sluiceway.sources.text import SINGLE_FILE, Sharding, read_text, write_text

Tokenizer = Callable[[ColumnOrName], Column]

SHORT_WORD_LENGTH = 3


def load_corpus(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the documents' ``text`` and any additional ``columns``, repartitioned for tokenization."""
    return load_repartitioned(spark, data_dir, "documents", "text", *columns)


def count_words(
    df: DataFrame,
    text_col: str,
    tokenize: Tokenizer = letter_words,
    per: Sequence[str] = (),
) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, optionally grouped by the ``per`` columns."""
    return count_per_element(flatten(df, tokenize(text_col), "word", per))


def format_count_line(item: str = "word", count: str = "occurrences") -> Column:
    """Return a ``line`` column formatted as ``item: count``."""
    return format_delimited(item, count, delimiter=": ").alias("line")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus. A word is a sequence of Unicode letters."""
    return count_words(load_corpus(spark, data_dir), "text").select(
        "*", format_count_line()
    )


def run_word_count(
    spark: SparkSession, *, source: str, output: str, shards: int | None = None
) -> Report:
    """Count the words in the text files matching the ``source`` glob and write the counts as text."""
    metrics = Metrics()
    lines_df = metrics.watch(
        read_text(spark, source),
        counter("blank_lines", trim_spaces_and_controls("line") == ""),
    )
    write_text(
        count_words(lines_df, "line").select(format_count_line()),
        output,
        Sharding(shards),
    )
    return metrics.report()


def filtered_word_count(
    spark: SparkSession, data_dir: str, pattern: str = "[Tt]h.*ing|and"
) -> DataFrame:
    """Count the words in the corpus that fully match a regex."""
    return count_words(load_corpus(spark, data_dir), "text").filter(
        full_match("word", pattern)
    )


def run_filtered_word_count(
    spark: SparkSession,
    *,
    source: str,
    pattern: str,
    output: str,
    expected: str | None = None,
) -> Report:
    """Write the counts of words that fully match a regex.

    If ``expected`` is given, fail when the counts differ from its ``word: count`` files.
    """
    metrics = Metrics()
    matches_pattern = full_match("word", pattern)
    counts_df = count_words(read_text(spark, source), "line")
    if expected:
        assert_same_rows(
            read_text(spark, expected).select("line"),
            counts_df.filter(matches_pattern).select(format_count_line()),
        )
    observed_df = metrics.watch(
        counts_df,
        counter("matched_words", matches_pattern),
        counter("unmatched_words", ~matches_pattern),
    )
    write_text(observed_df.filter(matches_pattern).select(format_count_line()), output)
    return metrics.report()


def split_by_word_length(df: DataFrame, text_col: str) -> TaggedOutputs:
    """Compute the totals for ``short_words``, longer ``words`` and ``chars`` in a single pass.

    The character count excludes line endings and uses the empty string as its word key, so all
    three outputs share one shuffle.
    """
    char_count = F.length(text_col) - F.regexp_count(text_col, F.lit(r"[\r\n]"))
    char_counts_df = df.select(text_col, char_count.alias("characters"))
    words_df = flatten(
        char_counts_df,
        F.array_append(ascii_words(text_col), ""),
        "word",
        ["characters"],
    )
    amount = (
        F.when(F.col("word") == "", F.col("characters"))
        .otherwise(1)
        .cast("long")
        .alias("amount")
    )
    zero_count_df = df.sparkSession.range(1).select(
        F.lit("").alias("word"), F.col("id").alias("amount")
    )
    totals_df = (
        words_df.select("word", amount)
        .unionByName(zero_count_df)
        .groupBy("word")
        .agg(F.sum("amount").alias("total"))
    )
    word_length = F.length("word")
    tag = (
        F.when(word_length == 0, "chars")
        .when(word_length <= SHORT_WORD_LENGTH, "short_words")
        .otherwise("words")
    )
    return TaggedOutputs(
        totals_df.select(tag.alias("output_name"), "*"),
        "output_name",
        ["chars", "short_words", "words"],
    )


def word_length_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's character count, short word counts and long word counts in one DataFrame."""
    return split_by_word_length(load_corpus(spark, data_dir), "text").together


def run_word_length_split(spark: SparkSession, *, source: str, output: str) -> None:
    """Write the character count, short word counts and long word counts of text files to separate files."""
    outputs = split_by_word_length(read_text(spark, source), "line")
    with cached(outputs.together):
        write_text(
            outputs["chars"].select(F.col("total").cast("string").alias("line")),
            f"{output}-chars",
            SINGLE_FILE,
        )
        write_text(
            outputs["short_words"].select(format_count_line(count="total")),
            f"{output}-short-words",
        )
        write_text(
            outputs["words"].select(format_count_line(count="total")), f"{output}-words"
        )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct line in the corpus."""
    return count_per_element(
        flatten(load_corpus(spark, data_dir), lines("text"), "line")
    )


def run_distinct_lines(
    spark: SparkSession, *, source: str, output: str, counts_output: str | None = None
) -> None:
    """Deduplicate the lines of text files and optionally write each line's occurrence count."""
    counts_df = count_per_element(read_text(spark, source).select("line"))
    if counts_output is None:
        write_text(counts_df, output)
        return
    with cached(counts_df):
        write_text(counts_df, output)
        write_text(counts_df.select(format_count_line("line")), counts_output)


def store_lines(
    store: EntityStore, lines_df: DataFrame, doc_id_col: str, ancestor: str
) -> None:
    """Upsert each ``line`` as an entity, keyed by document and ``position`` so that reruns are idempotent."""
    key_name = format_delimited(doc_id_col, "position", delimiter="#")
    content = F.col("line").alias("content")
    store.upsert(
        lines_df, key_name, [content], ancestor=F.lit(ancestor), unique_keys=True
    )


def entity_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents' lines as entities, query them by ancestor and count their words."""
    store = EntityStore(spark, create_scratch_folder(spark, "entities"), "main", "line")
    lines_df = load_corpus(spark, data_dir, "doc_id").select(
        "doc_id", F.posexplode(lines("text")).alias("position", "line")
    )
    store_lines(store, lines_df, "doc_id", "root")
    return count_words(store.query(ancestor="root"), "properties.content", ascii_words)


def run_entity_word_count(
    spark: SparkSession,
    *,
    store: str,
    output: str,
    source: str | None = None,
    read_only: bool = False,
    namespace: str = "main",
    kind: str = "line",
    ancestor: str = "root",
) -> Report:
    """Store text lines as entities unless ``read_only`` is set, then count the words in an ancestor's entities."""
    if read_only == (source is not None):
        raise ValueError("give either a source of lines to store or the read-only flag")
    entity_store = EntityStore(spark, store, namespace, kind)
    metrics = Metrics()
    if not read_only:
        lines_df = with_row_number(
            materialize(read_text(spark, source)), ["path"], ["line_id"]
        )
        store_lines(entity_store, lines_df, "path", ancestor)
    content_df = entity_store.query(ancestor=ancestor).select("properties.content")
    observed_content_df = metrics.watch(
        content_df, counter("empty_lines", trim_spaces_and_controls("content") == "")
    )
    words_df = flatten(observed_content_df, ascii_words("content"), "word")
    observed_words_df = metrics.watch(
        words_df, counter("total_words"), *distribution("word_length", F.length("word"))
    )
    write_text(count_per_element(observed_words_df).select(format_count_line()), output)
    return metrics.report()
