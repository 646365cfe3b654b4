"""Autocomplete indexes that map each prefix to its most frequent words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.functions.text import ascii_words, format_delimited
from sluiceway.operators.aggregates import collect_sorted
from sluiceway.operators.ranking import top
from sluiceway.plans.words.counts import Tokenizer, load_corpus, count_words
from sluiceway.sources.text import read_text, write_text


def explode_prefixes(words_df: DataFrame) -> DataFrame:
    """Explode each non-empty ``word`` into one row per ``prefix``, from one code point up to the full word."""
    prefix_lengths_df = words_df.withColumn(
        "prefix", F.explode(F.sequence(F.lit(1), F.length("word")))
    )
    return prefix_lengths_df.withColumn("prefix", F.left("word", "prefix"))


def rank_suggestions(
    df: DataFrame, text_col: str, tokenize: Tokenizer, max_candidates: int
) -> DataFrame:
    """Return the top words per prefix as ``prefix``, 1-based ``rank``, ``word`` and ``occurrences``.

    Ties are broken by word in descending order. Words are counted before being exploded into
    prefixes, and each task keeps only its top candidates per prefix. This limits the cost of skew
    from the short prefixes that most words share.
    """
    counts_df = explode_prefixes(count_words(df, text_col, tokenize))
    ranked_df = top(
        counts_df, ["prefix"], ["occurrences", "word"], max_candidates, place="rank"
    )
    return ranked_df.select("prefix", "rank", "word", "occurrences")


def collect_candidates(suggestions_df: DataFrame) -> DataFrame:
    """Collect the suggestions for each ``prefix`` into a ``candidates`` array ordered by rank."""
    return suggestions_df.groupBy("prefix").agg(
        collect_sorted(F.struct("word", "occurrences"), ["rank"]).alias("candidates")
    )


def format_candidates(candidates: ColumnOrName) -> Column:
    """Format an array of candidates as space-separated ``word=count`` entries."""
    entries = F.transform(
        candidates,
        lambda x: format_delimited(x["word"], x["occurrences"], delimiter="="),
    )
    return F.array_join(entries, " ")


def autocomplete_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in the corpus for each prefix."""
    return rank_suggestions(
        load_corpus(spark, data_dir), "text", ascii_words, 5
    ).withColumnRenamed("rank", "word_rank")


def run_autocomplete_words(
    spark: SparkSession, *, source: str, output: str, candidates: int = 5
) -> None:
    """Read text files and write one line per prefix listing the most frequent words that start with it."""
    candidates_df = collect_candidates(
        rank_suggestions(read_text(spark, source), "line", ascii_words, candidates)
    )
    line = format_delimited("prefix", format_candidates("candidates"), delimiter=": ")
    write_text(candidates_df.select(line.alias("line")), output)
