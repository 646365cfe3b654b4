"""Batch text processing jobs for chat posts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.regex import Pattern, replace_all, replace_first, split
from sluiceway.functions.times import MINUTE
from sluiceway.operators.patterns import extract_groups
from sluiceway.operators.user_code import flat_map_rows, make_scalar_udf
from sluiceway.operators.windows import WINDOW, assign_windows, fixed_windows
from sluiceway.plans.words.counts import format_count_line, count_words
from sluiceway.sources.tables import load, load_repartitioned, read_table
from sluiceway.sources.text import Sharding, write_text

POST_SCHEMA = "post_id bigint, author string, body string, event_time timestamp, arrival_time timestamp"
PIECE_LENGTH = 40


def count_words_per_window(posts: DataFrame, window_size: timedelta) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` per fixed event-time window."""
    return count_words(
        assign_windows(posts, "event_time", fixed_windows(window_size)),
        "body",
        per=WINDOW,
    )


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in ten-minute event-time windows."""
    counts = count_words_per_window(load(spark, data_dir, "chat_posts"), 10 * MINUTE)
    return counts.select("window_start", "word", "occurrences")


def run_windowed_word_count(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    window_minutes: int = 10,
    shards: int = 1,
) -> None:
    """Count words per window in a table of posts, and write separate files named after each window."""
    counts = count_words_per_window(read_table(spark, source), window_minutes * MINUTE)
    write_text(
        counts.select(*WINDOW, format_count_line()),
        output,
        Sharding(shards),
        per_window=True,
    )


def regex_find_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first ``@name_123`` mention in each post, along with its name and number."""
    mention_pattern = Pattern("@(?<name>[a-z]+)_([0-9]+)")
    groups = {"mention": 0, "mention_key": "name", "mention_value": 2}
    return extract_groups(
        load(spark, data_dir, "chat_posts"), "body", mention_pattern, groups
    ).select("post_id", *groups)


def regex_replace_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variants of each post body: numbers masked, first hashtag bracketed, and split on delimiters."""
    return load(spark, data_dir, "chat_posts").select(
        "post_id",
        replace_all("body", "[0-9]+", "N").alias("all_replaced"),
        replace_first("body", "#([A-Za-z]+)", "[$1]").alias("first_replaced"),
        split("body", "[,; ]").alias("pieces"),
        split("body", "[,; ]", keep_empty=True).alias("all_pieces"),
    )


def cut_into_pieces(post: dict[str, Any], _: None) -> Iterator[tuple]:
    """Split a post body into consecutive chunks, yielding ``(post_id, index, chunk, event_time)`` for each."""
    for index, start in enumerate(range(0, len(post["body"]), PIECE_LENGTH)):
        yield post["post_id"], index, post["body"][start : start + PIECE_LENGTH], post[
            "event_time"
        ]


def user_function_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts into chunks and compute each chunk's Adler-32 checksum, using Python UDFs for both steps."""
    posts = load_repartitioned(
        spark, data_dir, "chat_posts", "post_id", "body", "event_time"
    )
    schema = "post_id bigint, piece_index int, piece string, event_time timestamp"
    checksum_udf = make_scalar_udf(lambda chunk: zlib.adler32(chunk.encode()), "bigint")
    chunks = flat_map_rows(posts, cut_into_pieces, schema).withColumn(
        "checksum", checksum_udf("piece")
    )
    return chunks.select("post_id", "piece_index", "piece", "checksum", "event_time")
