"""Streaming jobs that tokenize, relay, count and archive posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import ascii_words, letter_words
from sluiceway.functions.times import HOUR, SECOND, format_time, seconds, shift_time
from sluiceway.operators.aggregates import row_count
from sluiceway.operators.metrics import Report
from sluiceway.operators.rows import flatten
from sluiceway.operators.windows import WINDOW, CustomWindows, fixed_windows
from sluiceway.plans.chat.posts import POST_SCHEMA
from sluiceway.plans.words.counts import format_count_line
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import get_table_path, load, read_table
from sluiceway.streaming.clock import ARRIVAL, assign_open_windows
from sluiceway.streaming.replay import backfill
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import as_message, deduplicate_messages, read_topic
from sluiceway.streaming.windows import final_windows

MESSAGE_WINDOW_SECONDS = 15
TABLE_WINDOW_SECONDS = 120
ARCHIVE_SCHEMA = "post_id bigint, window_start timestamp, timing string, body string"


def read_posts(
    spark: SparkSession, topic: str, state_expiry: Column | None = None
) -> DataFrame:
    """Read a stream of posts from a topic, deduplicated by ``post_id``. See ``deduplicate_messages``."""
    return deduplicate_messages(
        read_topic(spark, topic, POST_SCHEMA), "post_id", state_expiry
    )


def extract_uppercase_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return one uppercase ``string_field`` per word. Tokenizes first, as uppercasing can add non-letter marks."""
    return flatten(df, letter_words(text_col), "word").select(
        F.upper("word").alias("string_field")
    )


def run_stream_word_extract(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    interval_seconds: float | None = None,
) -> Report:
    """Stream text files from a folder and append their uppercased words to a table."""
    words = extract_uppercase_words(spark.readStream.text(source), "value")
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_table(
        words, output
    )


def stream_word_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts into a table of uppercase words. Order doesn't matter, so the source is read in place."""
    folder = create_scratch_folder(spark, "words")
    posts = read_topic(
        spark, get_table_path(data_dir, "chat_posts"), "body string", clock=None
    )
    StreamRun(spark, f"{folder}/checkpoint").to_table(
        extract_uppercase_words(posts, "body"), f"{folder}/words"
    )
    return read_table(spark, f"{folder}/words")


def run_stream_uppercase_relay(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    interval_seconds: float | None = None,
) -> Report:
    """Uppercase each post from the source topic and publish it to the output topic."""
    messages = read_posts(spark, source).select(
        "post_id", *as_message(F.upper("body"), {"author": "author"})
    )
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_table(
        messages, output
    )


def stream_uppercase_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all posts through the uppercase relay and return the published messages."""
    return backfill(
        load(spark, data_dir, "chat_posts"), run_stream_uppercase_relay
    ).select("post_id", "payload")


def count_words_in_windows(
    posts: DataFrame, sizes_in_seconds: Sequence[int]
) -> DataFrame:
    """Compute final word counts in fixed arrival-time windows of several sizes, identified by ``window_seconds``."""

    def get_containing_windows(time: Column) -> Column:
        return F.concat(
            *(
                fixed_windows(size * SECOND).containing(time)
                for size in sizes_in_seconds
            )
        )

    words = assign_open_windows(
        flatten(posts, ascii_words("body"), "word", [ARRIVAL]),
        ARRIVAL,
        CustomWindows(get_containing_windows),
    )
    counts = final_windows(words, ["word"], {"occurrences": row_count()})
    size = (F.unix_seconds("window_end") - F.unix_seconds("window_start")).cast("int")
    return counts.select(size.alias("window_seconds"), *WINDOW, "word", "occurrences")


def run_stream_word_count(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    output_topic: str,
    checkpoint: str,
    interval_seconds: float | None = None,
) -> Report:
    """Count words in a topic of posts, writing 15-second counts to a topic and two-minute counts to a table."""

    def build_topic_messages(counts: DataFrame) -> DataFrame:
        bounds = {bound: F.unix_millis(bound) for bound in WINDOW}
        return counts.filter(F.col("window_seconds") == MESSAGE_WINDOW_SECONDS).select(
            *as_message(format_count_line(), bounds)
        )

    def filter_table_counts(counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("window_seconds") == TABLE_WINDOW_SECONDS)

    posts = read_posts(
        spark, source, shift_time(ARRIVAL, TABLE_WINDOW_SECONDS * SECOND)
    )
    counts = count_words_in_windows(
        posts, [MESSAGE_WINDOW_SECONDS, TABLE_WINDOW_SECONDS]
    )
    run = StreamRun(spark, checkpoint, seconds(interval_seconds))
    return run.to_tables(
        counts, {output_topic: build_topic_messages, output: filter_table_counts}
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill word counts for all posts and return the union of the topic and table outputs."""
    topic = create_scratch_folder(spark, "counts")
    table_counts = backfill(
        load(spark, data_dir, "chat_posts"),
        partial(run_stream_word_count, output_topic=topic),
    )
    payload_fields = F.split(F.col("payload").cast("string"), ": ")
    topic_counts = read_table(spark, topic).select(
        F.lit(MESSAGE_WINDOW_SECONDS).alias("window_seconds"),
        *(
            F.timestamp_millis(F.col("attributes")[bound].cast("long")).alias(bound)
            for bound in WINDOW
        ),
        payload_fields[0].alias("word"),
        payload_fields[1].cast("long").alias("occurrences"),
    )
    return topic_counts.unionByName(table_counts)


def run_stream_window_archive(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    lateness_hours: int = 24,
    interval_seconds: float | None = None,
) -> Report:
    """Archive a topic of posts to files partitioned by event-time hour and pane (on time or late)."""
    deduplicated = read_posts(
        spark,
        source,
        shift_time(F.coalesce("event_time", ARRIVAL), (1 + lateness_hours) * HOUR),
    )
    posts = assign_open_windows(
        deduplicated, "event_time", fixed_windows(HOUR), lateness_hours * HOUR
    )
    timing = F.when(F.col(ARRIVAL) < F.col("window_end"), "ON_TIME").otherwise("LATE")
    partition_cols = {
        "hour": format_time("window_start", "yyyyMMdd'T'HH"),
        "pane": F.col("timing"),
    }
    archived = posts.select(
        "post_id", "window_start", timing.alias("timing"), "body"
    ).withColumns(partition_cols)
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_files(
        archived, output, list(partition_cols)
    )


def stream_window_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly archive from all posts and read it back."""
    read_archive = spark.read.schema(ARCHIVE_SCHEMA).parquet
    archive = backfill(
        load(spark, data_dir, "chat_posts"),
        run_stream_window_archive,
        read=read_archive,
    )
    return archive.drop("hour", "pane")
