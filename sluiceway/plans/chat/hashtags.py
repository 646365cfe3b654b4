"""Hashtag autocomplete: batch over an archive, and streaming over a 30-minute sliding window."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import floor_to
from sluiceway.functions.text import hashtags
from sluiceway.functions.times import MINUTE, SECOND, micros, seconds
from sluiceway.operators.leaders import SlicingConfig, top_k_changes
from sluiceway.operators.metrics import Report
from sluiceway.operators.rows import flatten
from sluiceway.plans.chat.posts import POST_SCHEMA
from sluiceway.plans.words.autocomplete import (
    collect_candidates,
    format_candidates,
    rank_suggestions,
    explode_prefixes,
)
from sluiceway.session import get_core_count, use_small_partitions
from sluiceway.sources.entities import EntityStore
from sluiceway.sources.tables import (
    FolderTable,
    WriteDisposition,
    load,
    read_table,
    write_table,
)
from sluiceway.sources.text import read_text
from sluiceway.streaming.clock import ARRIVAL, DEADLINE, with_deadline
from sluiceway.streaming.replay import backfill
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import read_topic

MAX_CANDIDATES = 10
CHANGES_PER_TASK = 200_000
_LANE_SHARE = 1 / 8


def autocomplete_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per prefix across all posts."""
    suggestions = rank_suggestions(
        load(spark, data_dir, "chat_posts"), "body", hashtags, MAX_CANDIDATES
    )
    return suggestions.withColumnsRenamed({"rank": "tag_rank", "word": "tag"})


def run_autocomplete_hashtags(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    candidates: int = MAX_CANDIDATES,
    store: str | None = None,
    namespace: str = "main",
    kind: str = "autocomplete",
) -> None:
    """Overwrite a table with the top hashtags per prefix in text files, and optionally upsert them as entities."""
    suggestions = rank_suggestions(
        read_text(spark, source), "line", hashtags, candidates
    )
    write_table(collect_candidates(suggestions), output, WriteDisposition.TRUNCATE)
    if store:
        EntityStore(spark, store, namespace, kind).upsert(
            read_table(spark, output), "prefix", ["candidates"]
        )


def compute_tag_deltas(
    posts: DataFrame, size: timedelta, period: timedelta
) -> DataFrame:
    """Stream the number of occurrences of each ``word`` that ``entered`` and ``left`` the window ending at ``tick``.

    Each occurrence produces one entry row and one exit row, regardless of how many sliding
    windows contain it. Spark keeps each tick in state until the watermark passes it.
    """
    if size % period:
        raise ValueError("the window size must be a multiple of its period")
    entry_tick = floor_to(F.unix_micros(ARRIVAL), micros(period)) + micros(period)
    tags = flatten(posts, hashtags("body"), "word", [ARRIVAL])
    deltas = tags.select(
        "word",
        F.posexplode(F.array(entry_tick, entry_tick + micros(size))).alias(
            "leaves", "tick"
        ),
    )
    per_tick = with_deadline(deltas, F.timestamp_micros("tick")).groupBy(
        "word", "tick", DEADLINE
    )
    return per_tick.agg(
        F.count_if(F.col("leaves") == 0).alias("entered"), F.sum("leaves").alias("left")
    ).drop(DEADLINE)


def trending_changes(
    movements: DataFrame,
    earlier: DataFrame,
    first_tick: int,
    candidates: int,
    slicing: SlicingConfig | None = None,
) -> DataFrame:
    """Return top-k changes per prefix from ``first_tick`` onward, initializing counts from the ``earlier`` deltas."""
    initial_counts = earlier.groupBy("word").agg(
        F.lit(first_tick - 1).alias("tick"), F.sum("entered").alias("change")
    )
    net_deltas = movements.select(
        "word", "tick", (F.col("entered") - F.col("left")).alias("change")
    )
    window_spec = Window.partitionBy("word").orderBy("tick")
    running_cols = {
        "occurrences": F.sum("change").over(window_spec),
        "until": F.lead("tick").over(window_spec),
    }
    counts = explode_prefixes(
        initial_counts.unionByName(net_deltas)
        .filter(F.col("change") != 0)
        .withColumns(running_cols)
    )
    rankings = top_k_changes(
        counts, "prefix", "tick", "word", "occurrences", candidates, slicing
    )
    return rankings.filter(F.col("tick") >= first_tick).select(
        "prefix",
        F.timestamp_micros("tick").alias("window_end"),
        format_candidates("leaders").alias("tags"),
    )


def _store_and_load_deltas(
    movements: DataFrame, folder: str, first: int, last: int, window_micros: int
) -> DataFrame:
    """Store a micro-batch's deltas, and return those stored for the ``window_micros`` before its first tick.

    Each load is named after its last tick and written to one table per window-sized time bucket, so only
    two small directory listings are needed regardless of how long the job has run.
    """

    def get_history_table(tick: int) -> FolderTable:
        return FolderTable(movements.sparkSession, f"{folder}/{tick // window_micros}")

    get_history_table(last).append_once(
        movements.filter(F.col("entered") > 0), str(last)
    )
    prior_deltas = movements.limit(0)
    for table in (get_history_table(first - window_micros), get_history_table(first)):
        if recent_loads := [
            name for name in table.loads() if first - window_micros <= int(name) < first
        ]:
            prior_deltas = prior_deltas.unionByName(table.read(recent_loads))
    return prior_deltas.filter(F.col("tick") >= first - window_micros)


def run_stream_autocomplete(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    window_minutes: int = 30,
    slide_seconds: int = 5,
    candidates: int = MAX_CANDIDATES,
    changes_per_task: int = CHANGES_PER_TASK,
    interval_seconds: float | None = None,
) -> Report:
    """Read posts from a topic and append every change in the trending hashtags per prefix to a table.

    Each tag delta produces one change per prefix. Ranking uses three tasks per ``changes_per_task`` changes,
    so larger micro-batches use more tasks rather than more memory per task. Each prefix is ranked in
    window-sized time slices, and hot prefixes are split into shards (lanes) that each fill only part of a task.
    """
    window_size = window_minutes * MINUTE
    output_table = FolderTable(spark, output)

    def append_changes(movements: DataFrame, load_name: str) -> None:
        stats_exprs = F.min("tick"), F.max("tick"), F.sum(F.length("word"))
        first, last, num_changes = movements.agg(
            *map(F.zeroifnull, stats_exprs)
        ).first()
        prior_deltas = _store_and_load_deltas(
            movements, f"{checkpoint}/movements", first, last, micros(window_size)
        )
        num_prior_changes = prior_deltas.agg(
            F.zeroifnull(F.sum(F.length("word")))
        ).first()[0]
        # A task holds three representations of each change in memory at once: runs, blocks and lists.
        num_tasks = max(
            get_core_count(spark),
            1 + 3 * (num_changes + num_prior_changes) // changes_per_task,
        )
        slicing = SlicingConfig(
            micros(window_size),
            last,
            num_tasks,
            lane_rows=math.ceil(changes_per_task * _LANE_SHARE),
        )
        with use_small_partitions(spark, num_changes // changes_per_task):
            output_table.append_once(
                trending_changes(movements, prior_deltas, first, candidates, slicing),
                load_name,
            )

    deltas = compute_tag_deltas(
        read_topic(spark, source, POST_SCHEMA), window_size, slide_seconds * SECOND
    )
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).for_each_batch(
        deltas, append_changes
    )


def stream_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in the top ten hashtags per prefix over a 30-minute window sliding every five seconds."""
    return backfill(
        load(spark, data_dir, "chat_posts").select("body", ARRIVAL),
        run_stream_autocomplete,
    )
