"""Score totals from raw game logs."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import format_labelled_fields
from sluiceway.functions.times import HOUR, MINUTE, format_time
from sluiceway.operators.aggregates import combine_per_key, total
from sluiceway.operators.metrics import Metrics, Report, counter
from sluiceway.operators.windows import WINDOW, aggregate_windows, fixed_windows
from sluiceway.plans.game.events import parse_events
from sluiceway.sources.tables import load
from sluiceway.sources.text import Sharding, read_text, write_text

GAME_TIME_ZONE = "America/Los_Angeles"
DEFAULT_START_MINUTE = "1970-01-01-00-00"
DEFAULT_STOP_MINUTE = "2100-01-01-00-00"
_SHARDS_PER_WINDOW = 3


def sum_scores_per_user(events: DataFrame) -> DataFrame:
    """Compute each user's ``total_score`` from the successfully parsed events."""
    return combine_per_key(
        events.filter("parsed"), ["user_name"], {"total_score": total("score")}
    )


def user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total score across all game log lines."""
    return sum_scores_per_user(parse_events(load(spark, data_dir, "game_messages")))


def run_user_score(spark: SparkSession, *, source: str, output: str) -> Report:
    """Sum each user's scores in the game logs matching a pattern, and write one line per user."""
    metrics = Metrics()
    totals = sum_scores_per_user(_read_events_with_metrics(spark, source, metrics))
    write_text(
        totals.select(format_labelled_fields("total_score", "user_name").alias("line")),
        output,
    )
    return metrics.report()


def sum_team_scores_per_window(
    events: DataFrame,
    window_size: timedelta = HOUR,
    start_minute: str = DEFAULT_START_MINUTE,
    stop_minute: str = DEFAULT_STOP_MINUTE,
) -> DataFrame:
    """Compute each team's ``total_score`` per fixed window for events within a time range.

    ``start_minute`` and ``stop_minute`` are exclusive bounds in ``yyyy-MM-dd-HH-mm`` format.
    Both bounds and ``window_label`` use the game's time zone.
    """
    millis = F.col("played_millis")
    in_range = (
        F.col("parsed")
        & (millis > _to_epoch_millis(start_minute))
        & (millis < _to_epoch_millis(stop_minute))
    )
    event_time = F.when(in_range, F.timestamp_millis(millis))
    totals = aggregate_windows(
        events,
        ["team"],
        event_time,
        fixed_windows(window_size),
        {"total_score": total("score")},
    )
    return totals.withColumn(
        "window_label",
        format_time("window_start", "yyyy-MM-dd HH:mm:ss.SSS", GAME_TIME_ZONE),
    )


def hourly_team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's total score per hour across all game log lines."""
    totals = sum_team_scores_per_window(
        parse_events(load(spark, data_dir, "game_messages"))
    )
    return totals.select("team", "window_start", "window_label", "total_score")


def run_hourly_team_score(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    window_minutes: int = 60,
    start_minute: str = DEFAULT_START_MINUTE,
    stop_minute: str = DEFAULT_STOP_MINUTE,
) -> Report:
    """Sum each team's scores per window within a time range, and write separate files per window."""
    metrics = Metrics()
    events = _read_events_with_metrics(spark, source, metrics)
    totals = sum_team_scores_per_window(
        events, window_minutes * MINUTE, start_minute, stop_minute
    )
    lines = totals.select(
        *WINDOW,
        format_labelled_fields("window_label", "total_score", "team").alias("line"),
    )
    write_text(lines, output, Sharding(_SHARDS_PER_WINDOW), per_window=True)
    return metrics.report()


def _read_events_with_metrics(
    spark: SparkSession, pattern: str, metrics: Metrics
) -> DataFrame:
    return metrics.watch(
        parse_events(read_text(spark, pattern)),
        counter("rejected_lines", ~F.col("parsed")),
    )


def _to_epoch_millis(local_time: str) -> int:
    return (
        int(
            datetime.strptime(local_time, "%Y-%m-%d-%H-%M")
            .replace(tzinfo=ZoneInfo(GAME_TIME_ZONE))
            .timestamp()
        )
        * 1000
    )
