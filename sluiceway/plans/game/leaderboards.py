"""Streaming leaderboards for teams and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import MINUTE, seconds
from sluiceway.operators.metrics import Report
from sluiceway.operators.windows import fixed_windows
from sluiceway.plans.game.events import read_events
from sluiceway.sources.tables import load
from sluiceway.streaming.folds import sum_of
from sluiceway.streaming.panes import aggregate_panes
from sluiceway.streaming.replay import backfill
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.triggers import AfterDelay, FiringPolicy

_SCORE_MEASURES = {"score": sum_of("score")}


def run_leaderboard_teams(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    window_minutes: int = 60,
    lateness_minutes: int = 120,
    interval_seconds: float | None = None,
) -> Report:
    """Append each team's running total per window to a table, with early, on-time and late firings."""
    run = StreamRun(spark, checkpoint, seconds(interval_seconds))
    lateness = lateness_minutes * MINUTE
    policies = {
        "teams": FiringPolicy(
            early=AfterDelay(5 * MINUTE),
            late=AfterDelay(10 * MINUTE),
            lateness=lateness,
        )
    }
    events = read_events(spark, source, window_minutes * MINUTE + lateness)
    windows = fixed_windows(window_minutes * MINUTE)
    panes = aggregate_panes(
        events, ["team"], _SCORE_MEASURES, policies, time="event_time", windows=windows
    )
    return run.to_table(
        _to_leaderboard_entries(panes, "team", "window_start", "timing"), output
    )


def leaderboard_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final hourly team leaderboard after backfilling all score messages."""
    return get_latest_standings(
        backfill(load(spark, data_dir, "game_messages"), run_leaderboard_teams),
        "team",
        "window_start",
    )


def run_leaderboard_users(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    interval_seconds: float | None = None,
) -> Report:
    """Append each user's all-time total to a table, firing ten minutes after the first new score."""
    run = StreamRun(spark, checkpoint, seconds(interval_seconds))
    policies = {"users": FiringPolicy(early=AfterDelay(10 * MINUTE))}
    panes = aggregate_panes(
        read_events(spark, source), ["user_name"], _SCORE_MEASURES, policies
    )
    return run.to_table(_to_leaderboard_entries(panes, "user_name"), output)


def leaderboard_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final user leaderboard after backfilling all score messages."""
    return get_latest_standings(
        backfill(load(spark, data_dir, "game_messages"), run_leaderboard_users),
        "user_name",
    )


def get_latest_standings(entries: DataFrame, *keys: str) -> DataFrame:
    """Return the latest ``total_score`` per key from a leaderboard table."""
    return entries.groupBy(*keys).agg(
        F.max_by("total_score", "pane_index").alias("total_score")
    )


def _to_leaderboard_entries(panes: DataFrame, *columns: str) -> DataFrame:
    processing_time = F.current_timestamp().alias("processing_time")
    return panes.select(
        *columns, "total_score", "pane_index", "fired_at", processing_time
    )
