"""Event-time window aggregations over game actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.times import HOUR, MINUTE, micros
from sluiceway.operators.aggregates import Measures, greatest, least, row_count, total
from sluiceway.operators.sessions import aggregate_sessions, merge_windows
from sluiceway.operators.side_inputs import join_windowed_side_input
from sluiceway.operators.windows import (
    CustomWindows,
    aggregate_named_windows,
    aggregate_windows,
    assign_windows,
    fixed_windows,
    interval,
    window_max_timestamp,
    sliding_windows,
)
from sluiceway.sources.tables import load

SESSION_GAP = 5 * MINUTE
SESSION_COLUMN_RENAMES = {"window_start": "session_start", "window_end": "session_end"}


def activity_measures() -> Measures:
    """Return measures for the ``actions`` count and ``total_score``."""
    return {"actions": row_count(), "total_score": total("score")}


def offset_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum team scores in fixed, sliding and gapped windows, with earliest, latest and end-of-window timestamps."""
    named_windows = {
        "fixed": fixed_windows(HOUR, offset=15 * MINUTE),
        "sliding": sliding_windows(30 * MINUTE, period=10 * MINUTE, offset=2 * MINUTE),
        "gapped": sliding_windows(10 * MINUTE, period=HOUR, offset=5 * MINUTE),
    }
    measures = {
        "total_score": total("score"),
        "earliest": least("event_time"),
        "latest": greatest("event_time"),
    }
    scored = load(spark, data_dir, "game_actions").filter(all_not_null("score"))
    totals = aggregate_named_windows(
        scored, ["team"], "event_time", named_windows, measures
    )
    return totals.select(
        "shape",
        "team",
        "window_start",
        *measures,
        window_max_timestamp().alias("end_of_window"),
    )


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's actions into sessions with a five-minute inactivity gap."""
    actions = load(spark, data_dir, "game_actions").filter(all_not_null("user_name"))
    sessions = aggregate_sessions(
        actions, ["user_name"], "event_time", SESSION_GAP, activity_measures()
    )
    return sessions.withColumnsRenamed(SESSION_COLUMN_RENAMES)


def boost_period(time: Column) -> Column:
    """Return an action's boost window: one minute per point from ``time``, clamped to 1-20 minutes."""
    minutes = F.least(F.greatest("score", F.lit(1)), F.lit(20)).cast("long")
    return F.array(
        interval(
            time, F.timestamp_micros(F.unix_micros(time) + minutes * micros(MINUTE))
        )
    )


def custom_windows_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each team's overlapping boost windows and aggregate their actions."""
    scored = load(spark, data_dir, "game_actions").filter(all_not_null("team", "score"))
    return merge_windows(
        assign_windows(scored, "event_time", CustomWindows(boost_period)),
        ["team"],
        activity_measures(),
    )


def windowed_side_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team's ten-minute score to the overall score for the trailing one-hour sliding window."""
    scored = load(spark, data_dir, "game_actions").filter(all_not_null("score"))
    main_windows = fixed_windows(10 * MINUTE)
    side_windows = sliding_windows(HOUR, 15 * MINUTE)
    team_scores = aggregate_windows(
        scored, ["team"], "event_time", main_windows, {"team_score": total("score")}
    )
    overall_scores = aggregate_windows(
        scored, [], "event_time", side_windows, {"side_score": total("score")}
    )
    return join_windowed_side_input(team_scores, overall_scores, side_windows).drop(
        "window_end"
    )
