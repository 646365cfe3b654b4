"""Triggered window aggregations over the action stream that emit multiple panes per window."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR, MICROSECOND, MINUTE, shift_time
from sluiceway.operators.combiners import approx_count_distinct_hashes, top_values
from sluiceway.operators.user_code import Combiner
from sluiceway.operators.windows import fixed_windows
from sluiceway.plans.actions.feed import select_non_null_actions, replay_live_view
from sluiceway.plans.actions.windows import SESSION_COLUMN_RENAMES, SESSION_GAP
from sluiceway.streaming.folds import sum_of
from sluiceway.streaming.panes import LATE, aggregate_panes
from sluiceway.streaming.session_panes import SessionPolicy, aggregate_session_panes
from sluiceway.streaming.triggers import (
    EACH_ARRIVAL,
    AfterCount,
    AfterDelay,
    AllOf,
    AnyOf,
    FiringPolicy,
    InOrder,
)

_SCORE_MEASURES = {"score": sum_of("score")}

_ModeAccumulator = tuple[dict[int, int], int | None]


def _counted(
    acc: _ModeAccumulator, increments: Iterable[tuple[int, int]]
) -> _ModeAccumulator:
    """Accumulate (score, count) pairs. Only an incremented score can become the new mode, so no rescan is needed."""
    counts, mode = acc
    for score, count in increments:
        counts[score] = counts.get(score, 0) + count
        if mode is None or (counts[score], mode) > (counts[mode], score):
            mode = score
    return counts, mode


_SCORE_MODE_COMBINER = Combiner(
    inputs=["score"],
    result_type="int",
    create=lambda: ({}, None),
    add=lambda acc, scores: _counted(acc, zip(scores.tolist(), repeat(1))),
    merge=lambda acc, other: _counted(acc, other[0].items()),
    extract=lambda acc: acc[1],
)


def compute_hourly_panes(
    actions: DataFrame, key: str, policies: Mapping[str, FiringPolicy]
) -> DataFrame:
    """Sum scores per ``key`` in hourly windows, emitting panes according to ``policies``."""
    valid_actions = select_non_null_actions(actions, key, "score", "event_time")
    hourly_windows = fixed_windows(HOUR)
    return aggregate_panes(
        valid_actions,
        [key],
        _SCORE_MEASURES,
        policies,
        time="event_time",
        windows=hourly_windows,
        tie_breaker="delivery_id",
    )


def score_history(actions: DataFrame, always_close: bool = True) -> DataFrame:
    """Emit hourly team scores in early, on-time and late panes; ``always_close`` emits a final pane even if empty."""
    policy = FiringPolicy(
        early=AfterDelay(5 * MINUTE),
        late=AfterDelay(10 * MINUTE),
        lateness=2 * HOUR,
        always_close=always_close,
    )
    pane_columns = [
        "pane_index",
        "non_speculative_index",
        "timing",
        "fired_at",
        "is_last",
    ]
    panes = compute_hourly_panes(actions, "team", {"history": policy})
    return panes.select(
        "team", "window_start", *pane_columns, "pane_score", "total_score"
    )


def every_fifth_action(actions: DataFrame) -> DataFrame:
    """Emit each user's hourly score after every fifth action, closing the window at the 23rd."""
    policy = FiringPolicy(early=AfterCount(5), on_time=False, until=AfterCount(23))
    panes = compute_hourly_panes(actions, "user_name", {"every_fifth": policy})
    return panes.select(
        "user_name",
        "window_start",
        "pane_index",
        F.col("total_rows").alias("actions"),
        "total_score",
    )


def full_or_old_panes(actions: DataFrame) -> DataFrame:
    """Emit hourly team scores using any-of and all-of triggers over a five-action count and a two-minute delay."""
    count_trigger = AfterCount(5)
    delay_trigger = AfterDelay(2 * MINUTE)
    policies = {
        "any": FiringPolicy(early=AnyOf(count_trigger, delay_trigger), on_time=False),
        "all": FiringPolicy(early=AllOf(count_trigger, delay_trigger), on_time=False),
    }
    panes = compute_hourly_panes(actions, "team", policies).withColumnRenamed(
        "pane_rows", "actions"
    )
    return panes.select(
        "policy", "team", "window_start", "pane_index", "actions", "pane_score"
    )


def slowing_panes(actions: DataFrame) -> DataFrame:
    """Emit hourly team scores after a one-minute delay, then a five-minute delay, then on 15-minute boundaries."""
    trigger = InOrder(
        AfterDelay(MINUTE),
        AfterDelay(5 * MINUTE),
        AfterDelay(5 * MINUTE, aligned_to=15 * MINUTE),
    )
    panes = compute_hourly_panes(
        actions, "team", {"slowing": FiringPolicy(early=trigger)}
    )
    return panes.select("team", "window_start", "pane_index", "fired_at", "total_score")


def team_highlights(actions: DataFrame) -> DataFrame:
    """Emit each team's hourly top ten deliveries, score mode and player count in early, on-time and late panes."""
    combiners = {
        "top_deliveries": top_values(["score", "delivery_id"], 10),
        "commonest_score": _SCORE_MODE_COMBINER,
        "players": approx_count_distinct_hashes("player", 1_600),
    }
    policies = {
        "highlights": FiringPolicy(
            early=AfterDelay(5 * MINUTE), late=EACH_ARRIVAL, lateness=2 * HOUR
        )
    }
    valid_actions = select_non_null_actions(
        actions, "team", "score", "event_time", also=["user_name"]
    )
    hashed = valid_actions.withColumn(
        "player", F.when(F.isnotnull("user_name"), F.xxhash64("user_name"))
    )
    panes = aggregate_panes(
        hashed,
        ["team"],
        combiners,
        policies,
        time="event_time",
        windows=fixed_windows(HOUR),
    )
    # Late panes wait one microsecond to include all rows with the same arrival time; report that arrival time.
    fired_at = F.when(
        F.col("timing") == LATE, shift_time("fired_at", -MICROSECOND)
    ).otherwise(F.col("fired_at"))
    totals = (F.col(f"total_{name}").alias(name) for name in combiners)
    return panes.select(
        "team",
        "window_start",
        "pane_index",
        "timing",
        fired_at.alias("fired_at"),
        *totals,
    )


def session_history(actions: DataFrame) -> DataFrame:
    """Emit early, on-time, late and final panes per user session, merging sessions bridged by late actions."""
    policy = SessionPolicy(
        SESSION_GAP,
        HOUR,
        early=AfterDelay(5 * MINUTE),
        late=AfterDelay(10 * MINUTE),
        tick=MINUTE,
    )
    valid_actions = select_non_null_actions(
        actions, "user_name", "event_time", also=["score"]
    )
    panes = aggregate_session_panes(
        valid_actions, ["user_name"], "event_time", _SCORE_MEASURES, policy
    )
    return panes.withColumnsRenamed(SESSION_COLUMN_RENAMES)


def stream_early_late_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return all hourly team score panes."""
    return replay_live_view(spark, data_dir, score_history)


def stream_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the running user totals emitted by the count trigger."""
    return replay_live_view(spark, data_dir, every_fifth_action)


def stream_composite_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the team panes emitted by both composite count/delay triggers."""
    return replay_live_view(spark, data_dir, full_or_old_panes)


def stream_sequenced_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the team totals emitted at increasing trigger intervals."""
    return replay_live_view(spark, data_dir, slowing_panes)


def stream_top_ten_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return all hourly team highlight panes."""
    return replay_live_view(spark, data_dir, team_highlights)


def stream_session_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return all user session panes."""
    return replay_live_view(spark, data_dir, session_history)
