"""Stateful transformations of the action stream, keyed by user or team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import floor_div
from sluiceway.functions.times import SECOND
from sluiceway.operators.metrics import Report
from sluiceway.plans.actions.feed import select_non_null_actions, replay_live_view
from sluiceway.plans.actions.live_windows import assign_hourly_windows
from sluiceway.session import get_core_count
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import get_table_path, read_table
from sluiceway.streaming.running import (
    group_into_batches,
    with_previous_values,
    with_running_members,
    running_sums,
)
from sluiceway.streaming.runs import StagedStream, StreamRun
from sluiceway.streaming.topics import read_topic
from sluiceway.streaming.triggers import AfterDelay
from sluiceway.streaming.wall_clock import flush_by_wall_clock

POINTS_PER_LEVEL = 500
_BATCH_BYTES_PER_CORE = 32 << 20


def team_changes(actions: DataFrame) -> StagedStream:
    """Emit actions whose team differs from the user's previous team."""
    valid_actions = select_non_null_actions(actions, "user_name", "team")
    output_columns = ["delivery_id", "user_name", "previous_team", "team"]
    lagged = with_previous_values(
        valid_actions, ["user_name"], "delivery_id", {"previous_team": "team"}
    )
    return lagged.then(
        lambda batch: batch.filter(F.col("team") != F.col("previous_team")).select(
            *output_columns
        )
    )


def score_milestones(actions: DataFrame) -> StagedStream:
    """Emit actions that raise a team's cumulative score to a higher level."""
    level = floor_div(F.col("total_score"), POINTS_PER_LEVEL)
    level_increased = level > floor_div(
        F.col("total_score") - F.col("score"), POINTS_PER_LEVEL
    )
    running_totals = running_sums(
        select_non_null_actions(actions, "team", "score"),
        ["team"],
        "delivery_id",
        {"total_score": "score"},
    )
    output_columns = ["delivery_id", "team", "total_score", level.alias("level")]
    return running_totals.then(
        lambda batch: batch.filter(level_increased).select(*output_columns)
    )


def team_rosters(actions: DataFrame) -> StagedStream:
    """For each action, emit the running distinct player count and user score within its team and hourly window."""
    hourly_actions = assign_hourly_windows(
        select_non_null_actions(actions, "team", "user_name", "score", "event_time")
    ).drop("event_time")
    output_columns = [
        "delivery_id",
        "team",
        "window_start",
        "user_name",
        "is_new",
        "members",
        "user_total",
    ]
    rosters = with_running_members(
        hourly_actions, ["team"], "user_name", "delivery_id", {"user_total": "score"}
    )
    return rosters.then(lambda batch: batch.select(*output_columns))


def delivery_batches(actions: DataFrame) -> StagedStream:
    """Group deliveries into batches of ten per team and hour, flushing any partial batch when the window expires."""
    hourly_actions = assign_hourly_windows(
        select_non_null_actions(actions, "team", "event_time")
    ).drop("event_time")
    batch_index = F.col("batch_index").cast("int")
    delivery_ids = F.col("members").alias("delivery_ids")
    batched = group_into_batches(
        hourly_actions, ["team"], "delivery_id", "delivery_id", 10
    )
    return batched.then(
        lambda batch: batch.select(
            "team", "window_start", batch_index, "batch_size", delivery_ids
        )
    )


def stream_team_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return all team changes."""
    return replay_live_view(spark, data_dir, team_changes)


def stream_score_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return all team level increases."""
    return replay_live_view(spark, data_dir, score_milestones)


def stream_team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the team's hourly roster state after each one."""
    return replay_live_view(spark, data_dir, team_rosters)


def stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the delivery batches."""
    return replay_live_view(spark, data_dir, delivery_batches)


def run_wall_clock_timers(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    delay_seconds: float = 1.0,
    align_seconds: float = 0.5,
    lanes: int = 8,
    batch_bytes: int | None = None,
    stop_when_drained: bool = False,
) -> Report:
    """Buffer each team's actions and append them to a table when a processing-time timer fires.

    Timers only fire between micro-batches, so each micro-batch reads about ``batch_bytes`` of whole files.
    Otherwise the entire backlog would be buffered before the first flush.
    """
    stop_condition = (
        (lambda report: report.get("state_rows") == 0 and report["caught_up"])
        if stop_when_drained
        else None
    )
    run = StreamRun(spark, checkpoint, align_seconds * SECOND, stop_condition)
    schema = "team string, delivery_id bigint, score int"
    batch_bytes = batch_bytes or _BATCH_BYTES_PER_CORE * get_core_count(spark)
    actions = read_topic(spark, source, schema, clock=None, batch_bytes=batch_bytes)
    flush_trigger = AfterDelay(delay_seconds * SECOND, align_seconds * SECOND)
    return run.to_table(
        flush_by_wall_clock(actions, ["team"], flush_trigger, lanes), output
    )


def wall_clock_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action with the wall-clock times at which it was buffered, due and flushed."""
    scratch_dir = create_scratch_folder(spark, "timers")
    source = get_table_path(data_dir, "game_actions")
    output = f"{scratch_dir}/output"
    checkpoint = f"{scratch_dir}/checkpoint"
    run_wall_clock_timers(
        spark,
        source=source,
        output=output,
        checkpoint=checkpoint,
        stop_when_drained=True,
    )
    return read_table(spark, output)
