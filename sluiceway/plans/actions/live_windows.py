"""Windowed queries over the action stream that emit each result once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.numbers import floor_div
from sluiceway.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    micros,
    seconds,
    shift_time,
)
from sluiceway.operators.aggregates import complete_aggregates, greatest, row_count
from sluiceway.operators.metrics import Report
from sluiceway.operators.sketches import estimate_distinct_count
from sluiceway.operators.windows import (
    CustomWindows,
    assign_windows,
    calendar_days,
    fixed_windows,
)
from sluiceway.plans.actions.feed import (
    ACTION_SCHEMA,
    select_non_null_actions,
    replay_live_view,
)
from sluiceway.plans.actions.windows import (
    SESSION_COLUMN_RENAMES,
    SESSION_GAP,
    activity_measures,
    boost_period,
)
from sluiceway.plans.chat.posts import POST_SCHEMA
from sluiceway.plans.game.scores import GAME_TIME_ZONE
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import load, read_table
from sluiceway.streaming.clock import ARRIVAL, assign_open_windows
from sluiceway.streaming.folds import sum_of
from sluiceway.streaming.replay import backfill, replay_together
from sluiceway.streaming.runs import StagedStream, StreamRun
from sluiceway.streaming.side_inputs import with_side_aggregates
from sluiceway.streaming.topics import read_topic
from sluiceway.streaming.windows import (
    final_merged_windows,
    final_sessions,
    final_windows,
    first_per_key,
    join_windows,
    release_in_order,
)

ALLOWED_LATENESS = 120 * MINUTE
# Shift event times forward by whole 400-year calendar cycles so none precedes Spark's initial watermark (1970).
_SHIFT_YEARS = 2_000
_DAYS_PER_400_YEARS = 146_097


def assign_hourly_windows(actions: DataFrame) -> DataFrame:
    """Assign actions to hourly event-time windows with two hours of allowed lateness."""
    return assign_open_windows(
        actions, "event_time", fixed_windows(HOUR), ALLOWED_LATENESS
    )


def first_deliveries(actions: DataFrame) -> StagedStream:
    """Deduplicate actions within each hourly window, keeping the first delivery."""
    output_columns = ["delivery_id", "user_name", "team", "score"]
    return first_per_key(
        assign_hourly_windows(actions),
        ["window_start", "action_id"],
        [ARRIVAL, "delivery_id"],
        output_columns,
    )


def hourly_users(actions: DataFrame) -> DataFrame:
    """Count actions and estimate distinct users (to within about 5%) per hour."""
    measures = {
        "actions": row_count(),
        "distinct_users": estimate_distinct_count("user_name", error=0.05),
    }
    return final_windows(
        assign_hourly_windows(
            select_non_null_actions(actions, "user_name", "event_time")
        ),
        [],
        measures,
    ).drop("window_end")


def daily_team_scores(actions: DataFrame) -> DataFrame:
    """Aggregate team activity per calendar day in the game's time zone, finalized two hours after midnight."""
    daily_actions = assign_open_windows(
        actions.filter(all_not_null("team")),
        "event_time",
        calendar_days(zone=GAME_TIME_ZONE),
        ALLOWED_LATENESS,
    )
    return final_windows(daily_actions, ["team"], activity_measures())


def play_sessions(actions: DataFrame) -> DataFrame:
    """Sessionize actions per user, keeping sessions open for an hour so late actions can extend or merge them."""
    valid_actions = actions.filter(all_not_null("user_name"))
    sessions = final_sessions(
        valid_actions,
        ["user_name"],
        "event_time",
        SESSION_GAP,
        SESSION_GAP + HOUR,
        activity_measures(),
    )
    return sessions.withColumnsRenamed(SESSION_COLUMN_RENAMES)


def boosted_spans(actions: DataFrame) -> DataFrame:
    """Merge each team's overlapping boost windows, accepting actions that are less than an hour late."""
    boosts = assign_windows(
        actions.filter(all_not_null("team", "score")),
        "event_time",
        CustomWindows(boost_period),
    )
    return final_merged_windows(boosts, ["team"], HOUR, activity_measures())


def idle_alerts(actions: DataFrame) -> DataFrame:
    """Emit an alert when a user is inactive for 30 minutes, allowing actions to be up to ten minutes late.

    This is equivalent to the end of a session window with a 30-minute gap.
    """
    valid_actions = actions.filter(all_not_null("user_name"))
    measures = {"last_seen": greatest("event_time")}
    sessions = final_sessions(
        valid_actions,
        ["user_name"],
        "event_time",
        30 * MINUTE,
        10 * MINUTE + MICROSECOND,
        measures,
    )
    return sessions.select(
        "user_name", "last_seen", F.col("window_end").alias("alert_time")
    )


def reordered_actions(actions: DataFrame) -> StagedStream:
    """Buffer actions per user and hour, then emit them in event-time order with a running score on window expiry."""
    hourly_actions = assign_hourly_windows(
        select_non_null_actions(actions, "user_name", "event_time", also=["score"])
    ).drop(ARRIVAL)
    running_sums = {"release_position": F.lit(1), "running_score": "score"}
    ordered = release_in_order(
        hourly_actions, ["user_name"], ["event_time", "delivery_id"], running_sums
    )
    return ordered.then(
        lambda batch: batch.select(
            "delivery_id", "user_name", "window_start", *running_sums
        )
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return them with duplicate deliveries removed."""
    return replay_live_view(spark, data_dir, first_deliveries)


def stream_approx_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the approximate distinct user count per hour."""
    return replay_live_view(spark, data_dir, hourly_users)


def stream_daily_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return team activity per local calendar day."""
    return replay_live_view(spark, data_dir, daily_team_scores)


def stream_final_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the finalized user sessions."""
    return replay_live_view(spark, data_dir, play_sessions)


def stream_merged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return the finalized, merged boost windows."""
    return replay_live_view(spark, data_dir, boosted_spans)


def stream_idle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return all user inactivity alerts."""
    return replay_live_view(spark, data_dir, idle_alerts)


def stream_reorder_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and return them with their positions in the reorder buffer's output."""
    return replay_live_view(spark, data_dir, reordered_actions)


def run_stream_watermark_windows(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    disorder_minutes: int = 10,
    interval_seconds: float | None = None,
) -> Report:
    """Append sliding one-hour team totals using an event-time watermark, for sources without arrival times."""
    is_complete = all_not_null("team", "score", "event_time")
    watermark_delay = disorder_minutes * MINUTE
    shift = _SHIFT_YEARS // 400 * _DAYS_PER_400_YEARS * DAY
    actions = read_topic(
        spark,
        source,
        ACTION_SCHEMA,
        "event_time",
        watermark_delay,
        is_complete,
        clock_shift=shift,
    )
    totals = actions.groupBy(
        "team", F.window("event_time", "60 minutes", "15 minutes")
    ).agg(*complete_aggregates(activity_measures()))
    result = totals.select(
        "team",
        shift_time("window.start", -shift).alias("window_start"),
        *activity_measures(),
    )
    report = StreamRun(spark, checkpoint, seconds(interval_seconds)).to_table(
        result, output
    )
    year, _, rest = (report.get("watermark") or "0").partition("-")
    return {
        **report,
        "watermark": (
            f"{int(year) - _SHIFT_YEARS:04d}-{rest}"
            if int(year) >= _SHIFT_YEARS
            else None
        ),
    }


def stream_watermark_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions one arrival day at a time and return team totals per one-hour sliding window."""
    arrival_day = floor_div(F.unix_micros(ARRIVAL), micros(DAY))
    actions = select_non_null_actions(
        load(spark, data_dir, "game_actions"), "team", "score", "event_time"
    )
    return backfill(
        actions, run_stream_watermark_windows, arrival_day, settle_each_step=True
    )


def run_stream_windowed_join(
    spark: SparkSession,
    *,
    actions: str,
    posts: str,
    output: str,
    checkpoint: str,
    window_minutes: int = 10,
    lateness_minutes: int = 60,
    fanout: int = 4,
    interval_seconds: float | None = None,
) -> Report:
    """Join the action and post streams on user and event-time window, and append the matches to a table."""

    def assign_join_windows(stream: DataFrame) -> DataFrame:
        valid_rows = stream.filter(all_not_null("user_name"))
        windows = fixed_windows(window_minutes * MINUTE)
        return assign_open_windows(
            valid_rows, "event_time", windows, lateness_minutes * MINUTE
        ).drop("event_time", ARRIVAL)

    action_stream = assign_join_windows(
        read_topic(spark, actions, ACTION_SCHEMA).drop("action_id", "team")
    )
    post_stream = assign_join_windows(
        read_topic(spark, posts, POST_SCHEMA)
        .withColumnRenamed("author", "user_name")
        .drop("body")
    )
    joined = join_windows(action_stream, post_stream, ["user_name"], fanout)
    result = joined.select(
        "user_name", "window_start", "delivery_id", "post_id", "score"
    )
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_table(
        result, output
    )


def stream_windowed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived actions and posts and return them joined on user and ten-minute window."""
    scratch_dir = create_scratch_folder(spark, "join")
    paths = {
        name: f"{scratch_dir}/{name}"
        for name in ("actions", "posts", "output", "checkpoint")
    }
    actions = load(spark, data_dir, "game_actions")
    posts = load(spark, data_dir, "chat_posts").drop("body")
    for _ in replay_together({paths["actions"]: actions, paths["posts"]: posts}):
        run_stream_windowed_join(spark, **paths)
    return read_table(spark, paths["output"])


def run_stream_side_input(
    spark: SparkSession,
    *,
    posts: str,
    actions: str,
    output: str,
    checkpoint: str,
    window_minutes: int = 5,
    lateness_minutes: int = 60,
    lanes: int = 4,
    interval_seconds: float | None = None,
) -> Report:
    """Enrich each post with the total score of all players in its event-time window and append it to a table."""
    post_stream = read_topic(spark, posts, POST_SCHEMA).drop("body")
    side_input = select_non_null_actions(
        read_topic(spark, actions, ACTION_SCHEMA), "score", "event_time"
    )
    windows = fixed_windows(window_minutes * MINUTE)
    measures = {"window_score": sum_of("score")}
    enriched = with_side_aggregates(
        post_stream,
        side_input,
        "event_time",
        windows,
        measures,
        0,
        lateness_minutes * MINUTE,
        lanes,
    )
    result = enriched.select("post_id", "author", "window_start", "window_score")
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_table(
        result, output
    )


def stream_side_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived posts and actions and return each post with the total score of its five-minute window."""
    scratch_dir = create_scratch_folder(spark, "side")
    paths = {
        name: f"{scratch_dir}/{name}"
        for name in ("posts", "actions", "output", "checkpoint")
    }
    posts = load(spark, data_dir, "chat_posts").drop("body")
    for _ in replay_together(
        {paths["posts"]: posts, paths["actions"]: load(spark, data_dir, "game_actions")}
    ):
        run_stream_side_input(spark, **paths)
    return read_table(spark, paths["output"])
