"""Deduplication, ranking, sampling and routing of game actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.times import HOUR, MINUTE, shift_time
from sluiceway.operators import ordering, ranking
from sluiceway.operators.aggregates import distinct_by
from sluiceway.operators.rows import (
    TaggedOutputs,
    partition,
    reassign_timestamps,
    route,
)
from sluiceway.operators.windows import fixed_windows
from sluiceway.sources.tables import load


def distinct_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries by ``action_id``."""
    columns = ["action_id", "delivery_id", "user_name", "team", "score", "event_time"]
    return distinct_by(
        load(spark, data_dir, "game_actions").select(*columns), ["action_id"]
    )


def top_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five highest and five lowest scores."""
    scored = load(spark, data_dir, "game_actions").filter(all_not_null("score"))
    ranked = ranking.top_and_bottom(scored, ["team"], ["score", "delivery_id"], 5)
    return ranked.select("team", "side", "place", "delivery_id", "user_name", "score")


def sort_values_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers within each team, ordered by user name. Supports teams too large for one task."""
    actions = load(spark, data_dir, "game_actions").select(
        "delivery_id", "team", "user_name"
    )
    return ordering.with_row_number(
        actions, ["team"], ["user_name", "delivery_id"], "sort_position"
    )


def group_into_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each team's deliveries into batches of 100, e.g. for bulk calls to an external system."""
    actions = load(spark, data_dir, "game_actions").select("team", "delivery_id")
    batches = ordering.group_into_batches(
        actions, ["team"], ["delivery_id"], "delivery_id", 100
    )
    return batches.withColumnRenamed("members", "delivery_ids")


def sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 1,000 actions."""
    sampled = ranking.sample_fixed_size(
        load(spark, data_dir, "game_actions"), [], 1_000, ["delivery_id"]
    )
    return sampled.select("slot", "delivery_id", "team", "score")


def sample_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of ten actions per team."""
    sampled = ranking.sample_fixed_size(
        load(spark, data_dir, "game_actions"), ["team"], 10, ["delivery_id"]
    )
    return sampled.select("team", "slot", "delivery_id", "score")


def sample_by_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions for a deterministic sample of about 10% of users."""
    sampled = load(spark, data_dir, "game_actions").filter(
        ranking.key_in_sample("user_name", 0.1)
    )
    return sampled.select("delivery_id", "user_name", "score", "event_time")


def split_by_score_band(actions: DataFrame) -> TaggedOutputs:
    """Split actions into five outputs by score: below 5, [5, 10), [10, 15), 15 or more, and null."""
    score = F.col("score")
    band = (
        F.when(score < 5, 0)
        .when(score < 10, 1)
        .when(score < 15, 2)
        .when(score.isNotNull(), 3)
        .otherwise(4)
    )
    return partition(actions, 5, band)


def partition_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each action with the index of its score band."""
    return split_by_score_band(
        load(spark, data_dir, "game_actions").select("delivery_id", "score")
    ).together


def suspicious_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route suspicious actions to queues. An action can match several queues, and most match none."""
    queue_conditions = {
        "penalty": F.col("score") < 0,
        "incomplete": ~all_not_null("user_name", "team", "score", "event_time"),
        "overdue": F.col("arrival_time") >= shift_time("event_time", HOUR),
        "from_the_future": F.col("arrival_time") < F.col("event_time"),
    }
    return route(
        load(spark, data_dir, "game_actions"), queue_conditions, "queue"
    ).together.select("queue", "delivery_id")


def restamp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign timestamps from arrival time to event time, returning each action's status and hourly window."""
    reassigned = reassign_timestamps(
        load(spark, data_dir, "game_actions"),
        "arrival_time",
        "event_time",
        10 * MINUTE,
        strict=False,
    )
    start = fixed_windows(HOUR).latest_start(F.col("new_time"))
    return reassigned.select(
        "delivery_id",
        "status",
        "new_time",
        start.alias("window_start"),
        shift_time(start, HOUR).alias("window_end"),
    )
