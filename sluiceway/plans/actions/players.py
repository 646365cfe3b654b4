"""Joins and unions of player actions, posts and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.aggregates import combine_per_key
from sluiceway.operators.joins import (
    cogroup_single,
    anti_join,
    full_outer_join,
    inner_join,
)
from sluiceway.operators.rows import flatten, repartition_round_robin, union_all
from sluiceway.operators.sketches import ordered_quantiles
from sluiceway.plans.actions.windows import activity_measures
from sluiceway.sources.tables import load


def actions_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join actions to player profiles, returning one row per action and profile version."""
    actions = load(spark, data_dir, "game_actions").select(
        "user_name", "delivery_id", "score"
    )
    profiles = load(spark, data_dir, "player_profiles").select(
        "user_name", "tier", "updated_at"
    )
    return inner_join(actions, profiles, ["user_name"])


def posts_and_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join posts to their authors' profiles, filling in defaults for unmatched rows."""
    posts = load(spark, data_dir, "chat_posts").select(
        F.col("author").alias("user_name"), "post_id"
    )
    profiles = load(spark, data_dir, "player_profiles").select("user_name", "tier")
    return full_outer_join(
        posts, profiles, ["user_name"], {"post_id": -1}, {"tier": "none"}
    )


def totals_with_only_profile(
    spark: SparkSession, data_dir: str, robot_fanout: int = 16
) -> DataFrame:
    """Return each user's totals and profile tier. The tier is ``guest`` with no profile and null with several."""
    fanout = F.when(F.col("user_name").startswith("autoplay-"), robot_fanout).otherwise(
        1
    )
    inputs = {
        "totals": combine_per_key(
            load(spark, data_dir, "game_actions"),
            ["user_name"],
            activity_measures(),
            fanout,
        ),
        "profile": load(spark, data_dir, "player_profiles").select("user_name", "tier"),
    }
    defaults = {
        "totals": {"actions": 0, "total_score": 0},
        "profile": {"tier": "guest"},
    }
    players = cogroup_single(inputs, ["user_name"], defaults, strict=False)
    return players.select("user_name", "totals.*", "profile_status", "profile.tier")


def players_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``actions`` count of each user who has actions but no profile."""
    players = (
        load(spark, data_dir, "game_actions")
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    return anti_join(
        players.dropna(), load(spark, data_dir, "player_profiles"), ["user_name"]
    )


def name_quartiles_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five quartile boundaries of ``user_name`` over each team's actions."""
    return ordered_quantiles(
        load(spark, data_dir, "game_actions"), ["team"], "user_name", 5
    )


def children_of_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per child of active players aged 25 to 59 with 1 to 1,000,000 lifetime points."""
    age = F.col("age")
    points = F.col("lifetime_points")
    is_eligible = (
        F.col("is_active")
        & (age >= 25)
        & (age < 60)
        & (points > 0)
        & (points <= 1_000_000)
    )
    return flatten(
        load(spark, data_dir, "player_profiles").filter(is_eligible),
        "children",
        "child",
        ["user_name", "age"],
    )


def union_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all actions, posts and profile updates, and repartition the result evenly."""

    def load_activity(
        origin: str, table: str, user_col: str, time_col: str
    ) -> DataFrame:
        return (
            load(spark, data_dir, table)
            .select(F.lit(origin), user_col, time_col)
            .toDF("origin", "user_name", "occurred_at")
        )

    return repartition_round_robin(
        union_all(
            load_activity("action", "game_actions", "user_name", "event_time"),
            load_activity("post", "chat_posts", "author", "event_time"),
            load_activity("profile", "player_profiles", "user_name", "updated_at"),
        )
    )
