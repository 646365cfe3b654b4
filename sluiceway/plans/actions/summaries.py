"""Aggregations over game actions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.numbers import INT_MAX, INT_MIN
from sluiceway.functions.times import HOUR, MINUTE, shift_time
from sluiceway.operators.aggregates import (
    Measure,
    all_true,
    any_true,
    combine_globally,
    combine_per_key,
    combine_per_key_and_overall,
    combine_values,
    compose_measures,
    greatest,
    greatest_by,
    group_by_key,
    least,
    mean,
    row_count,
    total,
    value_count,
)
from sluiceway.operators.assertions import assert_same_rows, diff_rows
from sluiceway.operators.metrics import Metrics, counter, distribution, gauge
from sluiceway.operators.sketches import estimate_distinct_count
from sluiceway.operators.windows import assign_windows, fixed_windows
from sluiceway.sources.tables import load, read_table

LARGE_PENALTY_THRESHOLD = -1_000


def score_summary(scope: str, score: Column) -> Measure:
    """Build a struct measure of a scope's count, sum, min, max and mean, using identity values for empty input."""
    measures = {
        "score_count": value_count(score),
        "score_sum": total(score),
        "score_min": least(score).or_else(INT_MAX),
        "score_max": greatest(score).or_else(INT_MIN),
        "score_mean": mean(score).or_else(math.nan),
    }

    def build_summary_struct(**results: Column) -> Column:
        return F.struct(
            F.lit(scope).alias("scope"),
            *(result.alias(name) for name, result in results.items()),
        )

    return compose_measures(measures, build_summary_struct)


def global_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row for all scores and one for large penalties, even if there are none."""
    score = F.col("score")
    scopes = {
        "all": score,
        "deep_penalties": F.when(score < LARGE_PENALTY_THRESHOLD, score),
    }
    measures = {scope: score_summary(scope, values) for scope, values in scopes.items()}
    return combine_globally(load(spark, data_dir, "game_actions"), measures).select(
        F.inline(F.array(*scopes))
    )


def team_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics per team in a single pass, using partial aggregation to handle hot keys."""
    measures = {
        "actions": row_count(),
        "score_count": value_count("score"),
        "score_sum": total("score"),
        "score_min": least("score"),
        "score_max": greatest("score"),
        "score_mean": mean("score"),
        "any_negative": any_true(F.col("score") < 0),
        "all_positive": all_true(F.col("score") > 0),
    }
    return combine_per_key(load(spark, data_dir, "game_actions"), ["team"], measures)


def latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest action per user and overall, breaking ties by latest arrival."""
    actions = load(spark, data_dir, "game_actions").filter(all_not_null("event_time"))
    latest = greatest_by(
        F.struct("team", "score", "event_time"),
        ["event_time", "arrival_time", "delivery_id"],
    )
    latest_actions = combine_per_key_and_overall(
        actions, ["user_name"], {"latest": latest}, "user"
    )
    return latest_actions.select("scope", "user_name", "latest.*")


def approx_unique_users(
    spark: SparkSession, data_dir: str, sample_size: int = 10_000
) -> DataFrame:
    """Estimate the number of distinct users and actions per team and overall."""
    measures = {
        "distinct_users": estimate_distinct_count("user_name", sample_size),
        "distinct_actions": estimate_distinct_count("action_id", sample_size),
    }
    return combine_per_key_and_overall(
        load(spark, data_dir, "game_actions"), ["team"], measures, "team"
    )


def group_scores_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's scores into an array per hour, and add the array's sum."""
    hourly = assign_windows(
        load(spark, data_dir, "game_actions"), "event_time", fixed_windows(HOUR)
    )
    grouped = group_by_key(hourly, ["user_name", "window_start"], "score", "scores")
    return grouped.withColumn(
        "total_score",
        combine_values("scores", F.lit(0).cast("long"), lambda acc, x: acc + x),
    )


def job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all actions to a no-op sink and return the observed counters, distribution and gauge as one row."""
    actions = load(spark, data_dir, "game_actions")
    metrics = Metrics()
    metric_exprs = [
        counter("rows_seen"),
        counter("rows_without_team", F.col("team").isNull()),
        *distribution("score", "score"),
        gauge("last_score", "score", ["arrival_time", "delivery_id"]),
    ]
    metrics.watch(actions, *metric_exprs).write.format("noop").mode("append").save()
    return spark.createDataFrame([metrics.report()], actions.agg(*metric_exprs).schema)


def assert_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions that were not delivered exactly once within two hours of their event time."""
    actions = load(spark, data_dir, "game_actions")
    compare_cols = ["action_id", "user_name", "team", "score"]
    on_time = actions.filter(
        F.col("arrival_time") < shift_time("event_time", 120 * MINUTE)
    )
    return diff_rows(
        actions.select(*compare_cols).distinct(), on_time.select(*compare_cols)
    )


def run_assert_contents(
    spark: SparkSession, *, expected: str, actual: str, within: str = "true"
) -> None:
    """Assert that two tables contain the same rows, optionally filtered by a SQL condition (e.g. to one window)."""
    assert_same_rows(
        read_table(spark, expected), read_table(spark, actual), F.expr(within)
    )
