"""Tests for leaderboard trigger timing and state writes per micro-batch, using synthetic messages."""

from sluiceway.functions.times import MILLISECOND, MINUTE, SECOND
from sluiceway.plans.game.leaderboards import (
    run_leaderboard_teams,
    run_leaderboard_users,
)
from sluiceway.sources.tables import read_table
from sluiceway.streaming.topics import publish
from tests.comparison import assert_rows_equal
from tests.streaming.conftest import minute


def publish_and_run(spark, base_dir, job, *scores):
    """Publish (id, user, points, arrival) scores with event time at minute 0, run the job and return its output."""
    rows = [
        (msg_id, f"{user},red,{points},0", arrival, minute(0).isoformat())
        for msg_id, user, points, arrival in scores
    ]
    schema = "message_id long, line string, arrival_time timestamp, timestamp_ms string"
    publish(spark.createDataFrame(rows, schema).coalesce(2), f"{base_dir}/topic")
    job(
        spark,
        source=f"{base_dir}/topic",
        output=f"{base_dir}/output",
        checkpoint=f"{base_dir}/checkpoint",
    )
    return read_table(spark, f"{base_dir}/output")


def test_team_totals_fire_early_on_time_and_late_panes_at_exact_times(spark, tmp_path):
    first_ts = minute(1) + 9_250 * MILLISECOND
    late_ts = minute(70) + 1_500 * MILLISECOND
    scores = (
        (1, "a", 1, first_ts),
        (2, "b", 2, first_ts + 5 * MINUTE),
        (3, "a", 4, late_ts),
        (4, "a", 8, minute(181)),
    )
    df = publish_and_run(spark, tmp_path, run_leaderboard_teams, *scores).select(
        "timing", "fired_at", "total_score"
    )
    early_panes = [
        ("EARLY", first_ts + 5 * MINUTE, 1),
        ("EARLY", first_ts + 10 * MINUTE, 3),
    ]
    assert_rows_equal(
        df,
        [*early_panes, ("ON_TIME", minute(60), 3), ("LATE", late_ts + 10 * MINUTE, 7)],
    )


def test_user_totals_keep_out_of_order_scores_and_fire_ten_minutes_after_arrival(
    spark, tmp_path
):
    arrival = minute(600) + 9 * SECOND
    publish_and_run(spark, tmp_path, run_leaderboard_users, (1, "a", 1, arrival))
    delayed_scores = (
        (1, "a", 1, arrival),
        (2, "b", 2, arrival - 5 * MILLISECOND),
        (3, "c", 4, minute(1)),
    )
    df = publish_and_run(
        spark,
        tmp_path,
        run_leaderboard_users,
        *delayed_scores,
        (4, "d", 8, minute(611)),
    )
    assert_rows_equal(
        df.select("user_name", "total_score"), [("a", 1), ("b", 2), ("c", 4)]
    )
    assert_rows_equal(
        df.filter("user_name = 'a'").select("fired_at"), [(arrival + 10 * MINUTE,)]
    )


def test_micro_batch_writes_state_only_for_updated_keys(spark, tmp_path):
    def run_and_get_changelog_bytes(users):
        publish_and_run(
            spark,
            tmp_path,
            run_leaderboard_users,
            *((user, user, 1, minute(1)) for user in users),
        )
        return sum(log.stat().st_size for log in tmp_path.rglob("*.changelog"))

    large_batch_bytes = run_and_get_changelog_bytes(range(3_000))
    assert (
        run_and_get_changelog_bytes(range(3_000, 3_005)) - large_batch_bytes
        < large_batch_bytes / 10
    )
