"""Scalability tests for live views with high key cardinality or many values per key, using synthetic rows."""

import re
import time
from collections import Counter
from functools import partial
from random import Random

import numpy as np
import pytest

from sluiceway.plans.actions import live_panes, live_state
from sluiceway.plans.actions.feed import ACTION_SCHEMA, keep_view
from sluiceway.plans.chat import hashtags
from sluiceway.plans.game.leaderboards import run_leaderboard_users
from sluiceway.session import default_settings
from sluiceway.sources.tables import read_table
from sluiceway.streaming.state import BUCKETS_SETTING
from sluiceway.streaming.topics import publish
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.streaming.conftest import minute

BUCKETS = 3
NAMES = [f"name-{i}" for i in range(40)]


@pytest.fixture
def in_few_entries(spark, tmp_path):
    """Restart a job for each input batch and return its output. All keys must fit in ``BUCKETS`` state rows."""

    def run(job, schema, batches, entries_per_row=0):
        paths = {
            name: f"{tmp_path}/{name}" for name in ("source", "output", "checkpoint")
        }
        published_count = 0
        with default_settings(spark, {BUCKETS_SETTING: str(BUCKETS)}):
            for rows in batches:
                publish(
                    spark.createDataFrame(rows, schema).coalesce(1), paths["source"]
                )
                published_count += len(rows)
                assert (
                    job(spark, **paths)["state_rows"]
                    <= BUCKETS + entries_per_row * published_count
                )
        return read_table(spark, paths["output"])

    return run


@pytest.fixture
def played(in_few_entries):
    """Run a view on one batch per list of arrival minutes and return its output.

    Every user scores one point at each listed minute. By default, each user has their own team.
    """

    def run(view, *batch_minutes, team="{name}"):
        def make_actions(offset):
            return [
                (
                    100 * offset + i,
                    0,
                    name,
                    team.format(name=name, at=offset),
                    1,
                    minute(0),
                    minute(offset),
                )
                for i, name in enumerate(NAMES)
            ]

        batches = [
            [row for offset in minutes for row in make_actions(offset)]
            for minutes in batch_minutes
        ]
        return in_few_entries(partial(keep_view, view), ACTION_SCHEMA, batches)

    return run


def replicate_for_names(*rows):
    return [(name, *row) for name in NAMES for row in rows]


def test_score_mode_is_correct_after_every_pane():
    combiner = live_panes._SCORE_MODE_COMBINER
    rng = Random(3)
    acc, counts = combiner.create(), Counter()
    assert combiner.extract(acc) is None
    for _ in range(300):
        scores = rng.choices(range(-9, 9), k=rng.randint(1, 4))
        counts.update(scores)
        acc = combiner.merge(acc, combiner.add(combiner.create(), np.array(scores)))
        assert combiner.extract(acc) == min(
            counts, key=lambda score: (-counts[score], score)
        )


def test_score_mode_does_not_rescan_window_for_each_pane():
    combiner = live_panes._SCORE_MODE_COMBINER
    load_start = time.thread_time()
    acc = combiner.add(combiner.create(), np.arange(500_000))
    load_end = time.thread_time()
    for score in range(100):
        acc = combiner.merge(acc, combiner.add(combiner.create(), np.array([score])))
        assert combiner.extract(acc) == 0
    assert time.thread_time() - load_end < 5 * (load_end - load_start)


def test_highlights_with_many_teams(played):
    panes_df = played(live_panes.team_highlights, [1, 2], [70, 200])
    actual_df = panes_df.selectExpr(
        "team",
        "timing",
        "fired_at",
        "size(top_deliveries)",
        "commonest_score",
        "players",
    )
    expected = (
        ("EARLY", minute(6), 2, 1, 1),
        ("ON_TIME", minute(60), 2, 1, 1),
        ("LATE", minute(70), 3, 1, 1),
    )
    assert_rows_equal(actual_df, replicate_for_names(*expected))


def test_team_changes_with_many_users(played):
    df = played(live_state.team_changes, [1], [2, 3], team="{at}")
    assert_rows_equal(
        df.select("user_name", "previous_team", "team"),
        replicate_for_names(("1", "2"), ("2", "3")),
    )


def test_count_trigger_with_many_users(played):
    panes_df = played(live_panes.every_fifth_action, range(1, 8), range(8, 30))
    expected = replicate_for_names(*enumerate([5, 10, 15, 20, 23]))
    assert_rows_equal(panes_df.select("user_name", "pane_index", "actions"), expected)


def test_composite_triggers_with_many_teams(played):
    panes_df = played(live_panes.full_or_old_panes, [1, 2, 3], [4, 5, 6, 61])
    expected = replicate_for_names(
        ("any", 0, 2), ("any", 1, 2), ("any", 2, 2), ("all", 0, 5), ("all", 1, 1)
    )
    assert_rows_equal(
        panes_df.select("team", "policy", "pane_index", "actions"), expected
    )


def test_score_history_with_many_teams(played):
    df = played(live_panes.score_history, [1, 2], [70, 200])
    non_late = ("EARLY", minute(6), 2), ("ON_TIME", minute(60), 2)
    late = ("LATE", minute(80), 3), ("LATE", minute(180), 3)
    assert_rows_equal(
        df.select("team", "timing", "fired_at", "total_score"),
        replicate_for_names(*non_late, *late),
    )


def test_delivery_batches_with_many_teams(played):
    batches_df = played(live_state.delivery_batches, range(1, 8), [*range(8, 13), 200])
    expected = [
        (name, batch_index, [100 * offset + i for offset in minutes])
        for i, name in enumerate(NAMES)
        for batch_index, minutes in enumerate([range(1, 11), range(11, 13)])
    ]
    assert_rows_equal(
        batches_df.select("team", "batch_index", "delivery_ids"), expected
    )


def test_session_history_with_many_users(played):
    panes_df = played(live_panes.session_history, [1, 2], [20, 200])
    expected = replicate_for_names(
        ("ON_TIME", False, 2), ("LATE", False, 3), ("LATE", True, 3)
    )
    assert_rows_equal(
        panes_df.select("user_name", "timing", "is_last", "total_score"), expected
    )


def test_leaderboard_with_many_users(in_few_entries):
    schema = "message_id long, line string, arrival_time timestamp, timestamp_ms string"
    batches = [
        [
            (100 * offset + i, f"{name},red,1,0", minute(offset), "0")
            for offset in minutes
            for i, name in enumerate(NAMES)
        ]
        for minutes in ([1, 2], [20, 40])
    ]
    # Deduplication adds one state row per message ID, which never passes through Python.
    leaderboard_df = in_few_entries(
        run_leaderboard_users, schema, batches, entries_per_row=1
    )
    expected = replicate_for_names((minute(11), 2), (minute(30), 3))
    assert_rows_equal(
        leaderboard_df.select("user_name", "fired_at", "total_score"), expected
    )


def test_increasing_trigger_delays_with_many_teams(played):
    panes_df = played(live_panes.slowing_panes, [1, 3], [9, 61])
    expected = replicate_for_names(
        (minute(2), 1), (minute(8), 2), (minute(15), 3), (minute(60), 3)
    )
    assert_rows_equal(panes_df.select("team", "fired_at", "total_score"), expected)


def test_shuffle_partitions_scale_with_hashtag_count(spark, tmp_path, monkeypatch):
    original_fn = hashtags.trending_changes
    partition_counts = []

    def capture_partition_counts(*args):
        df = original_fn(*args)
        partition_counts.extend(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*?, (\d+)\), ENSURE", get_physical_plan(df)
                ),
            )
        )
        return df

    monkeypatch.setattr(hashtags, "trending_changes", capture_partition_counts)
    paths = {name: f"{tmp_path}/{name}" for name in ("source", "output", "checkpoint")}
    posts = [*((f"#{i}", minute(0)) for i in range(10, 100)), ("no tag", minute(60))]
    publish(
        spark.createDataFrame(posts, "body string, arrival_time timestamp"),
        paths["source"],
    )
    hashtags.run_stream_autocomplete(spark, **paths, changes_per_task=18)
    assert max(partition_counts) == 20
    assert read_table(spark, paths["output"]).count() == 2 * (90 + 9)
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
