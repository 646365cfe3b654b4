"""Tests for shuffles and edge cases in streaming hashtag rankings, using synthetic posts."""

import re
from datetime import UTC, datetime

import pytest

from sluiceway.functions.times import MINUTE
from sluiceway.plans.chat import hashtags
from sluiceway.sources.tables import read_table
from sluiceway.streaming.topics import publish
from tests.comparison import assert_rows_equal, get_physical_plan


@pytest.fixture
def trending(spark, tmp_path):
    """Publish batches of (body, arrival minute), restarting the job for each. Window ends are in epoch seconds."""
    paths = {name: f"{tmp_path}/{name}" for name in ("source", "output", "checkpoint")}

    def run(*batches):
        epoch = datetime.fromtimestamp(0, UTC)
        for posts in batches:
            rows = [
                (body, None if minute is None else epoch + minute * MINUTE)
                for body, minute in posts
            ]
            publish(
                spark.createDataFrame(rows, "body string, arrival_time timestamp"),
                paths["source"],
            )
            hashtags.run_stream_autocomplete(spark, **paths)
        return read_table(spark, paths["output"]).selectExpr(
            "prefix", "unix_seconds(window_end)", "tags"
        )

    return run


def test_rows_are_shuffled_by_prefix_only_once(trending, monkeypatch):
    original_fn, plans = hashtags.trending_changes, []

    def capture_plan(*args):
        df = original_fn(*args)
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(hashtags, "trending_changes", capture_plan)
    trending([("#ab #ac", 1), ("no tag", 60)])
    shuffle_keys = re.findall(r"Exchange \w+\((\w+)", plans[-1])
    assert [key for key in shuffle_keys if key != "word"] == ["prefix"]
    assert "Broadcast" not in plans[-1]


def test_duplicate_and_empty_posts_across_windows_and_restart(trending):
    first_batch = [
        ("#ab", 20),
        ("#ab", 20),
        (None, 21),
        ("", 21),
        ("#", 21),
        ("#ab", None),
        ("#a", 40),
        ("no tag", 45),
    ]
    expected = [
        ("a", 1205, "ab=2"),
        ("ab", 1205, "ab=2"),
        ("a", 2405, "ab=2 a=1"),
        ("a", 3005, "ab=1 a=1"),
        ("ab", 3005, "ab=1"),
        ("a", 4205, "ab=1"),
        ("a", 4805, ""),
        ("ab", 4805, ""),
    ]
    assert_rows_equal(trending(first_batch, [("#ab", 50), ("no tag", 200)]), expected)
