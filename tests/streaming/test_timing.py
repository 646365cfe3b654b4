"""Tests for output timing and state eviction. Result values are compared against SQL elsewhere."""

import pytest

from sluiceway.functions.times import HOUR, MINUTE, shift_time
from sluiceway.operators.aggregates import total
from sluiceway.operators.windows import fixed_windows
from sluiceway.streaming import running
from sluiceway.streaming.clock import assign_open_windows
from sluiceway.streaming.folds import max_of, min_of, sum_of
from sluiceway.streaming.panes import aggregate_panes
from sluiceway.streaming.running import group_into_batches, with_running_members
from sluiceway.streaming.session_panes import SessionPolicy, aggregate_session_panes
from sluiceway.streaming.state import StateUpdate, process_keyed
from sluiceway.streaming.topics import deduplicate_messages
from sluiceway.streaming.triggers import AfterDelay, FiringPolicy

SCORE_AGGREGATIONS = {
    "score": sum_of("score"),
    "best": max_of("score"),
    "worst": min_of("score"),
}


def hours(stream):
    return assign_open_windows(stream, "event_time", fixed_windows(HOUR), 10 * MINUTE)


def test_deduplication_keeps_new_late_rows_and_drops_late_duplicates(script):
    stream = script(lambda df: deduplicate_messages(df, "id"), "id")
    assert stream.send((1, "a", 0, 0, 1), (1, "a", 0, 0, 1), (2, "a", 0, 0, 500)) == [
        (1,),
        (2,),
    ]
    assert stream.send(
        (1, "a", 0, 0, 1), (2, "a", 0, 0, 500), (3, "a", 0, 0, 500), (4, "a", 0, 0, 2)
    ) == [(3,), (4,)]
    assert (stream.report["late_rows_dropped"], stream.report["watermark"]) == (
        0,
        "2024-03-09T08:19:50.000Z",
    )


def test_deduplication_drops_duplicates_after_state_eviction(script):
    stream = script(
        lambda df: deduplicate_messages(df, "id", shift_time("event_time", HOUR)), "id"
    )
    assert stream.send((1, "a", 0, 0, 1), (2, "a", 0, 500, 500)) == [(1,), (2,)]
    assert stream.send((1, "a", 0, 0, 1), (3, "a", 0, 450, 450)) == [(3,)]
    assert stream.report["state_rows"] == 2


def test_full_batches_are_emitted_before_window_closes(script):
    stream = script(
        lambda df: group_into_batches(hours(df), ["key"], "id", "id", 2),
        "string(members)",
    )
    assert stream.send((1, "a", 0, 1, 1), (2, "a", 0, 1, 1), (3, "a", 0, 1, 2)) == [
        ("[1, 2]",)
    ]
    assert stream.send((4, "a", 0, 1, 3), (5, "b", 0, 1, 3)) == [("[3, 4]",)]
    assert stream.wait_until(71) == [("[5]",)]
    assert stream.report["state_rows"] == 0


def test_running_members_state_persists_across_batches_until_window_expires(script):
    stream = script(
        lambda df: with_running_members(hours(df), [], "key", "id", {"own": "score"}),
        "members",
        "own",
    )
    assert stream.send((1, "a", 1, 1, 1), (2, "b", 2, 1, 1)) == [(1, 1), (2, 2)]
    assert stream.send((3, "a", 4, 1, 2), (4, "c", 8, 1, 71)) == [(2, 5)]
    assert stream.report["state_rows"] == 0


def test_running_members_derives_max_key_rows_from_state(script, monkeypatch):
    original_running_sums = running.with_running_sums
    key_sizes = []

    def spy_running_sums(df, keys, *args, **kwargs):
        if counts := [row["count"] for row in df.groupBy(*keys).count().collect()]:
            key_sizes.append((max(counts), kwargs.get("max_key_rows")))
        return original_running_sums(df, keys, *args, **kwargs)

    monkeypatch.setattr(running, "with_running_sums", spy_running_sums)
    stream = script(
        lambda df: with_running_members(hours(df), [], "key", "id", {"own": "score"}),
        "id",
    )
    stream.send((1, "a", 1, 200, 200), (2, "a", 1, 200, 200), (3, "b", 1, 200, 200))
    assert stream.report["input_rows"] <= 3 * 3
    late_rows = [(row_id, "a", 1, 1, 1) for row_id in range(10, 20)]
    assert stream.send((4, "c", 1, 201, 201), *late_rows) == [(4,)]
    assert key_sizes == [(3, 3), (4, 4), (2, 2), (2, 5)]


@pytest.mark.parametrize("scope", [hours, lambda df: df], ids=["hourly", "all-time"])
def test_running_members_preserves_null_members_null_scores_and_duplicates(
    script, scope
):
    output_columns = "id", "is_new", "members", "own"
    stream = script(
        lambda df: with_running_members(scope(df), [], "key", "id", {"own": "score"}),
        *output_columns,
    )
    first_output = stream.send(
        (1, None, 3, 1, 1), (2, "", None, 1, 2), (3, "a", 2, 1, 3), (3, "a", 2, 1, 3)
    )
    assert first_output == [
        (1, True, 1, 3),
        (2, True, 2, 0),
        (3, False, 3, 4),
        (3, True, 3, 2),
    ]
    assert stream.send((4, None, 4, 1, 4)) == [(4, False, 3, 7)]


def test_panes_fire_as_clock_advances(script):
    policies = {
        "live": FiringPolicy(
            AfterDelay(5 * MINUTE), AfterDelay(10 * MINUTE), lateness=HOUR
        )
    }

    def build_panes(df):
        windows = fixed_windows(20 * MINUTE)
        return aggregate_panes(
            df,
            ["key"],
            SCORE_AGGREGATIONS,
            policies,
            time="event_time",
            windows=windows,
        )

    stream = script(build_panes, "key", "timing", "pane_score", "total_score")
    assert stream.send(
        (1, "blue", 3, 0, 0), (2, "blue", 2, 1, 4), (3, "red", 5, 1, 6)
    ) == [("blue", "EARLY", 5, 5)]
    assert stream.wait_until(21) == [
        ("blue", "ON_TIME", 0, 5),
        ("red", "EARLY", 5, 5),
        ("red", "ON_TIME", 0, 5),
    ]
    assert stream.send((4, "red", 9, 2, 79), (5, "red", 100, 2, 81)) == [
        ("red", "LATE", 9, 14)
    ]
    assert stream.send((6, "red", 100, 2, 10)) == []
    assert stream.report["state_rows"] == 0


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (FiringPolicy(), [("ON_TIME", 4, 9, -2)]),
        (
            FiringPolicy(AfterDelay(5 * MINUTE)),
            [("EARLY", 1, 3, -2), ("EARLY", 3, 9, -2), ("ON_TIME", 0, None, -2)],
        ),
    ],
    ids=["once", "early"],
)
def test_pane_min_and_max_ignore_nulls(script, policy, expected):
    def build_panes(df):
        windows = fixed_windows(HOUR)
        return aggregate_panes(
            df,
            ["key"],
            SCORE_AGGREGATIONS,
            {"only": policy},
            time="event_time",
            windows=windows,
        )

    rows = [
        (1, "a", 9, 0, 0),
        (2, "a", None, 0, 0),
        (3, "a", -2, 0, 1),
        (4, "a", 3, 0, 30),
        (5, "a", 99, 0, 61),
    ]
    assert (
        script(build_panes, "timing", "pane_rows", "pane_best", "total_worst").send(
            *rows
        )
        == expected
    )


def test_late_row_merges_already_fired_sessions(script):
    policy = SessionPolicy(5 * MINUTE, HOUR, late=AfterDelay(MINUTE))

    def build_panes(df):
        return aggregate_session_panes(
            df, ["key"], "event_time", SCORE_AGGREGATIONS, policy
        )

    stream = script(
        build_panes, "timing", "pane_score", "total_score", "supersedes", "is_last"
    )
    assert stream.send((1, "a", 1, 0, 0), (2, "a", 2, 8, 8)) == [
        ("ON_TIME", 1, 1, 0, False)
    ]
    assert stream.send((3, "a", 4, 4, 30)) == [("ON_TIME", 2, 2, 0, False)]
    assert stream.wait_until(79) == [("LATE", 0, 7, 1, True), ("LATE", 4, 7, 2, False)]
    assert stream.report["state_rows"] == 0


def test_process_keyed_supports_custom_state_and_timer(script):
    def count_distinct_scores(state, rows, now):
        if rows is None:
            return StateUpdate(None, [(len(state), 2**62 + 1)])
        return StateUpdate(
            (state or set()) | set(rows["score"].tolist()),
            wake_at=int(rows["at"][-1]) + 60_000_000,
        )

    def summarize_scores(df):
        scores_df = df.selectExpr("key", "score", "unix_micros(arrival_time) AS at")
        return process_keyed(
            scores_df, ["key"], ["at"], count_distinct_scores, "scores int, exact long"
        )

    stream = script(summarize_scores, "key", "scores", "exact")
    assert stream.send((1, None, 7, 0, 0), (2, None, 8, 0, 0.5)) == []
    assert stream.send((3, None, 7, 0, 1), (4, "other", 1, 0, 3)) == [
        (None, 2, 2**62 + 1)
    ]
