"""Tests for the Python overhead of per-key state updates, using synthetic rows.

Calls are counted because timings vary by machine.
"""

import sys

import numpy as np

from sluiceway.functions.times import HOUR, MINUTE, micros
from sluiceway.streaming import running, triggers
from sluiceway.streaming.folds import AggregateLayout
from sluiceway.streaming.panes import advance_window
from sluiceway.streaming.session_panes import SessionPolicy, advance_sessions
from sluiceway.streaming.triggers import (
    AfterCount,
    AfterDelay,
    AnyOf,
    FiringPolicy,
    InOrder,
)

ROW_COUNT = AggregateLayout(["rows"], ["sum"], ["long"])


def make_evenly_spaced_rows(num_rows):
    timestamps = np.arange(num_rows) * micros(HOUR) // num_rows
    return {
        "_at": timestamps,
        "_end": np.full(num_rows, micros(HOUR)),
        "_amount_rows": np.ones(num_rows, np.int64),
    }


def run_with_call_count(func, *args):
    """Run a function and return its result and the number of Python function calls made."""
    events, previous_profiler = [], sys.getprofile()
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        result = func(*args)
    finally:
        sys.setprofile(previous_profiler)
    return result, events.count("call")


def test_composite_trigger_uses_bounded_calls_per_pane():
    policies = {
        "any": FiringPolicy(
            early=AnyOf(AfterCount(5), AfterDelay(2 * MINUTE)), on_time=False
        )
    }
    update, calls = run_with_call_count(
        advance_window, policies, ROW_COUNT, None, make_evenly_spaced_rows(5_000), 0
    )
    assert [pane[-2:] for pane in update.output] == [
        (5, total) for total in range(5, 5_001, 5)
    ]
    assert calls < 18 * len(update.output)


def test_aggregate_kinds_are_not_looked_up_per_pane():
    lookups = []

    class KindSpy(str):
        def __hash__(self):
            lookups.append(self)
            return super().__hash__()

    layout = AggregateLayout(
        ["rows", "low", "high"],
        [KindSpy("sum"), KindSpy("min"), KindSpy("max")],
        ["long"] * 3,
    )
    rows = make_evenly_spaced_rows(60) | {
        "_amount_low": np.arange(60),
        "_amount_high": np.arange(60),
    }
    policies = {
        "history": FiringPolicy(
            early=AfterDelay(5 * MINUTE), lateness=2 * HOUR, always_close=True
        )
    }
    early_update = advance_window(policies, layout, None, rows, 0)
    final_update = advance_window(
        policies, layout, early_update.state, None, micros(3 * HOUR)
    )
    assert [pane[-6:] for pane in early_update.output] == [
        (5, n - 5, n - 1, n, 0, n - 1) for n in range(5, 60, 5)
    ]
    assert [(pane[3], *pane[-3:]) for pane in final_update.output] == [
        ("ON_TIME", 60, 0, 59),
        ("LATE", 60, 0, 59),
    ]
    assert len(lookups) <= 3 * len(layout.kinds)


def test_id_batches_are_buffered_without_serializing_rows(script, monkeypatch):
    original_pack, pack_calls = running.pack, []
    monkeypatch.setattr(
        running, "pack", lambda row: pack_calls.append(row) or original_pack(row)
    )

    def build_batches(df):
        return running.group_into_batches(
            df.select("key", "id", "arrival_time"), ["key"], "id", "id", 3
        )

    stream = script(
        build_batches, "batch_index", "members[0]", "members[1]", "members[2]"
    )
    large_id = 2**62 + 1
    assert stream.send((large_id + 2, "a", 0, 0, 1), (large_id, "a", 0, 0, 2)) == []
    assert stream.send((-1, "a", 0, 0, 3), (7, "a", 0, 0, 3)) == [
        (0, large_id + 2, large_id, -1)
    ]
    assert not pack_calls


def test_session_assignment_uses_bounded_calls_per_row():
    policy = SessionPolicy(10 * MINUTE, HOUR, early=AfterDelay(5 * MINUTE))
    rows = make_evenly_spaced_rows(600)
    rows |= {"_first": rows["_at"], "_last": rows["_at"]}
    update, calls = run_with_call_count(
        advance_sessions, policy, ROW_COUNT, None, rows, 0
    )
    assert [pane[-2:] for pane in update.output] == [
        (50, total) for total in range(50, 600, 50)
    ]
    assert calls < 10 * 600


def test_delays_are_converted_once_for_all_keys(monkeypatch):
    conversions = []
    monkeypatch.setattr(
        triggers,
        "micros",
        lambda duration: conversions.append(duration) or micros(duration),
    )
    backoff_trigger = InOrder(
        AfterDelay(MINUTE), AfterDelay(5 * MINUTE, aligned_to=15 * MINUTE)
    )
    policies = {"slowing": FiringPolicy(early=backoff_trigger)}
    for _ in range(20):
        update = advance_window(
            policies, ROW_COUNT, None, make_evenly_spaced_rows(60), 0
        )
        assert [pane[4] for pane in update.output] == [
            micros(minutes * MINUTE) for minutes in (1, 15, 30, 45)
        ]
    assert len(conversions) <= 5
