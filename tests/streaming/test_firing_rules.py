"""Test trigger logic in isolation against a reference model that advances the clock one tick at a time."""

from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.functions.times import MICROSECOND, ZERO_DURATION, micros
from sluiceway.streaming.folds import AggregateLayout
from sluiceway.streaming.panes import advance_window
from sluiceway.streaming.session_panes import SessionPolicy, advance_sessions
from sluiceway.streaming.triggers import (
    AfterCount,
    AfterDelay,
    AllOf,
    AnyOf,
    FiringPolicy,
    InOrder,
)

END, FOREVER = 20, 1_000
ROW_COUNT = AggregateLayout(["rows"], ["sum"], ["long"])


def spans(min_micros, max_micros):
    return st.integers(min_micros, max_micros).map(lambda count: count * MICROSECOND)


def combined(parts):
    return st.one_of(
        st.builds(combinator, parts, parts) for combinator in (AnyOf, AllOf, InOrder)
    )


DELAYS = st.builds(AfterDelay, spans(1, 8), spans(1, 3))
TRIGGER_CONDITIONS = st.none() | st.recursive(
    st.builds(AfterCount, st.integers(1, 4)) | DELAYS, combined, max_leaves=4
)
FIRING_POLICIES = st.builds(
    FiringPolicy,
    TRIGGER_CONDITIONS,
    TRIGGER_CONDITIONS,
    st.booleans(),
    spans(0, 15),
    TRIGGER_CONDITIONS,
    st.booleans(),
)
SESSION_POLICIES = st.builds(
    SessionPolicy, spans(1, 6), spans(0, 20), st.none() | DELAYS, st.none() | DELAYS
)
ARRIVAL_TIMES = st.lists(st.integers(1, 40), max_size=25).map(sorted)
BATCH_BOUNDARIES = st.lists(st.integers(0, 25), max_size=4)


def is_condition_met(condition, arrival_times, now, prior_pane_count):
    match condition:
        case _ if not arrival_times or condition is None:
            return False
        case AfterCount():
            return len(arrival_times) >= condition.rows
        case AfterDelay():
            delay_end = arrival_times[0] + micros(condition.delay)
            return any(
                time % micros(condition.aligned_to) == 0
                for time in range(delay_end, now + 1)
            )
    results = [
        is_condition_met(child, arrival_times, now, prior_pane_count)
        for child in condition.conditions
    ]
    return {
        AnyOf: any(results),
        AllOf: all(results),
        InOrder: results[min(prior_pane_count, len(results) - 1)],
    }[type(condition)]


def compute_expected_firings(policy, arrival_times):
    """Return (timing, firing time, is_last, pane row count, total row count) for each expected firing."""
    expiry, seen, pending, panes = END + micros(policy.lateness), [], [], []

    def emit_pane(now, is_last, at_window_end=False):
        timing = (
            "EARLY"
            if now < END
            else (
                "ON_TIME" if at_window_end or (pending and pending[0] < END) else "LATE"
            )
        )
        panes.append((timing, now, is_last, len(pending), len(seen)))
        pending.clear()

    for now in range(expiry + 1):
        needs_final_pane = now == expiry and (pending or policy.always_close)
        if seen and (needs_final_pane or (now == END and policy.on_time)):
            emit_pane(now, now == expiry, now == END)
        for new_arrivals in (
            [[]] + [[now]] * arrival_times.count(now) if now < expiry else []
        ):
            seen += new_arrivals
            pending += new_arrivals
            if is_condition_met(policy.until, seen, now, 0):
                emit_pane(now, True)
                return panes
            timing, condition = (
                ("EARLY", policy.early) if now < END else ("LATE", policy.late)
            )
            if is_condition_met(
                condition, pending, now, sum(pane[0] == timing for pane in panes)
            ):
                emit_pane(now, False)
    return panes


def run_in_batches(update_state, columns, batch_boundaries):
    """Process the rows in batches, firing the key's timer whenever it is due, and return all output."""
    state, next_timer, now, output = None, None, 0, []
    for start, stop in pairwise([0, *sorted(batch_boundaries), FOREVER]):
        batch = {name: np.array(values[start:stop]) for name, values in columns.items()}
        if len(batch["_at"]):
            state, emitted, next_timer = update_state(state, batch, now)
            output += emitted
            now = int(batch["_at"][-1]) - 1
        now = FOREVER if stop == FOREVER else now
        if next_timer is not None and next_timer <= now:
            state, emitted, next_timer = update_state(state, None, now)
            output += emitted
    assert state is None
    return output


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(FIRING_POLICIES, ARRIVAL_TIMES, BATCH_BOUNDARIES)
def test_panes_match_reference_model_regardless_of_batching(
    policy, arrival_times, batch_boundaries
):
    columns = {
        "_at": arrival_times,
        "_end": [END] * len(arrival_times),
        "_amount_rows": [1] * len(arrival_times),
    }
    panes = run_in_batches(
        partial(advance_window, {"policy": policy}, ROW_COUNT),
        columns,
        batch_boundaries,
    )
    assert [pane[3:] for pane in panes] == compute_expected_firings(
        policy, arrival_times
    )
    assert [pane[1] for pane in panes] == list(range(len(panes)))
    non_early_indices = [pane[2] for pane in panes if pane[3] != "EARLY"]
    assert non_early_indices == list(range(len(non_early_indices)))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(SESSION_POLICIES, ARRIVAL_TIMES, BATCH_BOUNDARIES, st.data())
def test_session_pane_totals_are_correct_regardless_of_batching(
    policy, arrival_times, batch_boundaries, data
):
    event_times = [
        arrival - data.draw(st.integers(-3, 25)) for arrival in arrival_times
    ]
    columns = {
        "_at": arrival_times,
        "_first": event_times,
        "_last": event_times,
        "_amount_rows": [1] * len(event_times),
    }
    unbatched, batched = (
        run_in_batches(
            partial(advance_sessions, policy, ROW_COUNT), columns, boundaries
        )
        for boundaries in ([], batch_boundaries)
    )
    assert sorted(unbatched) == sorted(batched)

    gap, expected_sessions = micros(policy.gap), []
    for event_time in sorted(
        e
        for e, arrival in zip(event_times, arrival_times)
        if arrival < e + gap + micros(policy.lateness)
    ):
        start, _, row_count = (
            expected_sessions.pop()
            if expected_sessions and event_time < expected_sessions[-1][1]
            else (event_time, None, 0)
        )
        expected_sessions.append((start, event_time + gap, row_count + 1))
    assert (
        sorted((pane[0], pane[1], pane[-1]) for pane in unbatched if pane[5])
        == expected_sessions
    )
    assert sum(pane[-2] for pane in unbatched) == sum(
        row_count for *_, row_count in expected_sessions
    )


@pytest.mark.parametrize(
    "build", [lambda: AfterCount(0), lambda: AfterDelay(ZERO_DURATION), AnyOf]
)
def test_rejects_always_true_conditions(build):
    with pytest.raises(ValueError):
        build()
