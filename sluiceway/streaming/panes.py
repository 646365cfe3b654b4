"""Windowed aggregates that report several times: early, on time and late."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.functions.numbers import floor_to
from sluiceway.functions.times import MICROSECOND, micros
from sluiceway.operators.user_code import Combiner
from sluiceway.operators.windows import WINDOW, Windows
from sluiceway.streaming.clock import ARRIVAL, DEADLINE, assign_open_windows
from sluiceway.streaming.folds import (
    AccumulatorLayout,
    AggregateLayout,
    NumericAggregate,
)
from sluiceway.streaming.state import (
    Reduce,
    Rows,
    StateUpdate,
    aggregate_batch,
    process_keyed,
    rank_within_keys,
)
from sluiceway.streaming.triggers import (
    NEVER,
    AfterCount,
    FiringPolicy,
    Moment,
    PendingPane,
)

EARLY, ON_TIME, LATE = "EARLY", "ON_TIME", "LATE"
_PANE_SCHEMA = "policy string, pane_index int, non_speculative_index int, timing string, fired_at long, is_last boolean"
_64_BIT_DTYPES = np.dtype(np.int64), np.dtype(np.float64)


def aggregate_panes(
    stream: DataFrame,
    keys: Sequence[str],
    folds: Mapping[str, NumericAggregate] | Mapping[str, Combiner],
    policies: Mapping[str, FiringPolicy],
    *,
    time: ColumnOrName | None = None,
    windows: Windows | None = None,
    tie_breaker: ColumnOrName | None = None,
    tick: timedelta = MICROSECOND,
) -> DataFrame:
    """One row per firing of each named policy, per key and window; one window over all time by default.

    Besides the keys and the window, a pane has:

    - ``policy``, ``pane_index`` from 0, ``is_first``, ``is_last`` and the clock's ``fired_at``;
    - ``timing``: EARLY before the window's end, ON_TIME for the first pane that covers all rows
      that came in time, else LATE; ``non_speculative_index`` counts those that aren't early;
    - ``pane_rows`` and ``pane_<fold>`` since the previous firing, for consumers that add panes up;
    - ``total_rows`` and ``total_<fold>`` so far, for those that keep the latest.

    Policies that count rows take simultaneous arrivals in the order of the integer ``tie_breaker``.
    For the others, every task first merges a key's arrivals of the same ``tick`` of the clock, so a
    hot key brings a row per tick, not per event, to the task that holds its state. Arrivals count as at
    the start of their tick, so only the default gives exact firing times.

    ``folds`` are either sums, minima and maxima, or any of the caller's mergeable combiners.
    """
    are_plain = all(isinstance(fold, NumericAggregate) for fold in folds.values())
    amounts, inputs = (AggregateLayout if are_plain else AccumulatorLayout).of(
        stream, folds
    )
    end = F.lit(NEVER)
    if windows is not None:
        stream = assign_open_windows(
            stream, time, windows, max(policy.lateness for policy in policies.values())
        )
        keys = [*keys, *WINDOW]
        end = F.unix_micros("window_end")
        if are_plain and not any(
            policy.conditions or policy.lateness for policy in policies.values()
        ):
            return _aggregate_single_panes(
                stream.select(*keys, DEADLINE, *inputs), keys, amounts, list(policies)
            )
    arrivals = stream.select(
        *keys,
        end.alias("_end"),
        floor_to(F.unix_micros(ARRIVAL), micros(tick)).alias("_at"),
        (F.lit(0) if tie_breaker is None else F.zeroifnull(tie_breaker)).alias("_tie"),
        *inputs,
    )
    advance = partial(advance_window, dict(policies), amounts)
    schema = f"{_PANE_SCHEMA}, {amounts.fields}"
    reduce = (
        _select_map_side_reducer(list(policies.values()), amounts)
        if are_plain
        else None
    )
    panes = process_keyed(
        arrivals, keys, ["_at", "_tie"], advance, schema, reduce=reduce, tick=tick
    )
    details = {
        "fired_at": F.timestamp_micros("fired_at"),
        "is_first": F.col("pane_index") == 0,
    }
    return amounts.with_nulls(panes).withColumns(details)


def _aggregate_single_panes(
    rows: DataFrame, keys: Sequence[str], amounts: AggregateLayout, policies: list[str]
) -> DataFrame:
    """A window that fires only at its end is a plain aggregate and needs no Python."""
    aggregates = {
        f"{scope}_{name}": F.call_function(kind, column)
        for scope in ("pane", "total")
        for name, kind, column in zip(amounts.names, amounts.kinds, amounts.columns)
    }
    panes = rows.groupBy(*keys, DEADLINE).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return amounts.with_nulls(panes).select(
        *keys,
        F.explode(F.lit(policies)).alias("policy"),
        *(F.lit(0).alias(index) for index in ("pane_index", "non_speculative_index")),
        F.lit(ON_TIME).alias("timing"),
        F.col("window_end").alias("fired_at"),
        F.lit(True).alias("is_last"),
        *aggregates,
        F.lit(True).alias("is_first"),
    )


def _select_map_side_reducer(
    policies: Sequence[FiringPolicy], amounts: AggregateLayout
) -> Reduce | None:
    """How a task can shrink its rows before the shuffle without changing any pane."""

    def first_rows(batch: pa.RecordBatch) -> pa.Table:
        ordered, ranks, _ = rank_within_keys(batch, ["_at", "_tie"])
        return ordered.filter(ranks < max(policy.until.rows for policy in policies))

    if not any(
        condition.counts_rows for policy in policies for condition in policy.conditions
    ):
        return partial(
            aggregate_batch,
            aggregates={"_tie": "min", **dict(zip(amounts.columns, amounts.kinds))},
        )
    return (
        first_rows
        if all(isinstance(policy.until, AfterCount) for policy in policies)
        else None
    )


def advance_window(
    policies: Mapping[str, FiringPolicy],
    amounts: AggregateLayout,
    state: tuple | None,
    rows: Rows | None,
    now: int,
) -> StateUpdate:
    """One turn of one key and window, for ``process_keyed``. Rows behind the clock count as arriving now."""
    end, clock, saved = state or (int(rows["_end"][0]), now, {})
    now = max(now, clock)
    times = []
    values = []
    if rows:
        times = _to_python_values(np.maximum(rows["_at"], now))
        values = [_to_python_values(rows[name]) for name in amounts.columns]
        now = times[-1]
    output, timers = [], []
    for name, policy in policies.items():
        history = (
            _WindowState(*saved[name])
            if name in saved
            else _WindowState(amounts.nothing, amounts.nothing)
        )
        panes = _PaneProcessor(policy, amounts, end, history, times, values)
        output += [(name, *pane) for pane in panes.up_to(now)]
        saved[name] = _get_window_state_fields(history)
        if panes.wake_at > now:
            timers.append(panes.wake_at)
    if not timers:
        return StateUpdate(None, output)
    return StateUpdate(
        (end, now, saved), output, min(timers) if min(timers) < NEVER else None
    )


def _to_python_values(column: np.ndarray) -> Sequence:
    """A column as Python values. Wide numbers stay in their array, so a hot key costs eight bytes a value."""
    return memoryview(column) if column.dtype in _64_BIT_DTYPES else column.tolist()


@dataclass(slots=True)
class _WindowState:
    """What a window remembers under one policy. A firing merges the ``pending`` amounts into the ``reported``."""

    reported: list
    pending: list
    first_arrival: int | None = None
    pending_since: int | None = None
    early_panes: int = 0
    late_panes: int = 0
    had_on_time: bool = False
    ended: bool = False
    closed: bool = False

    @property
    def rows(self) -> int:
        """How many rows the window has taken."""
        return self.reported[0] + self.pending[0]


_get_window_state_fields = attrgetter(*_WindowState.__slots__)


@dataclass
class _PaneProcessor:
    """Cuts a window's new arrivals into panes. It steps from firing to firing, not from row to row."""

    policy: FiringPolicy
    amounts: AggregateLayout | AccumulatorLayout
    end: int
    history: _WindowState
    times: Sequence[int]
    values: list[Sequence]
    taken: int = 0

    def __post_init__(self) -> None:
        self.expiry = self.wake_at = self.end + self.policy.lateness_micros

    def up_to(self, now: int) -> Iterator[tuple]:
        """The panes that fire until ``now``. Afterwards ``wake_at`` tells when the next one may."""
        history = self.history
        while not history.closed:
            bound = self.expiry if history.ended else self.end
            stop = bisect_left(self.times, bound, self.taken)
            (due, cut), is_last = self._next_firing(stop)
            while due < bound and due <= now:
                self._take(cut)
                yield self._fire(due, is_last)
                if is_last:
                    return
                (due, cut), is_last = self._next_firing(stop)
            self._take(stop)
            if bound > now:
                self.wake_at = min(due, bound)
                return
            yield from self._cross(bound)

    def _next_firing(self, stop: int) -> tuple[Moment, bool]:
        policy = self.policy
        history = self.history
        times = self.times
        taken = self.taken
        next_arrival = times[taken] if taken < stop else None
        regular = NEVER, stop
        condition, panes = (
            (policy.late, history.late_panes)
            if history.ended
            else (policy.early, history.early_panes)
        )
        since = next_arrival if history.pending_since is None else history.pending_since
        if condition is not None and since is not None:
            regular = condition.met_at(
                PendingPane(since, history.pending[0], panes, times, taken, stop)
            )
            if history.ended:
                regular = max(regular, (self.end, taken))
        if policy.until is not None:
            since = (
                next_arrival if history.first_arrival is None else history.first_arrival
            )
            if since is not None:
                final = policy.until.met_at(
                    PendingPane(since, history.rows, 0, times, taken, stop)
                )
                if final <= regular:
                    return final, True
        return regular, False

    def _take(self, cut: int) -> None:
        history = self.history
        start = self.taken
        if cut > start:
            history.pending = self.amounts.add(
                history.pending, [column[start:cut] for column in self.values]
            )
            if history.pending_since is None:
                history.pending_since = self.times[start]
            if history.first_arrival is None:
                history.first_arrival = self.times[start]
            self.taken = cut

    def _cross(self, bound: int) -> Iterator[tuple]:
        """Pass the window's end or its expiry, or both at once."""
        policy = self.policy
        history = self.history
        expires = bound == self.expiry
        on_time = policy.on_time and not history.ended
        closing = expires and (policy.always_close or history.pending_since is not None)
        if history.rows and (on_time or closing):
            yield self._fire(bound, expires)
        history.ended, history.closed = True, expires

    def _fire(self, time: int, is_last: bool) -> tuple:
        history = self.history
        settled = history.late_panes + history.had_on_time
        index = history.early_panes + settled
        if time < self.end:
            timing, settled = EARLY, -1
            history.early_panes += 1
        elif not history.ended or (
            history.pending_since is not None and history.pending_since < self.end
        ):
            timing, history.had_on_time = ON_TIME, True
        else:
            timing = LATE
            history.late_panes += 1
        added = self.amounts.results(history.pending)
        history.reported = self.amounts.merge(history.reported, history.pending)
        pane = (
            index,
            settled,
            timing,
            time,
            is_last,
            *added,
            *self.amounts.results(history.reported),
        )
        history.pending = self.amounts.nothing
        history.pending_since = None
        history.closed = is_last
        return pane
