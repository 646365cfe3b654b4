"""Session windows with early and late firings, where late rows may merge sessions that have already fired."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, partial
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.functions.numbers import floor_to
from sluiceway.functions.times import ZERO_DURATION, SECOND, micros, shift_time
from sluiceway.streaming.clock import ARRIVAL, drop_expired_rows
from sluiceway.streaming.folds import AggregateLayout, NumericAggregate
from sluiceway.streaming.panes import EARLY, LATE, ON_TIME
from sluiceway.streaming.state import Rows, StateUpdate, aggregate_batch, process_keyed
from sluiceway.streaming.triggers import NEVER, AfterDelay

_PANE_SCHEMA = (
    "window_start long, window_end long, pane_index int, timing string, fired_at long, is_last boolean, "
    "supersedes int"
)


@dataclass(frozen=True)
class SessionPolicy:
    """When a session fires: ``early`` after new rows, at its end, ``late`` after new rows, and on expiry.

    Rows expire ``gap + lateness`` after their event time, so no row can join a session once that much
    time has passed since its end. The clock advances in steps of ``tick``, which lets every task
    pre-aggregate a hot key to a few rows per tick before the shuffle.
    """

    gap: timedelta
    lateness: timedelta = ZERO_DURATION
    early: AfterDelay | None = None
    late: AfterDelay | None = None
    tick: timedelta = SECOND

    @cached_property
    def horizon(self) -> int:
        """How long after its event time a row is still accepted, in microseconds."""
        return micros(self.gap + self.lateness)


def aggregate_session_panes(
    stream: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    aggregates: Mapping[str, NumericAggregate],
    policy: SessionPolicy,
) -> DataFrame:
    """Return one row per session firing, with its bounds at that time and the aggregates of ``aggregate_panes``.

    A merged session inherits the totals, pending rows and highest pane index of the sessions it merges.
    ``supersedes`` is the number of earlier panes whose totals this one replaces: those with the same key
    that lie within its bounds. The panes marked ``is_last`` are the final sessions.
    """
    layout, input_cols = AggregateLayout.of(stream, aggregates)
    event_micros = F.unix_micros(time_col)
    arrivals = drop_expired_rows(
        stream, shift_time(time_col, policy.gap + policy.lateness)
    ).select(
        *keys,
        floor_to(F.unix_micros(ARRIVAL), micros(policy.tick)).alias("_at"),
        floor_to(event_micros, micros(policy.gap)).alias("_tile"),
        event_micros.alias("_first"),
        event_micros.alias("_last"),
        *input_cols,
    )
    update_fn = partial(advance_sessions, policy, layout)
    schema = f"{_PANE_SCHEMA}, {layout.fields}"
    partial_aggregates = {
        "_first": "min",
        "_last": "max",
        **dict(zip(layout.columns, layout.kinds)),
    }
    pre_aggregate = partial(aggregate_batch, aggregates=partial_aggregates)
    panes = process_keyed(
        arrivals,
        keys,
        ["_at"],
        update_fn,
        schema,
        reduce=pre_aggregate,
        tick=policy.tick,
    )
    timestamp_cols = {
        name: F.timestamp_micros(name)
        for name in ("window_start", "window_end", "fired_at")
    }
    return layout.with_nulls(panes).withColumns(timestamp_cols)


@dataclass(slots=True)
class _Session:
    start: int
    end: int
    totals: list
    unreported: list
    pending_since: int
    ended: bool
    panes: int = 0
    supersedes: int = 0
    due: int = NEVER

    def absorb(self, amounts: AggregateLayout, other: _Session) -> None:
        """Merge the bounds, aggregates and pane counts of an overlapping session into this one."""
        if other.start < self.start:
            self.start = other.start
        if other.end > self.end:
            self.end = other.end
        if other.pending_since < self.pending_since:
            self.pending_since = other.pending_since
        if other.panes > self.panes:
            self.panes = other.panes
        self.totals = amounts.merge(self.totals, other.totals)
        self.unreported = amounts.merge(self.unreported, other.unreported)
        self.ended = self.ended and other.ended
        self.supersedes += other.supersedes

    def schedule(self, policy: SessionPolicy, earliest: int) -> None:
        """Schedule the next firing: after the trigger delay, or at the session's end or expiry if that is earlier."""
        self.due, trigger = (
            (self.end + policy.horizon, policy.late)
            if self.ended
            else (self.end, policy.early)
        )
        if trigger and self.pending_since < NEVER:
            self.due = min(self.due, max(trigger.due(self.pending_since), earliest))


_get_session_fields = attrgetter(*_Session.__slots__)


def advance_sessions(
    policy: SessionPolicy,
    amounts: AggregateLayout,
    state: tuple | None,
    rows: Rows | None,
    now: int,
) -> StateUpdate:
    """Update one key's sessions for ``process_keyed``. Rows behind the clock are treated as arriving now."""
    clock, stored_sessions = state or (now, [])
    clock = max(clock, now)
    sessions = [_Session(*fields) for fields in stored_sessions]
    output = []
    gap = micros(policy.gap)
    arrivals = (
        zip(
            *[
                rows[name].tolist()
                for name in ["_at", "_first", "_last", *amounts.columns]
            ]
        )
        if rows
        else ()
    )
    for arrival_time, min_event_time, max_event_time, *values in arrivals:
        if clock < arrival_time:
            clock = arrival_time
        if clock < min_event_time + policy.horizon:
            end = max_event_time + gap
            merged = _Session(min_event_time, end, values, values, clock, end <= clock)
            open_sessions, sessions = (
                _fire_due_sessions(policy, amounts, sessions, clock, output),
                [],
            )
            for other in open_sessions:
                if other.start < end and min_event_time < other.end:
                    merged.absorb(amounts, other)
                else:
                    sessions.append(other)
            merged.schedule(policy, clock + 1)
            sessions.append(merged)
    sessions = _fire_due_sessions(policy, amounts, sessions, clock, output)
    if not sessions:
        return StateUpdate(None, output)
    return StateUpdate(
        (clock, list(map(_get_session_fields, sessions))),
        output,
        min([session.due for session in sessions]),
    )


def _fire_due_sessions(
    policy: SessionPolicy,
    amounts: AggregateLayout,
    sessions: list[_Session],
    clock: int,
    output: list[tuple],
) -> list[_Session]:
    """Append all due panes to ``output`` and return the sessions that have not expired."""
    open_sessions = []
    for session in sessions:
        is_last = False
        while session.due <= clock and not is_last:
            is_last = session.due == session.end + policy.horizon
            timing = (
                LATE
                if session.ended
                else EARLY if session.due < session.end else ON_TIME
            )
            pane = (
                session.start,
                session.end,
                session.panes,
                timing,
                session.due,
                is_last,
                session.supersedes,
            )
            output.append((*pane, *session.unreported, *session.totals))
            session.unreported, session.pending_since = amounts.nothing, NEVER
            session.ended = timing != EARLY
            session.panes += 1
            session.supersedes = 1
            session.schedule(policy, session.due)
        if not is_last:
            open_sessions.append(session)
    return open_sessions
