"""Window triggers, evaluated on the rows not yet emitted, and the firing policies built from them."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import Protocol

from sluiceway.functions.times import MICROSECOND, ZERO_DURATION, micros

NEVER = 2**62

# A position in a window's timeline: a timestamp and the index of the next arrival.
Moment = tuple[int, int]


@dataclass(slots=True)
class PendingPane:
    """A pane that has not fired yet, and the arrivals ``times[start:stop]`` about to be added to it."""

    since: int
    held_rows: int
    earlier_panes: int
    times: Sequence[int]
    start: int
    stop: int


class Trigger(Protocol):
    """A monotonic condition on a pane: once met, it stays met as the pane grows."""

    counts_rows: bool

    def met_at(self, pane: PendingPane) -> Moment:
        """Return the first moment the condition is met; the time is ``NEVER`` if more rows are needed."""


@dataclass(frozen=True)
class AfterCount:
    """Fires once the pane contains at least ``rows`` rows."""

    rows: int
    counts_rows = True

    def __post_init__(self) -> None:
        if self.rows < 1:
            raise ValueError(f"the row count must be positive, got {self.rows}")

    def met_at(self, pane: PendingPane) -> Moment:
        """Return the moment just after the arrival that reaches the row count."""
        end_index = pane.start + self.rows - pane.held_rows
        if end_index <= pane.start:
            return pane.since, pane.start
        return (
            (pane.times[end_index - 1], end_index)
            if end_index <= pane.stop
            else (NEVER, pane.stop)
        )


@dataclass(frozen=True)
class AfterDelay:
    """Fires ``delay`` after the pane's first arrival, with that time rounded up to a multiple of ``aligned_to``."""

    delay: timedelta
    aligned_to: timedelta = MICROSECOND
    counts_rows = False

    def __post_init__(self) -> None:
        if self.delay <= ZERO_DURATION or self.aligned_to <= ZERO_DURATION:
            raise ValueError("delay and alignment must be positive")

    @cached_property
    def _micros(self) -> tuple[int, int]:
        return micros(self.delay), micros(self.aligned_to)

    def due(self, start_time: int) -> int:
        """Return the aligned firing time for a delay that began at ``start_time``."""
        delay, alignment = self._micros
        fire_time = start_time + delay
        return fire_time + -fire_time % alignment

    def met_at(self, pane: PendingPane) -> Moment:
        """Return the moment the delay elapses, ahead of any arrival with the same timestamp."""
        fire_time = self.due(pane.since)
        return fire_time, bisect_left(pane.times, fire_time, pane.start, pane.stop)


EACH_ARRIVAL = AfterDelay(MICROSECOND)


class _CompositeTrigger:
    def __init__(self, *conditions: Trigger) -> None:
        if not conditions:
            raise ValueError("need at least one condition")
        self.conditions = conditions
        self.counts_rows = any(condition.counts_rows for condition in conditions)


class AnyOf(_CompositeTrigger):
    """Fires once at least one of the conditions is met."""

    def met_at(self, pane: PendingPane) -> Moment:
        """Return the moment the earliest condition is met."""
        return min([condition.met_at(pane) for condition in self.conditions])


class AllOf(_CompositeTrigger):
    """Fires once all of the conditions are met."""

    def met_at(self, pane: PendingPane) -> Moment:
        """Return the moment the last remaining condition is met."""
        return max([condition.met_at(pane) for condition in self.conditions])


class InOrder(_CompositeTrigger):
    """Applies the conditions in sequence, one per pane, and repeats the last for all further panes."""

    def met_at(self, pane: PendingPane) -> Moment:
        """Return the moment the condition for this pane's index is met."""
        return self.conditions[
            min(pane.earlier_panes, len(self.conditions) - 1)
        ].met_at(pane)


@dataclass(frozen=True)
class FiringPolicy:
    """Controls when a window emits panes.

    - ``early`` fires repeatedly before the window's end, and ``late`` after it.
    - ``on_time`` fires at the end if the window has rows, even if none are new.
    - The window expires ``lateness`` after its end. It then fires if it has pending rows, or
      unconditionally with ``always_close``.
    - ``until`` is evaluated over the whole window. It fires a final pane and drops all further rows.

    The end and expiry firings replace any other firing that is due at the same time.
    """

    early: Trigger | None = None
    late: Trigger | None = None
    on_time: bool = True
    lateness: timedelta = ZERO_DURATION
    until: Trigger | None = None
    always_close: bool = False

    @cached_property
    def lateness_micros(self) -> int:
        """The allowed lateness after a window's end, in microseconds."""
        return micros(self.lateness)

    @property
    def conditions(self) -> list[Trigger]:
        """The configured triggers."""
        return [
            condition for condition in (self.early, self.late, self.until) if condition
        ]
