"""Event-time windows: fixed, sliding, calendar and custom.

A window is a half-open interval stored in the ``window_start`` and ``window_end`` columns. Rows
without those columns belong to the global window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.functions.numbers import floor_to
from sluiceway.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    ZERO_DURATION,
    SECOND,
    micros,
    shift_time,
    start_of_day,
    to_local_time,
)
from sluiceway.operators.aggregates import (
    Measures,
    complete_aggregates,
    merge_partial_aggregates,
    partial_aggregates,
)

WINDOW = ("window_start", "window_end")
_EPOCH_DAY = date(1970, 1, 1)
_MONDAY_OF_EPOCH_WEEK = date(1969, 12, 29)


class Windows(Protocol):
    """A strategy for assigning timestamps to windows."""

    def containing(self, time_col: Column) -> Column:
        """Return the windows that contain a timestamp, as an array of :func:`interval` structs."""


def interval(start: Column, end: Column) -> Column:
    """Build a window struct from its start and end."""
    return F.struct(start.alias("window_start"), end.alias("window_end"))


def window_max_timestamp(end: ColumnOrName = "window_end") -> Column:
    """Return the default timestamp of a window's result: one millisecond before the window ends."""
    return shift_time(end, -MILLISECOND)


@dataclass(frozen=True)
class PeriodicWindows:
    """Windows of a fixed ``size`` that start every ``period``, aligned to the epoch plus ``offset``.

    They overlap if the period is shorter than the size, and leave gaps if it is longer.
    """

    size: timedelta
    period: timedelta
    offset: timedelta = ZERO_DURATION

    def __post_init__(self) -> None:
        if self.size <= ZERO_DURATION or self.period <= ZERO_DURATION:
            raise ValueError("window size and period must be positive")
        if not ZERO_DURATION <= self.offset < self.period:
            raise ValueError("window offset must be at least zero and below the period")

    def latest_start(self, time_col: Column) -> Column:
        """Return the latest window start at or before a timestamp."""
        return F.timestamp_micros(
            floor_to(F.unix_micros(time_col), micros(self.period), micros(self.offset))
        )

    def containing(self, time_col: Column) -> Column:
        """Return the windows that contain a timestamp, earliest first."""
        first_start = F.unix_micros(
            self.latest_start(shift_time(time_col, -self.size))
        ) + micros(self.period)
        last_start = F.unix_micros(self.latest_start(time_col))

        def build_window(start: Column) -> Column:
            return interval(
                F.timestamp_micros(start), F.timestamp_micros(start + micros(self.size))
            )

        if self.size == self.period:
            return F.array(build_window(last_start))
        if self.size < self.period:
            return F.when(first_start <= last_start, F.array(build_window(last_start)))
        return F.transform(
            F.sequence(first_start, last_start, F.lit(micros(self.period))),
            build_window,
        )


@dataclass(frozen=True)
class CalendarWindows:
    """Windows of ``length`` days or months that start at local midnight, extending both ways from ``anchor``."""

    length: int
    in_months: bool
    anchor: date
    zone: str

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError(f"window length must be positive, got {self.length}")

    def containing(self, time_col: Column) -> Column:
        """Return the single window containing a timestamp. The anchor day is clamped to the end of shorter months."""
        day = to_local_time(time_col, self.zone).cast("date")
        anchor = F.lit(self.anchor)
        if self.in_months:
            add_units = F.add_months
            months = (
                (F.year(day) - self.anchor.year) * 12 + F.month(day) - self.anchor.month
            )
            elapsed = months - (day < F.add_months(anchor, months)).cast("int")
        else:
            add_units = F.date_add
            elapsed = F.datediff(day, anchor)
        start_offset = floor_to(elapsed, self.length)
        start = add_units(anchor, start_offset)
        end = add_units(anchor, start_offset + self.length)
        return F.array(
            interval(start_of_day(start, self.zone), start_of_day(end, self.zone))
        )


@dataclass(frozen=True)
class CustomWindows:
    """Windows defined by a function mapping a timestamp to an array of intervals. It may reference any column."""

    containing: Callable[[Column], Column]


def fixed_windows(
    size: timedelta, offset: timedelta = ZERO_DURATION
) -> PeriodicWindows:
    """Create fixed (tumbling) windows."""
    return PeriodicWindows(size, size, offset)


def sliding_windows(
    size: timedelta, period: timedelta | None = None, offset: timedelta = ZERO_DURATION
) -> PeriodicWindows:
    """Create windows that slide by ``period``, by default the largest time unit below ``size``, up to an hour."""
    if period is None:
        period = next(
            (unit for unit in (HOUR, MINUTE, SECOND) if unit < size), MILLISECOND
        )
    return PeriodicWindows(size, period, offset)


def calendar_days(
    length: int = 1, anchor: date = _EPOCH_DAY, zone: str = "UTC"
) -> CalendarWindows:
    """Create windows of ``length`` local calendar days, aligned to ``anchor``."""
    return CalendarWindows(length, False, anchor, zone)


def calendar_weeks(
    length: int = 1, first_weekday: int = 0, zone: str = "UTC"
) -> CalendarWindows:
    """Create windows of ``length`` weeks that start on ``first_weekday``, where Monday is 0."""
    return calendar_days(
        7 * length, _MONDAY_OF_EPOCH_WEEK + timedelta(days=first_weekday), zone
    )


def calendar_months(
    length: int = 1, anchor: date = _EPOCH_DAY, zone: str = "UTC"
) -> CalendarWindows:
    """Create windows of ``length`` calendar months, aligned to ``anchor``."""
    return CalendarWindows(length, True, anchor, zone)


def calendar_years(
    length: int = 1, anchor: date = _EPOCH_DAY, zone: str = "UTC"
) -> CalendarWindows:
    """Create windows of ``length`` calendar years, aligned to ``anchor``."""
    return calendar_months(12 * length, anchor, zone)


def assign_windows(
    df: DataFrame, time_col: ColumnOrName, windows: Windows
) -> DataFrame:
    """Emit each row once per window that contains its timestamp, replacing any existing window columns.

    Rows with a null timestamp are dropped.
    """
    timestamped_df = df.filter(as_column(time_col).isNotNull())
    windowed_df = timestamped_df.withColumn(
        "_window", F.explode(windows.containing(as_column(time_col)))
    )
    return windowed_df.withColumns(
        {bound: F.col("_window")[bound] for bound in WINDOW}
    ).drop("_window")


def aggregate_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    windows: Windows,
    measures: Measures,
) -> DataFrame:
    """Aggregate measures per key and non-empty window.

    For overlapping and calendar windows, rows are pre-aggregated by time slice so that only partial
    aggregates are replicated across windows or go through the calendar arithmetic.
    """
    if isinstance(windows, CalendarWindows) or (
        isinstance(windows, PeriodicWindows) and windows.period < windows.size
    ):
        return aggregate_named_windows(
            df, keys, time_col, {"": windows}, measures, "_shape"
        ).drop("_shape")
    return (
        assign_windows(df, time_col, windows)
        .groupBy(*keys, *WINDOW)
        .agg(*complete_aggregates(measures))
    )


def aggregate_named_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    window_specs: Mapping[str, PeriodicWindows] | Mapping[str, CalendarWindows],
    measures: Measures,
    label_col: str = "shape",
) -> DataFrame:
    """Compute :func:`aggregate_windows` for several named window specs in a single pass over the input."""
    time_slice = _get_time_slice(
        as_column(time_col), list(window_specs.values())
    ).alias("_tile")
    timestamped_df = df.filter(as_column(time_col).isNotNull())
    partials_df = timestamped_df.groupBy(*keys, time_slice).agg(
        F.min(time_col).alias("_time"), *partial_aggregates(measures)
    )
    labeled_windows = (
        F.struct(
            F.lit(name).alias(label_col),
            windows.containing(F.col("_time")).alias("_windows"),
        )
        for name, windows in window_specs.items()
    )
    windowed_df = partials_df.select("*", F.inline(F.array(*labeled_windows))).select(
        "*", F.inline("_windows")
    )
    return windowed_df.groupBy(label_col, *keys, *WINDOW).agg(
        *merge_partial_aggregates(measures)
    )


def _get_time_slice(time_col: Column, window_specs: Sequence[Windows]) -> Column:
    """Return a timestamp's slice key. Slices are the longest equal intervals that cross no window boundary."""
    first_spec = window_specs[0]
    if all(isinstance(spec, PeriodicWindows) for spec in window_specs):
        spans = [
            span
            for spec in window_specs
            for span in (spec.size, spec.period, spec.offset - first_spec.offset)
        ]
        return floor_to(
            F.unix_micros(time_col),
            math.gcd(*map(micros, spans)),
            micros(first_spec.offset),
        )
    if all(
        isinstance(spec, CalendarWindows) and spec.zone == first_spec.zone
        for spec in window_specs
    ):
        return to_local_time(time_col, first_spec.zone).cast("date")
    raise ValueError(
        "shapes must be all periodic, or all calendar windows of one time zone"
    )
