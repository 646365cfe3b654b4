"""Sessionization and merging of overlapping windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column, value_or_raise
from sluiceway.functions.numbers import floor_to
from sluiceway.functions.times import ZERO_DURATION, micros, shift_time
from sluiceway.operators.aggregates import (
    Measures,
    greatest,
    least,
    merge_partial_aggregates,
    partial_aggregates,
)


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Aggregate measures per session, which runs from its first event to ``gap`` after its last.

    A key's events less than ``gap`` apart share a session; exactly ``gap`` starts a new one. Events
    in the same gap-sized time bucket always share a session, so they are pre-aggregated. Even a hot
    key then sends at most one row per bucket to the task that merges its buckets.
    """
    if gap <= ZERO_DURATION:
        raise ValueError("the session gap must be positive")
    all_measures = {
        "window_start": least(time_col),
        "window_end": greatest(shift_time(time_col, gap)),
        **measures,
    }
    bucket = floor_to(F.unix_micros(time_col), micros(gap)).alias("_tile")
    partials_df = (
        df.filter(as_column(time_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(*partial_aggregates(all_measures))
    )
    return _merge_overlapping_windows(partials_df, keys, all_measures)


def merge_windows(df: DataFrame, keys: Sequence[str], measures: Measures) -> DataFrame:
    """Merge overlapping windows per key and aggregate measures over each merged window.

    Adjacent windows are not merged. As with sessions, rows are pre-aggregated by time bucket. The
    bucket size is the window's duration rounded down to a power of two, so windows that start in
    the same bucket always overlap.
    """
    start = F.unix_micros("window_start")
    end = F.unix_micros("window_end")
    duration = value_or_raise(
        end - start, end > start, "a window must end after it starts"
    )
    scaled_df = df.withColumn("_scale", F.length(F.bin(duration)) - 1)
    bucket = F.call_function("shiftright", start, F.col("_scale")).alias("_tile")
    all_measures = {
        "window_start": least("window_start"),
        "window_end": greatest("window_end"),
        **measures,
    }
    return _merge_overlapping_windows(
        scaled_df.groupBy(*keys, "_scale", bucket).agg(
            *partial_aggregates(all_measures)
        ),
        keys,
        all_measures,
    )


def _merge_overlapping_windows(
    partials_df: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("window_start", "window_end")
    prev_max_end = F.max("window_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partials_df.withColumn(
        "_opens", F.coalesce(F.col("window_start") >= prev_max_end, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("_span", F.count_if("_opens").over(window_spec))
    return (
        numbered_df.groupBy(*keys, "_span")
        .agg(*merge_partial_aggregates(measures))
        .drop("_span")
    )
