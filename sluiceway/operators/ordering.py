"""Skew-tolerant row numbers, running sums and lags per key.

A window function sorts all of a key's rows in one task. This module instead samples the input to detect
hot keys and range-partitions them into slices at sampled split points. Each slice is scanned independently,
and the carryover from the key's earlier slices comes from a small table with at most one row per split point.

Sort orders are ascending with nulls first and should end in a unique column, since tied rows cannot be
split across slices. The input is read several times, so cache or materialize it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluiceway.functions.columns import ColumnOrName, pack, sort_key, unpack
from sluiceway.functions.numbers import floor_div
from sluiceway.operators.aggregates import collect_sorted
from sluiceway.operators.joins import join_by_key
from sluiceway.session import get_core_count

SLICE_ROWS = 50_000
MAX_SPLIT_POINTS = 2**15
_SLICES_PER_CORE = 8
_MIN_HOT_KEY_SPLIT_POINTS = 3


class _Scan(NamedTuple):
    """Expressions for computing one order-dependent column slice by slice."""

    summarize: Column
    inherit: Callable[[Column, WindowSpec], Column]
    resume: Callable[[Column, WindowSpec], Column]


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str = "position",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add consecutive row numbers within each key, starting at 1."""
    return with_running_sums(rows, keys, order, {output_col: F.lit(1)}, slice_rows)


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    slice_rows: int = SLICE_ROWS,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Add running sums per key, up to and including the current row. Nulls count as 0.

    ``max_key_rows`` is a known upper bound on rows per key. If it fits in one slice, the input is read only once.
    """

    def build_scan(value: ColumnOrName) -> _Scan:
        return _Scan(
            summarize=F.sum(value),
            inherit=lambda summary, window: F.sum(summary).over(
                _cumulative_window(window, -1)
            ),
            resume=lambda carry, window: F.zeroifnull(carry)
            + F.zeroifnull(F.sum(value).over(_cumulative_window(window, 0))),
        )

    scans = {name: build_scan(value) for name, value in sums.items()}
    return _scan_in_slices(rows, keys, order, scans, slice_rows, max_key_rows)


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the previous row's values within each key, or null on the key's first row."""

    def build_scan(value: ColumnOrName) -> _Scan:
        def resume(carry: Column, window: WindowSpec) -> Column:
            return F.when(F.row_number().over(window) == 1, carry).otherwise(
                F.lag(value).over(window)
            )

        return _Scan(
            F.max_by(value, sort_key(order)),
            lambda last, window: F.lag(last).over(window),
            resume,
        )

    scans = {name: build_scan(value) for name, value in values.items()}
    return _scan_in_slices(rows, keys, order, scans, slice_rows)


def sort_values(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort by key, with a secondary sort on ``order``. Large keys span adjacent partitions."""
    return rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)


def group_into_batches(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: ColumnOrName,
    size: int,
) -> DataFrame:
    """Group each key's values into batches of ``size``. Only a key's last batch may be smaller.

    Returns the keys, a zero-based ``batch_index``, ``batch_size`` and ``members``.
    """
    if size < 1:
        raise ValueError(f"batch size must be positive, got {size}")
    numbered = with_row_number(rows, keys, order, "_position")
    batches = numbered.groupBy(
        *keys, floor_div(F.col("_position") - 1, size).alias("batch_index")
    )
    batch_size = F.count(F.lit(1)).cast("int")
    return batches.agg(
        batch_size.alias("batch_size"),
        collect_sorted(value, ["_position"]).alias("members"),
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, _Scan],
    slice_rows: int,
    max_key_rows: int | None = None,
) -> DataFrame:
    key_hash = F.xxhash64(F.lit(0), *keys)
    keyed_df = rows.withColumn("_point", sort_key([key_hash, *order]))
    hot_key_hashes, split_points = _sample_split_points(
        keyed_df, slice_rows, max_key_rows
    )
    if not hot_key_hashes:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: scan.resume(F.lit(None), key_window) for name, scan in scans.items()}
        )

    is_hot = key_hash.isin(hot_key_hashes)
    carryover_df = _compute_slice_carryover(
        _with_slice(keyed_df.filter(is_hot), split_points), keys, scans
    )
    sliced_df = _with_slice(
        keyed_df.withColumn("_point", F.when(is_hot, F.col("_point"))), split_points
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    result_cols = {
        name: scan.resume(F.col(f"_before_{name}"), slice_window)
        for name, scan in scans.items()
    }
    # Safe to broadcast: at most one key crosses each split point, so there are at most MAX_SPLIT_POINTS rows.
    joined_df = join_by_key(
        sliced_df, F.broadcast(carryover_df), [*keys, "_slice"], "left"
    )
    return joined_df.withColumns(result_cols).drop(
        "_slice", *(f"_before_{name}" for name in scans)
    )


def _sample_split_points(
    df: DataFrame, slice_rows: int, max_key_rows: int | None
) -> tuple[list[int], list[str]]:
    """Return the hot key hashes and up to ``MAX_SPLIT_POINTS`` sorted, serialized split points for those keys."""
    if max_key_rows is not None and max_key_rows <= slice_rows:
        return [], []
    num_rows = df.count()
    if num_rows <= slice_rows:
        return [], []
    target_slices = max(
        num_rows // slice_rows, _SLICES_PER_CORE * get_core_count(df.sparkSession)
    )
    fraction = min(target_slices, MAX_SPLIT_POINTS // 2, num_rows) / num_rows
    sample_df = df.select("_point").sample(fraction, seed=0).limit(MAX_SPLIT_POINTS)
    per_key_df = sample_df.groupBy(F.col("_point._0").alias("key")).agg(
        F.collect_list("_point").alias("points")
    )
    hot_df = per_key_df.filter(
        F.size("points") >= max(_MIN_HOT_KEY_SPLIT_POINTS, slice_rows * fraction)
    )
    split_points = F.transform(F.sort_array(F.flatten(F.collect_list("points"))), pack)
    return tuple(hot_df.agg(F.collect_list("key"), split_points).first())


def _with_slice(df: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Replace ``_point`` with ``_slice``, the number of split points at or before it, using binary search.

    Split points are embedded in the query plan as literals, so a recomputed task assigns every row to
    the same slice. They only affect load balancing, never the result.
    """
    level_type = ArrayType(df.schema["_point"].dataType)
    sliced_df = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(len(split_points).bit_length())):
        level_points = unpack(
            F.lit(f"[{','.join(split_points[(1 << bit) - 1 :: 2 << bit])}]"), level_type
        )
        in_upper_half = F.col("_point") >= F.get(level_points, "_slice")
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") * 2 + F.when(in_upper_half, 1).otherwise(0)
        )
    return sliced_df.drop("_point")


def _compute_slice_carryover(
    sliced_df: DataFrame, keys: Sequence[str], scans: Mapping[str, _Scan]
) -> DataFrame:
    """Compute the state carried into each slice from the key's earlier slices, omitting each key's first slice."""
    summary_df = sliced_df.groupBy(*keys, "_slice").agg(
        *(scan.summarize.alias(f"_own_{name}") for name, scan in scans.items())
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_df = summary_df.select(
        *keys,
        "_slice",
        (F.row_number().over(window) > 1).alias("_continues"),
        *(
            scan.inherit(F.col(f"_own_{name}"), window).alias(f"_before_{name}")
            for name, scan in scans.items()
        ),
    )
    return carryover_df.filter("_continues").drop("_continues")
