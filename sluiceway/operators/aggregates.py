"""Keyed aggregation with mergeable measures, and helpers for collecting values per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column, exact_column, sort_key

_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be computed in stages.

    ``partial`` aggregates rows, ``merge`` combines partial aggregates and ``finish`` converts one to the
    final result. Windows and sessions use these stages to pre-aggregate their input before the expensive step.
    """

    partial: Column
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column] = as_column

    def or_else(self, identity: Any) -> Measure:
        """Return a copy of this measure that yields ``identity`` instead of null when there are no values."""
        return replace(
            self,
            finish=lambda partial: F.coalesce(self.finish(partial), F.lit(identity)),
        )


Measures = Mapping[str, Measure]


def row_count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those matching ``condition``."""
    return Measure(
        F.count(F.lit(1)) if condition is None else F.count_if(condition), F.sum
    ).or_else(0)


def value_count(value: ColumnOrName) -> Measure:
    """Count the non-null values."""
    return Measure(F.count(value), F.sum).or_else(0)


def total(value: ColumnOrName) -> Measure:
    """Sum the values, returning 0 if there are none. Integers are summed in 64 bits."""
    return Measure(F.sum(value), F.sum).or_else(0)


def least(value: ColumnOrName) -> Measure:
    """Compute the minimum."""
    return Measure(F.min(value), F.min)


def greatest(value: ColumnOrName) -> Measure:
    """Compute the maximum."""
    return Measure(F.max(value), F.max)


def least_by(value: ColumnOrName, order: Sequence[ColumnOrName]) -> Measure:
    """Take ``value`` from the first row by ``order``, even if it is null."""
    return Measure(
        F.min(_with_sort_key(value, order)), F.min, lambda state: state["value"]
    )


def greatest_by(value: ColumnOrName, order: Sequence[ColumnOrName]) -> Measure:
    """Take ``value`` from the last row by ``order``, even if it is null. Order by time to get the latest value."""
    return Measure(
        F.max(_with_sort_key(value, order)), F.max, lambda state: state["value"]
    )


def _with_sort_key(value: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    return F.struct(sort_key(order).alias("order"), as_column(value).alias("value"))


def any_true(condition: Column) -> Measure:
    """Check whether any row matches ``condition``, ignoring nulls."""
    return Measure(F.bool_or(condition), F.bool_or).or_else(False)


def all_true(condition: Column) -> Measure:
    """Check whether every row matches ``condition``, ignoring nulls."""
    return Measure(F.bool_and(condition), F.bool_and).or_else(True)


def compose_measures(measures: Measures, finish: Callable[..., Column]) -> Measure:
    """Combine several measures into one. ``finish`` receives their results as keyword arguments."""
    return Measure(
        F.struct(*partial_aggregates(measures)),
        lambda state: F.struct(
            *(
                measure.merge(state[name]).alias(name)
                for name, measure in measures.items()
            )
        ),
        lambda state: finish(
            **{name: measure.finish(state[name]) for name, measure in measures.items()}
        ),
    )


def mean(value: ColumnOrName) -> Measure:
    """Compute the mean, returning null if there are no values."""
    measures = {"amount": total(value), "count": value_count(value)}
    return compose_measures(measures, lambda amount, count: F.try_divide(amount, count))


def deterministic_mean(value: ColumnOrName) -> Measure:
    """Compute an order-independent mean that can safely be compared with its input values.

    Floating-point sums vary in their last bits with row order, so a value equal to the mean could
    compare as either above or below it. Values with up to six decimal places are summed exactly, as
    fixed-point integers; any other input falls back to the floating-point mean.
    """
    number = as_column(value).cast("double")
    scaled = F.rint(number * _FIXED_POINT_SCALE).try_cast("long")
    measures = {
        "ordinary": mean(number),
        "count": value_count(number),
        "exact_count": row_count(scaled / _FIXED_POINT_SCALE == number),
        "exact_sum": Measure(F.sum(scaled.cast("decimal(20,0)")), F.sum),
    }

    def finish(
        ordinary: Column, count: Column, exact_count: Column, exact_sum: Column
    ) -> Column:
        exact_mean = F.try_divide(
            exact_sum.cast("double"), count.cast("double") * _FIXED_POINT_SCALE
        )
        return F.when(exact_count == count, exact_mean).otherwise(ordinary)

    return compose_measures(measures, finish)


def partial_aggregates(measures: Measures) -> list[Column]:
    """Return expressions that aggregate rows into partial results."""
    return [measure.partial.alias(name) for name, measure in measures.items()]


def complete_aggregates(measures: Measures) -> list[Column]:
    """Return expressions that aggregate rows directly into final results."""
    return [
        measure.finish(measure.partial).alias(name)
        for name, measure in measures.items()
    ]


def merge_partial_aggregates(measures: Measures) -> list[Column]:
    """Return expressions that merge the output of :func:`partial_aggregates` into final results."""
    return [
        measure.finish(measure.merge(F.col(name))).alias(name)
        for name, measure in measures.items()
    ]


def combine_per_key(
    df: DataFrame, keys: Sequence[str], measures: Measures, fanout: int | Column = 1
) -> DataFrame:
    """Aggregate ``measures`` by key, returning one row per key.

    Each task reduces a key to one partial aggregate before the shuffle, which handles hot keys
    unless the partial aggregates are large, such as sketches. In that case, use ``fanout`` to merge them
    in that many salt buckets first. Pass a column to vary the fanout by key.
    """
    if isinstance(fanout, int) and fanout <= 1:
        return df.groupBy(*keys).agg(*complete_aggregates(measures))
    salted_df = df.withColumn("_lane", F.pmod(F.spark_partition_id(), F.lit(fanout)))
    partial_df = salted_df.groupBy(*keys, "_lane").agg(*partial_aggregates(measures))
    return partial_df.groupBy(*keys).agg(*merge_partial_aggregates(measures))


def combine_globally(
    df: DataFrame, measures: Measures, row_if_empty: bool = True, fanout: int = 1
) -> DataFrame:
    """Aggregate all rows into one. Empty input yields the identity values, or no row if ``row_if_empty`` is false."""
    if row_if_empty:
        return combine_per_key(df, [], measures, fanout)
    aggregated_df = combine_per_key(df, [], {**measures, "_rows": row_count()}, fanout)
    return aggregated_df.filter(F.col("_rows") > 0).drop("_rows")


def combine_per_key_and_overall(
    df: DataFrame, keys: Sequence[str], measures: Measures, key_scope: str
) -> DataFrame:
    """Aggregate by key with ``scope`` set to ``key_scope``, and add a grand total row with scope ``all``.

    The grand total is merged from the per-key partial aggregates, so the input is read once.
    """
    partial_df = df.groupBy(*keys).agg(*partial_aggregates(measures))
    result_cols = (
        measure.finish(F.col(name)).alias(name) for name, measure in measures.items()
    )
    overall_df = partial_df.agg(*merge_partial_aggregates(measures)).withColumn(
        "scope", F.lit("all")
    )
    per_key_df = partial_df.select(F.lit(key_scope).alias("scope"), *keys, *result_cols)
    return per_key_df.unionByName(overall_df, allowMissingColumns=True)


def count_per_element(df: DataFrame, output_col: str = "occurrences") -> DataFrame:
    """Count the occurrences of each distinct row."""
    return df.groupBy(*map(exact_column, df.columns)).agg(
        F.count(F.lit(1)).alias(output_col)
    )


def distinct_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    last: bool = True,
) -> DataFrame:
    """Deduplicate by key, keeping the last (or first) row by ``order``, or an arbitrary row if no order is given."""
    if not order:
        return df.dropDuplicates(list(keys))
    value_struct = F.struct(
        *(exact_column(name) for name in df.columns if name not in keys)
    )
    agg_func = F.max_by if last else F.min_by
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, sort_key(order)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(
        *map(exact_column, df.columns)
    )


def collect_sorted(
    value: ColumnOrName,
    order: Sequence[ColumnOrName] = (),
    condition: Column | None = None,
) -> Column:
    """Collect values, including nulls, into an array sorted by ``order`` and then by value.

    The whole array must fit in memory. For groups of unknown size, use a measure,
    ``ordering.with_row_number`` or ``ordering.group_into_batches``.
    """
    entry = sort_key([*order, value])
    entries = F.collect_list(entry if condition is None else F.when(condition, entry))
    return F.sort_array(entries)[f"_{len(order)}"]


def group_by_key(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, output_col: str
) -> DataFrame:
    """Collect each key's values into an array, sorted ascending with nulls first.

    Duplicates are shuffled as a single value with a count, and are only expanded in the output row.
    """
    counts_df = count_per_element(
        df.select(*keys, as_column(value).alias("_value")), "_copies"
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct("_value", "_copies")))
    expanded = F.transform(
        sorted_runs,
        lambda run: F.array_repeat(run["_value"], run["_copies"].cast("int")),
    )
    return counts_df.groupBy(*keys).agg(F.flatten(expanded).alias(output_col))


def combine_values(
    values: ColumnOrName,
    initial_value: Column,
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Reduce the non-null elements of an array column with ``merge``, starting from ``initial_value``."""
    return F.aggregate(F.array_compact(values), initial_value, merge)
