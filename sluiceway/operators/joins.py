"""Null-safe DataFrame joins. Join keys must have the same column names on both sides.

Skew is handled by adaptive query execution (AQE), which splits oversized partitions on either side
of an inner join, and on the left side of a left, semi or anti join. It cannot split the other cases,
so outer joins of two large inputs are composed from the supported join types.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import (
    ColumnOrName,
    all_of,
    value_or_raise,
    exact_column,
)
from sluiceway.operators.sizes import can_broadcast

Placeholders = Mapping[str, Any]

SALT_COLUMN = "_lane"


def join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join without duplicating the key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        exact_column(key).eqNullSafe(exact_column(alias))
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salt_join_inputs(
    left: DataFrame, right: DataFrame, fanout: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row one of ``fanout`` salts in ``SALT_COLUMN``, and replicate the right rows for each salt.

    Adding the salt to the join key distributes hot keys where AQE doesn't run, such as in streaming queries.
    """
    salted_df = left.withColumn(SALT_COLUMN, F.pmod(F.hash("*"), F.lit(fanout)))
    return salted_df, right.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(fanout - 1)))
    )


def inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fanout: int = 1
) -> DataFrame:
    """Inner join on ``keys``, optionally salting the inputs with :func:`salt_join_inputs`."""
    if fanout <= 1:
        return join_by_key(left, right, keys)
    return join_by_key(
        *salt_join_inputs(left, right, fanout), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_by_key(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return join_by_key(left, right.select(*keys).distinct(), keys, "left_anti")


def left_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], right_defaults: Placeholders
) -> DataFrame:
    """Left outer join on ``keys``, filling the right columns of unmatched rows from ``right_defaults``.

    Nulls in matched rows are preserved.
    """
    fill_values = _placeholders(right, keys, right_defaults)
    if not can_broadcast(right):
        return inner_join(left, right, keys).unionByName(
            anti_join(left, right, keys).withColumns(fill_values)
        )
    joined_df = join_by_key(
        left, F.broadcast(right.withColumn("_matched", F.lit(True))), keys, "left"
    )
    cols = {
        name: F.when(F.col("_matched"), exact_column(name)).otherwise(value)
        for name, value in fill_values.items()
    }
    return joined_df.withColumns(cols).drop("_matched")


def right_outer_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_defaults: Placeholders
) -> DataFrame:
    """Right outer join on ``keys``, filling unmatched rows from ``left_defaults``. See :func:`left_outer_join`."""
    columns = [*left.columns, *(name for name in right.columns if name not in keys)]
    return left_outer_join(right, left, keys, left_defaults).select(
        *map(exact_column, columns)
    )


def full_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_defaults: Placeholders,
    right_defaults: Placeholders,
) -> DataFrame:
    """Full outer join on ``keys``, filling the missing side of each unmatched row with that side's defaults."""
    right_only_df = anti_join(right, left, keys).withColumns(
        _placeholders(left, keys, left_defaults)
    )
    return left_outer_join(left, right, keys, right_defaults).unionByName(right_only_df)


def _placeholders(
    df: DataFrame, keys: Sequence[str], defaults: Placeholders
) -> dict[str, Column]:
    column_types = {
        field.name: field.dataType for field in df.schema if field.name not in keys
    }
    if not defaults or any(value is None for value in defaults.values()):
        raise ValueError("an outer join needs a placeholder that isn't null")
    if unknown_cols := sorted(set(defaults) - set(column_types)):
        raise ValueError(f"placeholders for unknown columns: {unknown_cols}")
    return {
        name: F.lit(defaults.get(name)).cast(data_type)
        for name, data_type in column_types.items()
    }


def cogroup(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Cogroup the inputs in a single shuffle, returning one row per key found in any input.

    Each input becomes a column of the same name, holding its non-key columns as a sorted array of structs.
    The arrays must fit in memory; use a join for large groups.
    """

    def pack_values(name: str, df: DataFrame) -> DataFrame:
        value_cols = (
            exact_column(column) for column in df.columns if column not in keys
        )
        return df.select(*keys, F.struct(*value_cols).alias(name))

    packed_dfs = [pack_values(name, df) for name, df in inputs.items()]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        packed_dfs,
    )
    return combined_df.groupBy(*keys).agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in inputs)
    )


def cogroup_single(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    defaults: Mapping[str, Placeholders],
    strict: bool = True,
) -> DataFrame:
    """Like :func:`cogroup` with :func:`single_element` on each input, but without arrays, so groups can be any size.

    Each input becomes a struct column of the same name, holding the key's only row or, if absent, its ``defaults``.
    ``<name>_status`` is ``one``, ``none`` or ``several``. Multiple rows, or no rows and no defaults, fail the job
    if ``strict`` is set and yield null otherwise.
    """
    packed_dfs, aggregates = [], []
    for name, df in inputs.items():
        value_cols = (
            exact_column(column) for column in df.columns if column not in keys
        )
        packed_dfs.append(df.select(*keys, F.struct(*value_cols).alias(name)))
        count = F.count(name)
        record = F.when(count == 1, F.first(name, ignorenulls=True))
        if name in defaults:
            fill_values = _placeholders(df, keys, defaults[name])
            record = record.when(
                count == 0,
                F.struct(
                    *(value.alias(column) for column, value in fill_values.items())
                ),
            )
        if strict:
            record = record.otherwise(
                F.raise_error(F.format_string("expected one value, found %d", count))
            )
        status = F.when(count == 0, "none").when(count == 1, "one").otherwise("several")
        aggregates += [record.alias(name), status.alias(f"{name}_status")]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        packed_dfs,
    )
    return combined_df.groupBy(*keys).agg(*aggregates)


def single_element(array_col: ColumnOrName, default: Column | None = None) -> Column:
    """Return the only element of a cogrouped array. Fail the job if it has several, or is empty with no ``default``."""
    message = F.format_string("expected one value, found %d", F.size(array_col))
    element = value_or_raise(F.get(array_col, 0), F.size(array_col) == 1, message)
    return (
        element
        if default is None
        else F.when(F.size(array_col) == 0, default).otherwise(element)
    )
