"""Validate, route, flatten and repartition rows, and reassign their timestamps.

Plain projections and filters need no helper: use ``select`` and ``where``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import (
    ColumnOrName,
    as_column,
    value_or_raise,
    all_not_null,
)
from sluiceway.functions.times import ZERO_DURATION, micros
from sluiceway.operators.sizes import estimate_size_bytes
from sluiceway.session import get_core_count, get_shuffle_partitions

MAX_TASKS = 100_000
_WORTH_SPREADING_BYTES = 256 << 10
_SPLIT_BYTES = 16 << 20


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation. Rejected rows have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(
    rows: DataFrame, rejection_rules: Mapping[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected, using the first matching rule's name as the ``reason``."""
    reason = F.coalesce(
        *(F.when(rule, name) for name, rule in rejection_rules.items()),
        F.lit(None).cast("string"),
    )
    return ValidationResult(
        rows.filter(reason.isNull()),
        rows.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def with_computed(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Catalyst inlines an ordinary column's expression into every filter that references it, which
    parses the same line many times. Wrapping it in a generator acts as an optimization barrier.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def parse_delimited(
    rows: DataFrame,
    line_col: ColumnOrName,
    field_parsers: Mapping[str, Callable[[Column], Column]],
    required_fields: Sequence[str],
    delimiter: str = ",",
) -> DataFrame:
    """Split each line into an array of tokens, then add a column per field parser and a ``parsed`` flag.

    ``parsed`` is true if all ``required_fields`` are non-null. ``delimiter`` is a regular expression.
    """
    tokenized_df = with_computed(rows, "_pieces", F.split(line_col, delimiter))
    record = F.struct(
        *(
            parser(F.col("_pieces")).alias(name)
            for name, parser in field_parsers.items()
        )
    )
    parsed_df = with_computed(tokenized_df, "_record", record)
    is_parsed = all_not_null(*(F.col("_record")[name] for name in required_fields))
    new_cols = {name: F.col("_record")[name] for name in field_parsers} | {
        "parsed": is_parsed
    }
    return parsed_df.withColumns(new_cols).drop("_pieces", "_record")


def flatten(
    rows: DataFrame, array_col: ColumnOrName, name: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into one row per element, returning the column ``name`` followed by ``keep_cols``."""
    return rows.select(F.explode(array_col).alias(name), *keep_cols)


@dataclass(frozen=True)
class TaggedOutputs:
    """Disjoint outputs of one DataFrame. ``together`` is their union and ``tag`` is the discriminator column."""

    together: DataFrame
    tag: str
    names: Sequence[int | str]

    def __getitem__(self, name: int | str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        return self.together.filter(F.col(self.tag) == name).drop(self.tag)

    def __iter__(self) -> Iterator[DataFrame]:
        return (self[name] for name in self.names)


def partition(
    rows: DataFrame, num_outputs: int, index: Column, tag_col: str = "output_index"
) -> TaggedOutputs:
    """Split rows into ``num_outputs`` outputs. An ``index`` that is null or out of range fails the job."""
    if num_outputs < 1:
        raise ValueError(f"need at least one output, got {num_outputs}")
    message = F.format_string(f"output index %s is outside 0..{num_outputs - 1}", index)
    valid_index = value_or_raise(
        index.cast("int"), index.between(0, num_outputs - 1), message
    )
    return TaggedOutputs(
        rows.withColumn(tag_col, valid_index), tag_col, range(num_outputs)
    )


def route(
    rows: DataFrame, conditions: Mapping[str, Column], tag_col: str = "output_name"
) -> TaggedOutputs:
    """Route each row to every named output whose condition it matches, which may be zero or more."""
    names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return TaggedOutputs(
        rows.withColumn(tag_col, F.explode(names)), tag_col, list(conditions)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, e.g. to write it to multiple sinks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def reassign_timestamps(
    rows: DataFrame,
    old_time_col: ColumnOrName,
    new_time_col: ColumnOrName,
    allowed_skew: timedelta = ZERO_DURATION,
    strict: bool = True,
) -> DataFrame:
    """Add ``new_time`` and ``status``. Timestamps may move forward freely, or back by up to ``allowed_skew``.

    The status is ``ok``, ``null_time`` or ``too_early``. Invalid rows fail the job if ``strict``
    is set, and otherwise get a null ``new_time``.
    """
    timestamp = as_column(new_time_col)
    too_early = F.unix_micros(old_time_col) - F.unix_micros(timestamp) > micros(
        allowed_skew
    )
    status = (
        F.when(timestamp.isNull(), "null_time")
        .when(too_early, "too_early")
        .otherwise("ok")
    )
    if strict:
        rows = rows.filter(
            value_or_raise(
                F.lit(True), status == "ok", F.concat(F.lit("cannot restamp: "), status)
            )
        )
    return rows.withColumns(
        {"status": status, "new_time": F.when(status == "ok", timestamp)}
    )


def union_all(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name. Mismatched types raise ``TypeError`` instead of being widened."""
    for other_df in other_dfs:
        if dict(other_df.dtypes) != dict(first_df.dtypes):
            raise TypeError(
                f"cannot unite {first_df.schema.simpleString()} and {other_df.schema.simpleString()}"
            )
    return reduce(lambda left, right: left.unionByName(right), other_dfs, first_df)


def repartition_round_robin(
    rows: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Distribute rows evenly across partitions, regardless of key."""
    return rows.repartition(num_partitions or get_shuffle_partitions(rows.sparkSession))


def repartition_work_items(
    work_items_df: DataFrame, max_tasks: int = MAX_TASKS
) -> DataFrame:
    """Repartition a few large work items, such as files or key ranges, to about one per task."""
    return work_items_df.repartition(min(max(work_items_df.count(), 1), max_tasks))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row processing.

    Tiny inputs don't justify the shuffle and large ones already have a split per core. Both are
    skipped, so the shuffle never exceeds a few megabytes per core.
    """
    cores = get_core_count(rows.sparkSession)
    should_repartition = (
        _WORTH_SPREADING_BYTES < estimate_size_bytes(rows) < cores * _SPLIT_BYTES
        and len(rows.inputFiles()) < cores
    )
    return rows.repartition(cores) if should_repartition else rows
