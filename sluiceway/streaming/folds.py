"""Pane aggregates in addition to the row count: sum, min, max and user-defined combiners."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sluiceway.functions.columns import ColumnOrName, as_column, all_not_null
from sluiceway.operators.user_code import Combiner

_SEQUENCE_REDUCERS = {"sum": sum, "min": min, "max": max}
_BINARY_REDUCERS = {"sum": operator.add, "min": min, "max": max}
_IDENTITIES = {
    "long": {"sum": 0, "min": 2**63 - 1, "max": -(2**63)},
    "double": {"sum": 0.0, "min": math.inf, "max": -math.inf},
}


class NumericAggregate(NamedTuple):
    """An aggregate of a numeric column; see :func:`sum_of`, :func:`min_of` and :func:`max_of`."""

    kind: str
    value: ColumnOrName


def sum_of(column: ColumnOrName) -> NumericAggregate:
    """Define a sum aggregate, which is 0 for empty input."""
    return NumericAggregate("sum", column)


def min_of(column: ColumnOrName) -> NumericAggregate:
    """Define a min aggregate, which is null for empty input."""
    return NumericAggregate("min", column)


def max_of(column: ColumnOrName) -> NumericAggregate:
    """Define a max aggregate, which is null for empty input."""
    return NumericAggregate("max", column)


def get_widened_type(df: DataFrame, column: ColumnOrName) -> str:
    """Return the 64-bit type used to aggregate a numeric column."""
    return (
        "long"
        if isinstance(df.select(column).schema[0].dataType, IntegralType)
        else "double"
    )


@dataclass(frozen=True)
class AggregateLayout:
    """The layout of a list of aggregates, starting with the row count. It holds no ``Column`` objects."""

    names: Sequence[str]
    kinds: Sequence[str]
    types: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, aggregate_specs: Mapping[str, NumericAggregate]
    ) -> tuple[AggregateLayout, list[Column]]:
        """Build the layout and its input columns, replacing nulls with each aggregate's identity value."""
        kinds, value_cols = zip(sum_of(F.lit(1)), *aggregate_specs.values())
        layout = cls(
            ["rows", *aggregate_specs],
            kinds,
            [get_widened_type(df, column) for column in value_cols],
        )
        inputs = zip(value_cols, layout.types, layout.nothing, layout.columns)
        return layout, [
            F.coalesce(as_column(column).cast(data_type), F.lit(identity)).alias(name)
            for column, data_type, identity, name in inputs
        ]

    @cached_property
    def columns(self) -> list[str]:
        """The names of the input columns."""
        return [f"_amount_{name}" for name in self.names]

    @cached_property
    def nothing(self) -> list:
        """The identity value of each aggregate."""
        return [
            _IDENTITIES[data_type][kind]
            for kind, data_type in zip(self.kinds, self.types)
        ]

    @cached_property
    def _of_many(self) -> list[Callable]:
        return [_SEQUENCE_REDUCERS[kind] for kind in self.kinds]

    @cached_property
    def _of_two(self) -> list[Callable]:
        return [_BINARY_REDUCERS[kind] for kind in self.kinds]

    @property
    def fields(self) -> str:
        """The DDL schema of all ``pane_<name>`` fields followed by all ``total_<name>`` fields."""
        ddl_fields = [
            f"{name} {data_type}" for name, data_type in zip(self.names, self.types)
        ]
        return ", ".join(
            f"{scope}_{field}" for scope in ("pane", "total") for field in ddl_fields
        )

    def fold(self, values: Sequence[Sequence]) -> list:
        """Reduce one non-empty sequence of values per aggregate."""
        return [*map(operator.call, self._of_many, values)]

    def add(self, aggregates: Sequence, values: Sequence[Sequence]) -> list:
        """Return the aggregates, each updated with its own non-empty sequence of values."""
        return [
            *map(
                operator.call,
                self._of_two,
                aggregates,
                map(operator.call, self._of_many, values),
            )
        ]

    def merge(self, left: Sequence, right: Sequence) -> list:
        """Merge two lists of partial aggregates."""
        return [*map(operator.call, self._of_two, left, right)]

    def results(self, aggregates: Sequence) -> Sequence:
        """Return the aggregates unchanged as the pane's output values."""
        return aggregates

    def with_nulls(
        self, panes_df: DataFrame, scopes: Sequence[str] = ("pane", "total")
    ) -> DataFrame:
        """Replace min and max identity values, which indicate empty input, with nulls."""
        identities = {
            name: identity
            for name, kind, identity in zip(self.names, self.kinds, self.nothing)
            if kind != "sum"
        }
        identity_by_column = {
            f"{scope}_{name}": identity
            for scope in scopes
            for name, identity in identities.items()
        }
        return panes_df.withColumns(
            {
                name: F.nullif(name, F.lit(identity))
                for name, identity in identity_by_column.items()
            }
        )


@dataclass(frozen=True)
class AccumulatorLayout:
    """Like :class:`AggregateLayout`, for the row count and the accumulators of user-defined combiners."""

    combiners: Mapping[str, Combiner]

    @classmethod
    def of(
        cls, df: DataFrame, combiners: Mapping[str, Combiner]
    ) -> tuple[AccumulatorLayout, list[Column]]:
        """Build the layout and each combiner's columns: a not-null flag, then its inputs with nulls filled with 0."""
        input_cols = []
        for combiner in combiners.values():
            filled_cols = (
                F.coalesce(name, F.lit(0).cast(df.schema[name].dataType))
                for name in combiner.inputs
            )
            input_cols += [all_not_null(*combiner.inputs), *filled_cols]
        layout = cls(dict(combiners))
        return layout, [
            column.alias(name) for column, name in zip(input_cols, layout.columns)
        ]

    @cached_property
    def columns(self) -> list[str]:
        """The names of the input columns."""
        return [
            f"_input_{name}_{i}"
            for name, combiner in self.combiners.items()
            for i in range(len(combiner.inputs) + 1)
        ]

    @property
    def nothing(self) -> list:
        """A new list of empty accumulators."""
        return [0, *(combiner.create() for combiner in self.combiners.values())]

    @property
    def fields(self) -> str:
        """The DDL schema of all ``pane_<name>`` fields followed by all ``total_<name>`` fields."""
        ddl_fields = [
            "rows long",
            *(
                f"{name} {combiner.result_type}"
                for name, combiner in self.combiners.items()
            ),
        ]
        return ", ".join(
            f"{scope}_{field}" for scope in ("pane", "total") for field in ddl_fields
        )

    def add(self, accumulators: Sequence, values: Sequence[Sequence]) -> list:
        """Accumulate a batch of rows, given as one sequence per input column. May mutate the accumulators."""
        columns = iter(values)
        updated = [accumulators[0] + len(values[0])]
        for combiner, acc in zip(self.combiners.values(), accumulators[1:]):
            valid_mask, *inputs = islice(columns, len(combiner.inputs) + 1)
            arrays = (
                map(np.array, inputs)
                if all(valid_mask)
                else (np.asarray(column)[valid_mask] for column in inputs)
            )
            updated.append(combiner.add(acc, *arrays) if any(valid_mask) else acc)
        return updated

    def merge(self, left: Sequence, right: Sequence) -> list:
        """Merge two lists of accumulators. Neither input may be reused afterwards."""
        merge_inputs = zip(self.combiners.values(), left[1:], right[1:])
        return [
            left[0] + right[0],
            *[
                combiner.merge(left_acc, right_acc)
                for combiner, left_acc, right_acc in merge_inputs
            ],
        ]

    def results(self, accumulators: Sequence) -> list:
        """Extract the pane's output values, deep-copied because a result may alias its accumulator."""
        outputs = [
            combiner.extract(acc)
            for combiner, acc in zip(self.combiners.values(), accumulators[1:])
        ]
        return [accumulators[0], *pickle.loads(pickle.dumps(outputs))]

    def with_nulls(self, panes_df: DataFrame) -> DataFrame:
        """Return the panes unchanged, since combiners define their own results for empty input."""
        return panes_df
