"""Helpers for referencing, validating and serializing columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def value_or_raise(value: Column, condition: Column, message: Column | str) -> Column:
    """Return ``value`` where ``condition`` is true; any other row fails the job with ``message``."""
    return F.when(condition, value).otherwise(F.raise_error(message))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Build a composite sort key that orders by the columns ascending, nulls first."""
    return F.struct(
        *(as_column(column).alias(f"_{index}") for index, column in enumerate(columns))
    )


def pack(value: Column) -> Column:
    """Serialize a struct or array to JSON so that all types and nulls pass through pandas losslessly."""
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS)


def unpack(text: ColumnOrName, data_type: DataType) -> Column:
    """Deserialize JSON produced by :func:`pack`."""
    return F.from_json(text, data_type, _LOSSLESS_JSON_OPTIONS)
