"""Executor-side conversion between Arrow batches and native Python values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa

_ROWS_PER_BATCH = 10_000


def values_of(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Common types use NumPy, which is much faster than ``to_pylist``."""
    arrow_type = column.type
    if column.null_count:
        values = [None] * len(column)
        non_null_indices = np.flatnonzero(column.is_valid()).tolist()
        for index, value in zip(non_null_indices, values_of(column.drop_null())):
            values[index] = value
        return values
    if pa.types.is_struct(arrow_type) and arrow_type.num_fields:
        names = [field.name for field in arrow_type]
        return [dict(zip(names, row)) for row in zip(*map(values_of, column.flatten()))]
    if pa.types.is_timestamp(arrow_type) and arrow_type.tz:
        return [
            ts.replace(tzinfo=UTC)
            for ts in column.cast(pa.timestamp("us")).to_numpy().tolist()
        ]
    primitive_checks = (
        pa.types.is_integer,
        pa.types.is_floating,
        pa.types.is_boolean,
        pa.types.is_string,
        pa.types.is_binary,
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if any(check(arrow_type) for check in primitive_checks)
        else column.to_pylist()
    )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def iter_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield the rows of Arrow batches as dicts."""
    for batch in batches:
        yield from values_of(batch.to_struct_array())


def to_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches of at most ``_ROWS_PER_BATCH`` rows."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
