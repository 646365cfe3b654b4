"""Apply user-defined Python functions to rows, ranges and groups.

Rows are transferred to Python in Arrow batches. Prefer native column expressions where possible.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluiceway.functions.arrow_rows import to_record_batches, iter_dicts, iter_tuples
from sluiceway.functions.columns import (
    ColumnOrName,
    as_column,
    pack,
    all_not_null,
    unpack,
)
from sluiceway.functions.text import split_into_chunks
from sluiceway.operators.rows import (
    repartition_work_items,
    repartition_round_robin,
    with_computed,
)

Schema = StructType | str

_KEYS_PER_FLUSH = 100_000


def as_schema(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def make_scalar_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a Python function as an Arrow-optimized scalar UDF."""
    return F.udf(func, return_type, useArrow=True)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[dict[str, Any], Any], Iterable[Sequence]],
    schema: Schema,
    setup: Callable[[], Any] = lambda: None,
    teardown: Callable[[Any], None] = lambda resource: None,
) -> DataFrame:
    """Apply ``func(row, resource)`` to each row, producing zero or more tuples that match ``schema``.

    The row is a dict of all columns, including any timestamp, window or side input. ``setup``
    creates the resource once per task, and ``teardown`` releases it, even after a failure.
    """
    output_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resource = setup()
        try:
            yield from to_record_batches(
                (out for row in iter_dicts(batches) for out in func(row, resource)),
                arrow_schema,
            )
        finally:
            teardown(resource)

    return df.mapInArrow(process_partition, output_schema)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each key's sorted rows, returning the key columns followed by ``schema``.

    ``func`` receives an iterator over tuples of the non-key columns. Spark does the sorting, so no
    group is held in memory, and per-group overhead is far lower than with ``applyInPandas``. Each
    group is still processed by a single task, so pre-aggregate or split hot keys first.
    """
    num_keys = len(keys)
    output_schema = StructType([*df.select(*keys).schema, *as_schema(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(iter_tuples(batches), lambda row: row[:num_keys]):
            for result in func(row[num_keys:] for row in group):
                yield (*key, *result)

    keys_first_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    sorted_df = keys_first_df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(
        lambda batches: to_record_batches(process_groups(batches), arrow_schema),
        output_schema,
    )


def split_ranges(df: DataFrame, length: ColumnOrName, range_size: int) -> DataFrame:
    """Explode each row into ranges of ``range_size`` offsets covering ``[0, length)``, then repartition.

    Adds ``range_start`` and ``range_end``. The row is duplicated for every range, so it should hold
    a reference to any large payload, such as a path, rather than the payload itself.
    """
    if range_size < 1:
        raise ValueError(f"range size must be positive, got {range_size}")
    end = as_column(length).cast("long")
    starts = F.when(end > 0, F.sequence(F.lit(0), end - 1, F.lit(range_size)))
    ranges_df = df.withColumn("range_start", F.explode(starts))
    return repartition_work_items(
        ranges_df.withColumn(
            "range_end", F.least(F.col("range_start") + range_size, end)
        )
    )


def map_text_ranges(
    df: DataFrame,
    text_col: str,
    range_size: int,
    func: Callable[[Column, Column], Column],
    output_col: str,
    context: int = 1,
) -> DataFrame:
    """Split long texts into chunks of ``range_size`` code points and process them in parallel.

    ``func(chunk, preceding_text)`` computes ``output_col`` from a chunk and the ``context`` code
    points before it. It may also reference ``range_start``, ``range_end`` and the other columns.
    Each shuffled row contains only its own chunk, not the full text.
    """
    if range_size < 1 or not 0 <= context <= range_size:
        raise ValueError(
            "need a positive range size and a context no longer than a range"
        )
    chunks = F.col("_pieces")

    def build_range_struct(chunk: Column, index: Column) -> Column:
        start = index.cast("long") * range_size
        preceding_text = F.coalesce(
            F.right(F.get(chunks, index - 1), F.lit(context)), F.lit("")
        )
        bounds = start.alias("range_start"), (start + F.length(chunk)).alias(
            "range_end"
        )
        return F.struct(*bounds, chunk.alias("_piece"), preceding_text.alias("_before"))

    chunked_df = with_computed(df, "_pieces", split_into_chunks(text_col, range_size))
    ranges_df = repartition_round_robin(
        chunked_df.select("*", F.inline(F.transform(chunks, build_range_struct))).drop(
            text_col, "_pieces"
        )
    )
    return ranges_df.withColumn(
        output_col, func(F.col("_piece"), F.col("_before"))
    ).drop("_piece", "_before")


@dataclass(frozen=True)
class Combiner:
    """A user-defined aggregate over the ``inputs`` columns. Rows with a null in any of them are skipped.

    ``create()`` returns an empty accumulator, ``add(accumulator, *arrays)`` adds a batch of a key's
    rows as one NumPy array per input, ``merge(a, b)`` merges two accumulators and ``extract`` returns
    the final value as ``result_type``. The result must not depend on the order of adds and merges.
    """

    inputs: Sequence[str]
    result_type: str
    create: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    extract: Callable[[Any], Any]


def binary_combiner(
    column: str, result_type: str, func: Callable[[Any, Any], Any]
) -> Combiner:
    """Build a combiner from an associative, commutative binary function. Empty input yields null."""

    def merge(left: Any, right: Any) -> Any:
        return right if left is None else left if right is None else func(left, right)

    def add(acc: Any, values: np.ndarray) -> Any:
        return merge(acc, reduce(func, values.tolist()))

    return Combiner(
        [column], result_type, lambda: None, add, merge, lambda result: result
    )


def combine_by_key(
    df: DataFrame, keys: Sequence[str], combiners: Mapping[str, Combiner]
) -> DataFrame:
    """Aggregate by key, returning one result column per combiner.

    Each task performs a map-side combine, so only accumulators are shuffled and a hot key sends
    about one accumulator per input partition to its reduce task.
    """
    combiner_list = list(combiners.values())

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accs_by_key: dict[str, list] = {}
        for batch in batches:
            _accumulate_batch(accs_by_key, batch, combiner_list)
            if len(accs_by_key) >= _KEYS_PER_FLUSH:
                yield _flush_accumulators(accs_by_key)
        yield _flush_accumulators(accs_by_key)

    def merge_partials(partial_rows: Iterator[tuple]) -> Iterator[list]:
        merged = [combiner.create() for combiner in combiner_list]
        for (serialized,) in partial_rows:
            merged = [
                combiner.merge(*pair)
                for combiner, *pair in zip(
                    combiner_list, merged, pickle.loads(serialized)
                )
            ]
        yield [combiner.extract(acc) for combiner, acc in zip(combiner_list, merged)]

    inputs = (
        F.when(all_not_null(*c.inputs), F.struct(*c.inputs)).alias(name)
        for name, c in combiners.items()
    )
    packed_df = df.select(pack(F.struct(*keys)).alias("_key"), *inputs)
    partials_df = packed_df.mapInArrow(
        combine_partition, "_key string, _accumulators binary"
    )
    schema = ", ".join(
        f"`{name}` {combiner.result_type}" for name, combiner in combiners.items()
    )
    result_df = scan_groups(partials_df, ["_key"], [], merge_partials, schema)
    return result_df.withColumn("_key", unpack("_key", df.select(*keys).schema)).select(
        "_key.*", *combiners
    )


def _accumulate_batch(
    accs_by_key: dict[str, list], batch: pa.RecordBatch, combiners: Sequence[Combiner]
) -> None:
    encoded_keys = batch.column(0).dictionary_encode()
    keys = encoded_keys.dictionary.to_pylist()
    for key in keys:
        if key not in accs_by_key:
            accs_by_key[key] = [combiner.create() for combiner in combiners]
    for i, (combiner, inputs) in enumerate(zip(combiners, batch.columns[1:])):
        key_codes = encoded_keys.indices.filter(inputs.is_valid()).to_numpy()
        sort_indices = np.argsort(key_codes, kind="stable")
        arrays = [
            array.to_numpy(zero_copy_only=False)[sort_indices]
            for array in inputs.drop_null().flatten()
        ]
        bounds = np.searchsorted(
            key_codes[sort_indices], np.arange(len(keys) + 1)
        ).tolist()
        for key, start, end in zip(keys, bounds, bounds[1:]):
            if start < end:
                accs_by_key[key][i] = combiner.add(
                    accs_by_key[key][i], *(array[start:end] for array in arrays)
                )


def _flush_accumulators(accs_by_key: dict[str, list]) -> pa.RecordBatch:
    keys = list(accs_by_key)
    serialized = [pickle.dumps(accumulators) for accumulators in accs_by_key.values()]
    accs_by_key.clear()
    return pa.record_batch(
        {
            "_key": pa.array(keys, pa.string()),
            "_accumulators": pa.array(serialized, pa.binary()),
        }
    )
