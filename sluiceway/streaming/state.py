"""Keyed state and timers for user-defined Python logic.

PySpark builds several pandas DataFrames for every ``applyInPandasWithState`` group, which takes milliseconds, and
retains them until the task has enough output to send. Each group here is therefore a hash bucket of keys, with one
entry in Spark's state store and the earliest timeout of its keys. A micro-batch rewrites only the buckets in which a
key has input or a due timer, and deserializes the state of only those keys.

Updated state is only flushed from Python along with a full output batch. A bucket therefore emits placeholder rows in
proportion to its state size, which are filtered out immediately, so that a task with little output doesn't accumulate
the state of all its keys. Spark sends a task all its timed-out buckets at once, so they are stored compressed.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import timedelta
from enum import Enum
from itertools import batched, pairwise, repeat
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StringType, StructField, StructType

from sluiceway.functions.columns import pack, unpack
from sluiceway.functions.times import MICROSECOND, micros
from sluiceway.operators.user_code import Schema, as_schema
from sluiceway.streaming.clock import DEADLINE, with_deadline

KEY = "_key"
BUCKETS_SETTING = "spark.sluiceway.state.buckets"
DEFAULT_BUCKETS = 2_048
_BUCKET = "_bucket"
_BYTES_PER_REDUCE = 4 << 20
_ROWS_PER_BUNDLE = 16
_ROWS_PER_FRAME = 10_000
_STATE_BYTES_PER_PLACEHOLDER = 1_024

Rows = Mapping[str, np.ndarray]
Reduce = Callable[[pa.RecordBatch], pa.Table]


class TimeDomain(Enum):
    """The clock that a key's timer is measured against."""

    WATERMARK = GroupStateTimeout.EventTimeTimeout
    WALL = GroupStateTimeout.ProcessingTimeTimeout


class StateUpdate(NamedTuple):
    """The result of processing a key: its new state (None removes the key), output rows and next timer."""

    state: Any
    output: Iterable[tuple] = ()
    wake_at: int | None = None


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of state buckets. More buckets favor small micro-batches; fewer favor large ones."""
    buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    if buckets < 1:
        raise ValueError(f"{BUCKETS_SETTING} must be positive, got {buckets}")
    return buckets


def process_keyed(
    stream: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    update_fn: Callable[[Any, Rows | None, int], StateUpdate],
    schema: Schema,
    time_domain: TimeDomain = TimeDomain.WATERMARK,
    reduce: Reduce | None = None,
    tick: timedelta = MICROSECOND,
) -> DataFrame:
    """Call ``update_fn`` for each key that has new rows or a due timer. Returns the keys plus ``schema``.

    ``update_fn(state, rows, now)`` receives the key's state or None, its rows in this micro-batch as one
    array per column, sorted by ``order_by`` (None when only the timer is due), and the clock in epoch
    microseconds, rounded down to a multiple of ``tick``. State must be plain data: a scalar, or a list,
    set, dict or tuple of plain data. Integer columns must not contain nulls.

    Every task bundles a bucket's rows into arrays before the shuffle, but a single task still receives all
    of a key's rows in a micro-batch. To limit skew from hot keys, ``reduce`` can pre-aggregate each Arrow
    batch; the keys are packed into the batch's ``KEY`` column.
    """
    value_cols = [
        name for name in stream.columns if name not in keys and name != DEADLINE
    ]
    output_schema = StructType(
        [StructField(KEY, StringType()), *as_schema(schema)]
    ).toNullable()
    tick_micros = micros(tick)

    def update_keys(
        key_states: dict[str, tuple[float, bytes]],
        rows_by_key: dict[str, Rows],
        now_millis: int,
    ) -> Iterator[tuple]:
        timed_out = {
            key: None
            for key, (timeout, _) in key_states.items()
            if timeout < now_millis
        }
        for key, rows in (timed_out | rows_by_key).items():
            state = pickle.loads(key_states.pop(key)[1]) if key in key_states else None
            update = update_fn(
                state, rows, now_millis * 1000 // tick_micros * tick_micros
            )
            if update.state is not None:
                key_states[key] = _compute_timeout(
                    update.wake_at, tick_micros, now_millis
                ), pickle.dumps(update.state)
            for row in update.output:
                yield key, *row

    def update_bucket(
        frames: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[tuple]:
        now_millis = (
            group_state.getCurrentWatermarkMs()
            if time_domain is TimeDomain.WATERMARK
            else group_state.getCurrentProcessingTimeMs()
        )
        key_states = (
            pickle.loads(zlib.decompress(group_state.get[0]))
            if group_state.exists
            else {}
        )
        rows_by_key = (
            {}
            if group_state.hasTimedOut
            else _group_rows_by_key(frames, value_cols, order_by)
        )
        yield from update_keys(key_states, rows_by_key, now_millis)
        if key_states:
            compressed = zlib.compress(pickle.dumps(key_states), zlib.Z_BEST_SPEED)
            group_state.update((compressed,))
            _set_timeout(
                group_state,
                time_domain,
                min(timeout for timeout, _ in key_states.values()),
                now_millis,
            )
            yield from repeat(
                (None,) * len(output_schema),
                len(compressed) // _STATE_BYTES_PER_PLACEHOLDER,
            )
        else:
            group_state.remove()

    def process_bucket(
        _: tuple, frames: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        for output_rows in batched(update_bucket(frames, group_state), _ROWS_PER_FRAME):
            yield pd.DataFrame(
                list(output_rows), columns=output_schema.names, dtype=object
            )

    # Pack timestamps as integers, which is several times cheaper than formatting and parsing them.
    timestamp_keys = [
        name for name, dtype in stream.select(*keys).dtypes if dtype == "timestamp"
    ]
    encoded = stream.withColumns({name: F.unix_micros(name) for name in timestamp_keys})
    packed = encoded.select(pack(F.struct(*keys)).alias(KEY), *value_cols)
    bucket = F.pmod(F.xxhash64(KEY), F.lit(get_bucket_count(stream.sparkSession)))
    bucketed = packed.withColumn(_BUCKET, bucket)
    bundle_schema = bucketed.withColumns(
        {name: F.array(name) for name in packed.columns}
    ).schema.toNullable()
    bundles = bucketed.mapInArrow(
        lambda batches: _bundle_by_bucket(batches, reduce), bundle_schema
    )
    # A null deadline stops Spark from dropping late rows; ``update_fn`` decides what counts as late.
    groups = with_deadline(bundles, F.lit(None).cast("timestamp")).groupBy(_BUCKET)
    padded = groups.applyInPandasWithState(
        process_bucket, output_schema, "state binary", "append", time_domain.value
    )
    results = padded.where(F.col(KEY).isNotNull())
    unpacked = results.withColumn(
        KEY, unpack(KEY, encoded.select(*keys).schema)
    ).select(f"{KEY}.*", *output_schema.names[1:])
    return unpacked.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_keys}
    )


def aggregate_batch(batch: pa.RecordBatch, aggregates: Mapping[str, str]) -> pa.Table:
    """Compute the sum, min or max of the named columns, grouped by all other columns. For use in a ``reduce``."""
    groups = pa.table(batch).group_by(
        [name for name in batch.schema.names if name not in aggregates], False
    )
    aggregated = groups.aggregate(list(aggregates.items()))
    return aggregated.rename_columns(
        {f"{name}_{func}": name for name, func in aggregates.items()}
    )


def rank_within_keys(
    batch: pa.RecordBatch, order_by: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted batch, each row's 0-based rank in its key, and its key's row count. For use in a ``reduce``."""
    key_codes = batch[KEY].dictionary_encode().indices.to_numpy()
    sort_indices = np.lexsort(
        [*(batch[name].to_numpy() for name in reversed(order_by)), key_codes]
    )
    group_sizes = np.bincount(key_codes)
    return (
        pa.table(batch.take(sort_indices)),
        _ranks(group_sizes),
        np.repeat(group_sizes, group_sizes),
    )


def _ranks(group_sizes: np.ndarray) -> np.ndarray:
    """Return each row's 0-based position within consecutive groups of the given sizes."""
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches, but only up to a few megabytes, since reducing and sorting copy them several times."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BYTES_PER_REDUCE:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _bundle_by_bucket(
    batches: Iterator[pa.RecordBatch], reduce: Reduce | None
) -> Iterator[pa.RecordBatch]:
    """Pack rows into bundles, each holding a bucket ID and a few of that bucket's rows as one list per column.

    Spark sends Python a fixed number of bundles at a time, so they must be small. Bundles span keys, so they fill
    up even when each key has few rows.
    """
    for batch in _coalesce_batches(batches):
        rows, buckets = batch.drop_columns(_BUCKET), batch[_BUCKET].to_numpy()
        if reduce:
            rows = reduce(rows).select(rows.schema.names).cast(rows.schema)
            buckets = buckets[pc.index_in(rows[KEY], batch[KEY]).to_numpy()]
        sort_indices = np.argsort(buckets, kind="stable")
        offsets = np.flatnonzero(
            _ranks(np.unique(buckets, return_counts=True)[1]) % _ROWS_PER_BUNDLE == 0
        )
        columns = (
            column.combine_chunks()
            for column in pa.table(rows).take(sort_indices).columns
        )
        list_arrays = (
            pa.ListArray.from_arrays(np.append(offsets, len(buckets)), column)
            for column in columns
        )
        yield pa.record_batch(
            [*list_arrays, buckets[sort_indices[offsets]]], batch.schema.names
        )


def _group_rows_by_key(
    frames: Iterator[pd.DataFrame], value_cols: Sequence[str], order_by: Sequence[str]
) -> dict[str, Rows]:
    """Unpack a bucket's bundles into one sorted array per key and column, releasing each frame once it is read."""
    chunks = {name: [] for name in (KEY, *value_cols)}
    for frame in frames:
        for name, bundles in zip(frame.columns, frame.to_numpy().T):
            if name in chunks:
                chunks[name].append(np.concatenate(bundles))
    key_codes, keys = pd.factorize(np.concatenate(chunks.pop(KEY)))
    columns = {name: np.concatenate(chunks.pop(name)) for name in value_cols}
    sort_indices = np.lexsort(
        [*(columns[name] for name in reversed(order_by)), key_codes]
    )
    columns = {name: columns.pop(name)[sort_indices] for name in value_cols}
    key_ranges = zip(keys, pairwise([0, *np.bincount(key_codes).cumsum().tolist()]))
    return {
        key: {name: column[start:stop] for name, column in columns.items()}
        for key, (start, stop) in key_ranges
    }


def _compute_timeout(
    timer_micros: int | None, tick_micros: int, now_millis: int
) -> float:
    """Return the millisecond before the timer's tick, since a timeout only fires once the clock is past it."""
    if timer_micros is None:
        return math.inf
    return max((timer_micros + -timer_micros % tick_micros - 1) // 1000, now_millis, 1)


def _set_timeout(
    group_state: GroupState, time_domain: TimeDomain, timeout: float, now_millis: int
) -> None:
    if timeout == math.inf:
        return
    if time_domain is TimeDomain.WALL:
        group_state.setTimeoutDuration(max(timeout - now_millis, 1))
    else:
        group_state.setTimeoutTimestamp(timeout)
