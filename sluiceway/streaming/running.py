"""Order-dependent streaming operators per key: running sums, distinct members, lagged values and batches.

Although these are logically sequential, no task processes all rows of a key. The state store holds only
a small summary per key, updated from pre-aggregated input. The rows themselves bypass the state store, and
each micro-batch resumes from the summary using the distributed operators in ``operators.ordering``.

Rows are ordered by arrival time, then by an integer ``tie_breaker``. A stream from ``assign_open_windows``
keeps state per window until the window expires; any other stream keeps state indefinitely.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column, pack, unpack
from sluiceway.functions.numbers import floor_div
from sluiceway.operators.aggregates import collect_sorted
from sluiceway.operators.ordering import with_lag, with_running_sums
from sluiceway.operators.windows import WINDOW
from sluiceway.streaming.clock import (
    ARRIVAL,
    DEADLINE,
    get_deadline_keys,
    clear_watermark,
)
from sluiceway.streaming.folds import get_widened_type
from sluiceway.streaming.runs import StagedStream
from sluiceway.streaming.state import Rows, StateUpdate, process_keyed, rank_within_keys
from sluiceway.streaming.topics import deduplicate
from sluiceway.streaming.triggers import NEVER

_ROW_TYPE = "_role"
_ROW, _TOTAL, _MEMBERS, _CARRIED, _EXPIRED = range(5)


def running_sums(
    stream: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    sums: Mapping[str, ColumnOrName],
) -> StagedStream:
    """Add per-key running ``sums``, up to and including the current row."""
    group_keys = _get_grouping_columns(stream, keys)
    sum_names = list(sums)
    rows = stream.withColumns(_build_sum_inputs(stream, sums))
    totals = rows.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in sum_names)
    )

    def add_running_sums(batch: DataFrame) -> DataFrame:
        return _filter_accepted_rows(
            _derive_running_sums_from_totals(
                _TOTAL,
                batch,
                group_keys,
                tie_breaker,
                {name: name for name in sum_names},
            )
        )

    return StagedStream(
        _union_with_state(rows, totals.withColumn(_ROW_TYPE, F.lit(_TOTAL))), "update"
    ).then(add_running_sums)


def with_running_members(
    stream: DataFrame,
    keys: Sequence[str],
    member: str,
    tie_breaker: str,
    sums: Mapping[str, ColumnOrName],
) -> StagedStream:
    """Add a running distinct member count per key and running ``sums`` per member, including the current row.

    ``is_new`` flags a member's first row and ``members`` holds the distinct count. Each member has
    its own state entry, so there is no limit on the number of members per key.
    """
    group_keys = _get_grouping_columns(stream, keys)
    sum_names = ["_visits", *sums]
    rows = stream.withColumns(
        {"_visits": F.lit(1).cast("long"), **_build_sum_inputs(stream, sums)}
    )
    # Each branch of a stream rescans the source, so a single branch counts each row for both its member and its key.
    # Update mode only emits keys that receive input, so every row adds 0 to its key's member count.
    is_total = F.col(_ROW_TYPE) == _TOTAL
    row_deltas = rows.select(
        *group_keys,
        member,
        *sum_names,
        F.explode(F.lit([_TOTAL, _MEMBERS])).alias(_ROW_TYPE),
    ).withColumns(
        {
            **{name: F.when(is_total, F.col(name)) for name in [member, *sums]},
            "_members": F.when(~is_total, 0),
        }
    )
    new_members = deduplicate(rows.select(*group_keys, member)).select(
        *group_keys, F.lit(1).alias("_members")
    )
    deltas = row_deltas.unionByName(
        new_members.withColumn(_ROW_TYPE, F.lit(_MEMBERS)), allowMissingColumns=True
    )
    totals = deltas.groupBy(*group_keys, member, _ROW_TYPE).agg(
        *(F.sum(name).alias(name) for name in [*sum_names, "_members"])
    )

    def add_member_metrics(batch: DataFrame) -> DataFrame:
        batch, max_member_rows, max_key_rows = _get_row_bounds_from_state(batch)
        member_sums = {name: name for name in sum_names}
        summed = _derive_running_sums_from_totals(
            _TOTAL,
            batch,
            [*group_keys, member],
            tie_breaker,
            member_sums,
            max_member_rows,
        )
        flagged = summed.filter(F.col(_ROW_TYPE) != _TOTAL).withColumn(
            "is_new", F.col("_visits") == 1
        )
        count_input = F.when(
            F.col(_ROW_TYPE) == _ROW, F.col("is_new").cast("long")
        ).otherwise(F.col("_members"))
        counted = _derive_running_sums_from_totals(
            _MEMBERS,
            flagged,
            group_keys,
            tie_breaker,
            {"members": count_input},
            max_key_rows,
        )
        return _filter_accepted_rows(counted).drop("_visits", "_members")

    return StagedStream(_union_with_state(rows, totals), "update").then(
        add_member_metrics
    )


def with_previous_values(
    stream: DataFrame, keys: Sequence[str], tie_breaker: str, values: Mapping[str, str]
) -> StagedStream:
    """Add ``values`` from the previous row with the same key, or nulls for a key's first row."""
    group_keys = [
        name for name in _get_grouping_columns(stream, keys) if name != DEADLINE
    ]

    def add_previous_values(batch: DataFrame) -> DataFrame:
        lagged = with_lag(batch, group_keys, [ARRIVAL, tie_breaker], values)
        return lagged.filter(F.col(_ROW_TYPE) == _ROW).drop(_ROW_TYPE, "_weight")

    return StagedStream(_with_last_rows(stream, group_keys, tie_breaker, 1)).then(
        add_previous_values
    )


def group_into_batches(
    stream: DataFrame, keys: Sequence[str], tie_breaker: str, value: str, size: int
) -> StagedStream:
    """Emit batches of ``size`` consecutive values per key as they fill, flushing any partial batch at expiry.

    Returns the keys, any window columns, a zero-based ``batch_index``, ``batch_size`` and ``members``.
    """
    if size < 1:
        raise ValueError(f"batch size must be positive, got {size}")
    group_keys = [
        name for name in _get_grouping_columns(stream, keys) if name != DEADLINE
    ]

    def build_batches(batch: DataFrame) -> DataFrame:
        numbered = with_running_sums(
            batch, group_keys, [ARRIVAL, tie_breaker], {"_position": "_weight"}
        )
        is_full = F.max("_position") % size == 0
        is_ready = F.when(is_full, F.min(_ROW_TYPE) == _ROW).otherwise(
            F.max(_ROW_TYPE) == _EXPIRED
        )
        batches = numbered.groupBy(
            *group_keys, floor_div(F.col("_position") - 1, size).alias("batch_index")
        ).agg(
            F.count(F.lit(1)).cast("int").alias("batch_size"),
            collect_sorted(value, ["_position"]).alias("members"),
            is_ready.alias("_ready"),
        )
        return batches.filter("_ready").drop("_ready")

    return StagedStream(
        _with_last_rows(stream, group_keys, tie_breaker, max(size - 1, 1))
    ).then(build_batches)


def _get_grouping_columns(stream: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        *keys,
        *(bound for bound in WINDOW if bound in stream.columns),
        *get_deadline_keys(stream),
    ]


def _build_sum_inputs(
    stream: DataFrame, sums: Mapping[str, ColumnOrName]
) -> dict[str, Column]:
    return {
        name: F.zeroifnull(value).cast(get_widened_type(stream, value))
        for name, value in sums.items()
    }


def _union_with_state(rows: DataFrame, state_rows: DataFrame) -> DataFrame:
    """Union the input rows with the stateful operator's output, distinguished by the row type column."""
    tagged = clear_watermark(rows).withColumn(_ROW_TYPE, F.lit(_ROW))
    return tagged.unionByName(clear_watermark(state_rows), allowMissingColumns=True)


def _get_row_bounds_from_state(batch: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the filtered micro-batch and upper bounds on its rows per member and per key, including totals.

    The bounds are computed from state rows only. These don't cover windows that had already expired, so rows
    in such windows, which would be dropped later anyway, are filtered out here.
    """
    row_bounds = [
        F.zeroifnull(F.max(F.when(F.col(_ROW_TYPE) == row_type, F.col("_visits")))) + 1
        for row_type in (_TOTAL, _MEMBERS)
    ]
    expiry = F.coalesce(*map(F.unix_micros, get_deadline_keys(batch)), F.lit(NEVER))
    max_member_rows, max_key_rows, min_expiry = (
        batch.filter(F.col(_ROW_TYPE) != _ROW).agg(*row_bounds, F.min(expiry)).first()
    )
    return batch.filter(expiry >= min_expiry), max_member_rows, max_key_rows


def _derive_running_sums_from_totals(
    total_row_type: int,
    batch: DataFrame,
    keys: Sequence[str],
    tie_breaker: str,
    sums: Mapping[str, ColumnOrName],
    max_key_rows: int | None = None,
) -> DataFrame:
    """Derive running sums from each key's ``total_row_type`` row, which holds its end-of-batch totals.

    Rows are scanned in reverse arrival order. The totals row has a null arrival time, so it sorts
    first. Each row's running sum is then the total minus the values of all later rows.
    """
    is_total = F.col(_ROW_TYPE) == total_row_type
    is_input_row = F.col(_ROW_TYPE) == _ROW
    reverse_order = [F.bitwise_not(F.unix_micros(ARRIVAL)), F.bitwise_not(tie_breaker)]
    deltas = {
        f"_until_{name}": F.when(is_total, as_column(value)).when(
            is_input_row, -as_column(value)
        )
        for name, value in sums.items()
    }
    sum_inputs = {**deltas, "_counted": is_total.cast("long")}
    summed = with_running_sums(
        batch, keys, reverse_order, sum_inputs, max_key_rows=max_key_rows
    )
    inclusive_sums = {
        name: F.col(f"_until_{name}") + as_column(value) for name, value in sums.items()
    }
    return summed.withColumns(inclusive_sums).drop(*deltas)


def _filter_accepted_rows(batch: DataFrame) -> DataFrame:
    """Return the input rows, excluding late rows that the stateful operator dropped by watermark."""
    return batch.filter((F.col(_ROW_TYPE) == _ROW) & (F.col("_counted") > 0)).drop(
        _ROW_TYPE, "_counted", DEADLINE
    )


def _with_last_rows(
    stream: DataFrame, keys: Sequence[str], tie_breaker: str, count: int
) -> DataFrame:
    """Union the stream with each key's previous ``count`` rows, emitted when the key gets new rows or expires.

    ``_weight`` is the number of rows that a row represents: itself plus any evicted immediately before it.
    """
    # The arrival time and tie breaker are stored as numbers, so only the remaining columns need serializing.
    payload_columns = [
        name
        for name in stream.columns
        if name not in (*keys, DEADLINE, ARRIVAL, tie_breaker)
    ]
    state_columns = {"_at": F.unix_micros(ARRIVAL), "_tie": F.col(tie_breaker)}
    if payload_columns:
        state_columns["_row"] = pack(F.struct(*payload_columns))
    state_input = stream.select(
        *keys,
        (F.unix_micros(DEADLINE) if get_deadline_keys(stream) else F.lit(NEVER)).alias(
            "_expiry"
        ),
        F.lit(1).cast("long").alias("_weight"),
        *(value.alias(name) for name, value in state_columns.items()),
    )

    def keep_last_rows(batch: pa.RecordBatch) -> pa.Table:
        sorted_rows, ranks, group_sizes = rank_within_keys(batch, ["_at", "_tie"])
        min_rank = np.maximum(group_sizes - count, 0)
        weights = pa.array(np.where(ranks == min_rank, ranks + 1, 1))
        return (
            sorted_rows.drop_columns("_weight")
            .append_column("_weight", weights)
            .filter(ranks >= min_rank)
        )

    schema = state_input.select(
        F.lit(_CARRIED).alias(_ROW_TYPE), "_weight", *state_columns
    ).schema
    update_state = partial(_update_last_rows_state, count, list(state_columns))
    state_rows = process_keyed(
        state_input, keys, ["_at", "_tie"], update_state, schema, reduce=keep_last_rows
    )
    if payload_columns:
        state_rows = state_rows.withColumn(
            "_row", unpack("_row", stream.select(*payload_columns).schema)
        ).select("*", "_row.*")
    restored = state_rows.withColumns(
        {ARRIVAL: F.timestamp_micros("_at"), tie_breaker: F.col("_tie")}
    ).drop(*state_columns)
    return _union_with_state(
        stream.drop(DEADLINE).withColumn("_weight", F.lit(1).cast("long")), restored
    )


def _update_last_rows_state(
    count: int, kept: Sequence[str], state: tuple | None, rows: Rows | None, now: int
) -> StateUpdate:
    expiry, total_rows, buffered_rows = state or (int(rows["_expiry"][0]), 0, [])
    weights = [total_rows - len(buffered_rows) + 1, *[1] * (len(buffered_rows) - 1)]
    output = [
        (_CARRIED if rows else _EXPIRED, weight) + row
        for weight, row in zip(weights, buffered_rows)
    ]
    if not rows:
        return StateUpdate(None, output)
    latest_rows = zip(*[rows[name][-count:].tolist() for name in kept])
    state = (
        expiry,
        total_rows + int(rows["_weight"].sum()),
        [*buffered_rows, *latest_rows][-count:],
    )
    return StateUpdate(state, output, expiry if expiry < NEVER else None)
