"""Buffer rows until a processing-time timer fires."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import pack, unpack
from sluiceway.streaming.state import TimeDomain, Rows, StateUpdate, process_keyed
from sluiceway.streaming.topics import deduplicate_within_partitions
from sluiceway.streaming.triggers import AfterDelay

_TIMESTAMP_COLUMNS = ("buffered_at", "due_at", "flushed_at")


def flush_by_wall_clock(
    stream: DataFrame, keys: Sequence[str], wait: AfterDelay, lanes: int = 1
) -> DataFrame:
    """Buffer each key's rows and flush them once ``wait`` has elapsed since the first, even without new input.

    Adds ``buffered_at``, the timer's ``due_at``, and ``flushed_at``, the start of the first micro-batch
    at or after ``due_at``. Each key's buffer is salted across ``lanes`` state entries. All of them are
    notified of the key's input in the same micro-batch, so they share one due time.
    """
    value_struct = F.struct(*(name for name in stream.columns if name not in keys))
    packed = stream.select(*keys, pack(value_struct).alias("_row")).withColumn(
        "_lane", F.pmod(F.hash("_row"), F.lit(lanes))
    )
    schema = ", ".join(
        ["_row string", *(f"{name} long" for name in _TIMESTAMP_COLUMNS)]
    )
    timer_markers = deduplicate_within_partitions(stream.select(*keys)).withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    )
    combined = packed.unionByName(timer_markers.withColumn("_row", F.lit("")))
    flushed = process_keyed(
        combined,
        [*keys, "_lane"],
        [],
        partial(_update_state, wait),
        schema,
        TimeDomain.WALL,
    )
    return flushed.withColumn(
        "_row", unpack("_row", stream.select(value_struct).schema[0].dataType)
    ).select(
        *keys,
        "_row.*",
        *(F.timestamp_micros(name).alias(name) for name in _TIMESTAMP_COLUMNS),
    )


def _update_state(
    wait: AfterDelay, state: tuple | None, rows: Rows | None, now: int
) -> StateUpdate:
    """Flush the buffer if due, then add new rows. An empty buffer still tracks its key's due time for later rows."""
    due_at, buffer = state or (wait.due(now), [])
    flushed = []
    if due_at <= now:
        flushed = [(row, buffered_at, due_at, now) for row, buffered_at in buffer]
        if not rows:
            return StateUpdate(None, flushed)
        due_at, buffer = wait.due(now), []
    if rows:
        buffer.extend((row, now) for row in rows["_row"] if row)
    return StateUpdate((due_at, buffer), flushed, due_at)
