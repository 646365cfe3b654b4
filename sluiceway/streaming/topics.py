"""Topics backed by directories of Parquet files, and helpers for their messages.

A topic is an append-only table that streams read in publish order. Besides messages it may contain
heartbeats, which only advance the watermark so that windows close while the topic is idle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.functions.times import (
    MILLISECOND,
    ZERO_DURATION,
    parse_message_time,
    shift_time,
)
from sluiceway.operators.rows import with_computed
from sluiceway.operators.user_code import Schema, as_schema
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.tables import FolderTable
from sluiceway.streaming.clock import ARRIVAL, DEADLINE, with_clock, with_deadline

WATERMARK_DELAY_SETTING = "spark.sluiceway.topic.disorderMillis"
DEFAULT_WATERMARK_DELAY_MILLIS = 10_000
END_OF_STREAM = datetime(9999, 12, 31, tzinfo=UTC)
_HEARTBEAT = "_heartbeat"


def publish(df: DataFrame, topic: str) -> None:
    """Atomically publish rows to a topic."""
    FolderTable(df.sparkSession, topic).append_once(df, uuid.uuid4().hex)


def create_heartbeat(spark: SparkSession, timestamp: datetime | Column) -> DataFrame:
    """Create a row that advances the clock to ``timestamp`` when published. ``END_OF_STREAM`` closes every window."""
    return spark.range(0, 1, numPartitions=1).select(F.lit(timestamp).alias(_HEARTBEAT))


def read_topic(
    spark: SparkSession,
    topic: str,
    schema: Schema,
    clock: str | None = ARRIVAL,
    disorder: timedelta | None = None,
    where: Column | None = None,
    batch_bytes: int | None = None,
    clock_shift: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Stream the declared columns of a topic, or of any Parquet file or directory.

    The ``clock`` column of the rows matching ``where`` drives the watermark, as in ``with_clock``.
    ``disorder`` is the watermark delay; it defaults to a session config, so a deployment can set it for any job.
    ``clock_shift`` is added to the ``clock`` column to support times before 1970, where Spark's watermark starts.

    ``batch_bytes`` caps the micro-batch size. It is only allowed on streams without a clock, since it may split
    a published batch, whose first part would then close windows before the rest is read.
    """
    if batch_bytes and clock:
        raise ValueError("a stream with a clock must read whole publications")
    if disorder is None:
        disorder = (
            int(
                spark.conf.get(
                    WATERMARK_DELAY_SETTING, str(DEFAULT_WATERMARK_DELAY_MILLIS)
                )
            )
            * MILLISECOND
        )
    path = SharedPath(spark, topic)
    reader = spark.readStream.schema(
        StructType(list(as_schema(schema))).add(_HEARTBEAT, TimestampType())
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source only accepts directories and globs, so pass a single file as a glob.
    source_path = f"{path.parent}/{{{path.name}}}" if path.is_file() else str(path)
    stream = reader.option("recursiveFileLookup", True).parquet(source_path)
    is_heartbeat = F.col(_HEARTBEAT).isNotNull()
    if where is not None:
        stream = stream.filter(where | is_heartbeat)
    if clock:
        stream = with_clock(
            stream.withColumn(
                clock, shift_time(F.coalesce(_HEARTBEAT, clock), clock_shift)
            ),
            clock,
            disorder,
        )
    return stream.filter(~is_heartbeat).drop(_HEARTBEAT)


def deduplicate(stream: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Apply ``dropDuplicates`` after a map-side deduplication pass.

    Spark skips that pass on streams, and would shuffle all duplicates of a row to a single task.
    """
    return deduplicate_within_partitions(stream, keys).dropDuplicates(
        list(keys or stream.columns)
    )


def deduplicate_within_partitions(
    stream: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicates within each Arrow batch of a partition, without a shuffle or any state."""
    keys = list(keys or stream.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_messages(
    messages: DataFrame, id_col: str, expires_at: Column | None = None
) -> DataFrame:
    """Keep the first delivery of each message and drop redeliveries, no matter how late either arrives.

    IDs stay in state indefinitely, or until the watermark reaches ``expires_at``. That must be the same for all
    deliveries of a message, and a time from which the job no longer needs it, such as its window's expiry.
    """
    deadline = F.lit(None).cast("timestamp") if expires_at is None else expires_at
    deduplicated = deduplicate(with_deadline(messages, deadline), [id_col, DEADLINE])
    return deduplicated.select(
        *(
            deduplicated[i].alias(f.name, metadata=f.metadata)
            for i, f in enumerate(messages.schema)
        )
    )


def with_event_time(messages: DataFrame, attribute: ColumnOrName | None) -> DataFrame:
    """Add ``event_time``, parsed from an attribute, and its ``status``: ok, missing or unreadable.

    The attribute holds epoch milliseconds or RFC 3339. If ``attribute`` is None, the arrival time is used.
    """
    if attribute is None:
        return messages.withColumns(
            {"event_time": F.col(ARRIVAL).cast("timestamp"), "status": F.lit("ok")}
        )
    parsed = with_computed(messages, "event_time", parse_message_time(attribute))
    error_status = F.when(as_column(attribute).isNull(), "missing").otherwise(
        "unreadable"
    )
    return parsed.withColumn(
        "status", F.when(F.col("event_time").isNull(), error_status).otherwise("ok")
    )


def as_message(
    text: ColumnOrName, attributes: Mapping[str, ColumnOrName]
) -> list[Column]:
    """Build the columns of an outgoing message: the UTF-8 ``payload`` and a map of string ``attributes``."""
    entries = (
        part
        for name, value in attributes.items()
        for part in (F.lit(name), as_column(value).cast("string"))
    )
    attribute_map = F.create_map(*entries).cast("map<string,string>")
    return [
        as_column(text).cast("binary").alias("payload"),
        attribute_map.alias("attributes"),
    ]
