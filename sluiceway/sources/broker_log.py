"""Read and write keyed records in a partitioned broker log, backed by Kafka or by archive files."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.sources.connectors import Connector

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

Position = datetime | Mapping[int, int] | None


def read_log(
    spark: SparkSession, connector: Connector, topic: str, start: Position = None
) -> DataFrame:
    """Stream a topic's ``key``, ``value``, ``partition``, ``offset`` and ``arrival_time``.

    ``start`` is a timestamp or a mapping from each partition to read to its starting offset.
    By default, all partitions are read from the earliest offset.
    """
    records_df = connector.with_options(build_seek_options(topic, start)).read_stream(
        spark, RECORD_SCHEMA
    )
    filtered_df = records_df.filter((F.col("topic") == topic) & _is_at_or_after(start))
    return filtered_df.select(
        "key", "value", "partition", "offset", F.col("timestamp").alias("arrival_time")
    )


def build_log_writer(
    df: DataFrame,
    connector: Connector,
    topic: str,
    key: ColumnOrName,
    value: ColumnOrName,
) -> DataStreamWriter:
    """Build a stream writer that publishes one record per row. Strings are encoded as UTF-8."""
    binary_cols = (
        as_column(column).cast("binary").alias(name)
        for name, column in {"key": key, "value": value}.items()
    )
    return connector.stream_writer(df.select(*binary_cols, F.lit(topic).alias("topic")))


def build_seek_options(topic: str, start: Position) -> dict[str, str]:
    """Build the Kafka source options that seek to ``start``. File sources ignore them."""
    if isinstance(start, datetime):
        start_millis = str(int(start.timestamp() * 1000))
        return {
            "subscribe": topic,
            "startingTimestamp": start_millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }
    if start:
        return {
            "assign": json.dumps({topic: list(start)}),
            "startingOffsets": json.dumps({topic: dict(start)}),
        }
    return {"subscribe": topic, "startingOffsets": "earliest"}


def _is_at_or_after(start: Position) -> Column:
    if isinstance(start, datetime):
        return F.col("timestamp") >= F.lit(start)
    if start:
        starting_offsets = F.map_from_arrays(
            F.lit(list(start)), F.lit(list(start.values()))
        )
        return F.col("offset") >= F.try_element_at(starting_offsets, "partition")
    return F.lit(True)
