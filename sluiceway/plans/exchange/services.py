"""Jobs for payload serialization, database export and import, and sequence streams."""

from __future__ import annotations

import importlib
import sqlite3
from contextlib import closing
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import value_or_raise
from sluiceway.functions.payloads import (
    AvroRecord,
    ProtoField,
    ProtoMessage,
    decode_payload,
    encode_payload,
)
from sluiceway.functions.times import SECOND, seconds
from sluiceway.operators.metrics import Report
from sluiceway.sources.databases import (
    BATCH_ROWS,
    ConnectionFactory,
    execute_for_rows,
    query_for_rows,
)
from sluiceway.sources.paths import resolve_arrow_file_system
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.sequences import sequence_as_stream
from sluiceway.sources.tables import load, load_repartitioned, read_table, write_table
from sluiceway.streaming.runs import StreamRun

ACTION_MESSAGE = ProtoMessage(
    [
        ProtoField(1, "action_id", "int64"),
        ProtoField(2, "user_name", "string"),
        ProtoField(3, "score", "int32"),
    ]
)
ACTION_RECORD = AvroRecord(
    {
        "type": "record",
        "name": "action",
        "fields": [
            {"name": "action_id", "type": "long"},
            {"name": "user_name", "type": ["null", "string"]},
            {"name": "score", "type": ["null", "int"]},
        ],
    }
)
SEQUENCE_ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)
_ROWS_PER_QUERY = 100_000
_LOCK_TIMEOUT_SECONDS = 3_600


def typed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each action as Protobuf and Avro, and return both payloads with the decoded values, which must match."""
    record = F.struct("action_id", "user_name", "score")
    payloads = load_repartitioned(spark, data_dir, "game_actions").select(
        "delivery_id",
        encode_payload(record, ACTION_MESSAGE).alias("proto_payload"),
        encode_payload(record, ACTION_RECORD).alias("avro_payload"),
    )
    decoded = payloads.select(
        "*",
        decode_payload("proto_payload", ACTION_MESSAGE).alias("proto"),
        decode_payload("avro_payload", ACTION_RECORD).alias("avro"),
    )
    validated = value_or_raise(
        F.col("proto"),
        F.col("proto") == F.col("avro"),
        "the payloads decode differently",
    )
    return decoded.withColumn("agreed", validated).select(*payloads.columns, "agreed.*")


def run_database_export(
    spark: SparkSession,
    *,
    source: str,
    module: str,
    connection: dict,
    statement: str,
    connections: int = 8,
    batch_rows: int = BATCH_ROWS,
) -> Report:
    """Execute a statement for each row of a table, using a DB-API module and its ``connect`` arguments."""
    connect = _make_connection_factory(module, connection)
    return {
        "rows": execute_for_rows(
            read_table(spark, source), connect, statement, connections, batch_rows
        )
    }


def run_database_import(
    spark: SparkSession,
    *,
    module: str,
    connection: dict,
    query: str,
    parameters: str,
    schema: str,
    output: str,
) -> None:
    """Run a database query for each row of a parameter table and write the results to an empty table."""
    write_table(
        query_for_rows(
            read_table(spark, parameters),
            _make_connection_factory(module, connection),
            query,
            schema,
        ),
        output,
    )


def _make_connection_factory(module: str, connect_kwargs: dict) -> ConnectionFactory:
    return lambda: importlib.import_module(module).connect(**connect_kwargs)


def database_export_import(
    spark: SparkSession, data_dir: str, min_mentions: int = 2
) -> DataFrame:
    """Export all news events to SQLite and read back those with at least ``min_mentions`` mentions.

    The database is a file in the scratch folder, so that folder must be mounted on every node.
    """
    _, db_path = resolve_arrow_file_system(
        f"{create_scratch_folder(spark, 'database')}/events.db"
    )
    connect = partial(sqlite3.connect, db_path, timeout=_LOCK_TIMEOUT_SECONDS)
    with closing(connect()) as connection:
        connection.execute(
            "CREATE TABLE events (event_id BIGINT, actor1name TEXT, num_mentions BIGINT, added BIGINT)"
        )
    events = load(spark, data_dir, "news_events")
    values = events.select(
        "event_id", "actor1name", "num_mentions", F.unix_micros("date_added")
    )
    count = execute_for_rows(values, connect, "INSERT INTO events VALUES (?, ?, ?, ?)")

    ranges = spark.range(0, count, _ROWS_PER_QUERY).select(
        F.lit(min_mentions), "id", F.col("id") + _ROWS_PER_QUERY
    )
    query = "SELECT * FROM events WHERE num_mentions >= ? AND rowid > ? AND rowid <= ?"
    results = query_for_rows(
        ranges,
        connect,
        query,
        "event_id long, actor1name string, num_mentions long, added long",
    )
    return results.withColumn("date_added", F.timestamp_micros("added")).drop("added")


def run_sequence_stream(
    spark: SparkSession,
    *,
    output: str,
    checkpoint: str,
    start: int = 0,
    end: int | None = None,
    rows_per_second: int = 1_000,
    max_seconds: float | None = None,
) -> Report:
    """Append timestamped numbers to a table at a fixed rate, stopping at ``end`` or after ``max_seconds`` if set."""
    event_time = F.timestamp_seconds(F.col("number") + int(SEQUENCE_ORIGIN.timestamp()))
    numbers = sequence_as_stream(spark, start, end, rows_per_second).withColumn(
        "event_time", event_time
    )
    run = StreamRun(
        spark,
        checkpoint,
        SECOND,
        lambda report: bool(report.get("past_end")),
        seconds(max_seconds),
    )
    return run.to_table(numbers, output)


def sequence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a sequence with one number per score message and return the output table."""
    count = load(spark, data_dir, "game_messages").count()
    folder = create_scratch_folder(spark, "sequence")
    output = f"{folder}/output"
    checkpoint = f"{folder}/checkpoint"
    run_sequence_stream(
        spark,
        output=output,
        checkpoint=checkpoint,
        end=count,
        rows_per_second=count // 2 + 1,
    )
    return read_table(spark, output)
