"""Preview the action stream, ingest it into tables, and maintain live views over it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluiceway.functions.columns import all_not_null
from sluiceway.functions.times import seconds
from sluiceway.operators.metrics import Report
from sluiceway.operators.ranking import top
from sluiceway.operators.records import conform_to_schema
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import get_table_path, load, read_table
from sluiceway.streaming.clock import ARRIVAL
from sluiceway.streaming.preview import take_from_stream
from sluiceway.streaming.replay import backfill
from sluiceway.streaming.runs import StagedStream, StreamRun
from sluiceway.streaming.topics import read_topic

LiveView = Callable[[DataFrame], DataFrame | StagedStream]

ACTION_SCHEMA = (
    "delivery_id bigint, action_id bigint, user_name string, team string, score int, "
    "event_time timestamp, arrival_time timestamp"
)
STORED_ACTION_SCHEMA = (
    "delivery_id bigint, action_id bigint, user_name string not null, team string, score int not null, "
    "event_time timestamp not null"
)
_PREVIEW_BATCH_BYTES = 128 << 20


def select_non_null_actions(
    actions: DataFrame, *required: str, also: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with nulls in ``required`` and select those columns, ``also``, the delivery ID and arrival time."""
    return actions.filter(all_not_null(*required)).select(
        "delivery_id", *required, *also, ARRIVAL
    )


def keep_view(
    view: LiveView,
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
) -> Report:
    """Apply a live view to an actions topic and append the results to a table."""
    return StreamRun(spark, checkpoint, interval).to_table(
        view(read_topic(spark, source, ACTION_SCHEMA)), output
    )


def replay_live_view(spark: SparkSession, data_dir: str, view: LiveView) -> DataFrame:
    """Replay archived actions through a live view in arrival order and return all emitted rows."""
    return backfill(load(spark, data_dir, "game_actions"), partial(keep_view, view))


def run_stream_table_insert(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    refused: str,
    checkpoint: str,
    schema: str = STORED_ACTION_SCHEMA,
    interval_seconds: float | None = None,
) -> Report:
    """Append a topic to a table exactly once, routing rows that fail schema validation to ``refused``."""
    target_schema = StructType.fromDDL(schema)
    outputs = {
        output: lambda batch: conform_to_schema(batch, target_schema).accepted,
        refused: lambda batch: conform_to_schema(batch, target_schema).rejected,
    }
    stream = read_topic(spark, source, target_schema.toNullable(), clock=None)
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_tables(
        stream, outputs, spill=False
    )


def stream_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived actions, stopping and resuming the stream partway, and return the valid rows."""
    job = partial(
        run_stream_table_insert, refused=create_scratch_folder(spark, "refused")
    )
    return backfill(load(spark, data_dir, "game_actions"), job)


def run_bounded_stream_read(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    max_rows: int | None = None,
    max_seconds: float | None = None,
    show_rows: int = 0,
    schema: str = ACTION_SCHEMA,
) -> Report:
    """Copy rows from a topic to a table until a row limit or time limit is reached."""
    stream = read_topic(
        spark, source, schema, clock=None, batch_bytes=_PREVIEW_BATCH_BYTES
    )
    return take_from_stream(stream, output, max_rows, seconds(max_seconds), show_rows)


def bounded_stream_read(
    spark: SparkSession, data_dir: str, max_rows: int = 1_000
) -> DataFrame:
    """Return the first ``max_rows`` rows of the action stream, with row numbers in ``slot``."""
    output_path = create_scratch_folder(spark, "preview")
    run_bounded_stream_read(
        spark,
        source=get_table_path(data_dir, "game_actions"),
        output=output_path,
        max_rows=max_rows,
    )
    ranked = top(
        read_table(spark, output_path),
        [],
        ["delivery_id"],
        max_rows,
        largest=False,
        place="slot",
    )
    return ranked.select("slot", "delivery_id", "user_name", "score")
