"""Jobs that read from and write to external brokers and databases.

Each system is configured as a connector: a mapping of ``format`` and options. The reports run the same
jobs against a folder of files instead of the external system.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.times import seconds
from sluiceway.operators.aggregates import distinct_by
from sluiceway.operators.metrics import Report
from sluiceway.operators.records import as_json, parse_json
from sluiceway.plans.game.events import parse_events
from sluiceway.sources.broker_log import build_log_writer, read_log
from sluiceway.sources.cells import (
    pivot_to_entities,
    validate_mutation_groups,
    resolve_live_cells,
)
from sluiceway.sources.connectors import Connector, files
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import (
    get_table_path,
    load,
    quarantine,
    read_table,
    write_table,
)
from sluiceway.sources.text import read_text
from sluiceway.streaming.replay import replay
from sluiceway.streaming.runs import StreamRun

QUEUE_SCHEMA = "message_id bigint, line string, arrival_time timestamp"
DEVICE_MESSAGE_SCHEMA = "topic string, payload binary, retained boolean, message_id bigint, arrival_time timestamp"
PLAYER_COLUMNS = {"motto": ("info", "motto"), "wins": ("stats", "wins")}
CUSTOMER_SCHEMA = "customer_identifier string not null, user_name string, tier string, lifetime_points bigint"


def run_broker_log_io(
    spark: SparkSession,
    *,
    source: dict,
    topic: str,
    target: dict,
    output_topic: str,
    checkpoint: str,
    from_time: str | None = None,
    from_offsets: dict | None = None,
    interval_seconds: float | None = None,
) -> Report:
    """Republish raw score lines from a broker log as JSON keyed by team, starting at a timestamp or offsets."""
    offsets = {
        int(partition): offset for partition, offset in (from_offsets or {}).items()
    }
    records = read_log(
        spark,
        Connector.of(source),
        topic,
        datetime.fromisoformat(from_time) if from_time else offsets,
    )
    events = parse_events(
        records.withColumn("line", F.col("value").cast("string"))
    ).filter("parsed")
    value = as_json(["user_name", "score", "played_millis"])
    writer = build_log_writer(events, Connector.of(target), output_topic, "team", value)
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_writer(writer)


def build_score_messages(messages: DataFrame) -> DataFrame:
    """Build a retained message for the device topic ``scores/<team>`` from each valid score ``line``."""
    events = parse_events(messages).filter("parsed")
    return events.select(
        F.concat(F.lit("scores/"), F.url_encode("team")).alias("topic"),
        as_json(["user_name", "score"]).cast("binary").alias("payload"),
        F.lit(True).alias("retained"),
        *(name for name in messages.columns if name != "line"),
    )


def get_latest_retained_messages(messages: DataFrame) -> DataFrame:
    """Return the latest retained message per topic, which is what a new subscriber receives first."""
    return distinct_by(
        messages.filter("retained").drop("retained"),
        ["topic"],
        ["arrival_time", "message_id"],
    )


def run_message_queue_io(
    spark: SparkSession,
    *,
    source: dict,
    target: dict,
    checkpoint: str,
    text_column: str = "line",
    interval_seconds: float | None = None,
) -> Report:
    """Publish scores from a queue or socket to device topics, acknowledging each only after it is published."""
    queue = Connector.of(source).read_stream(spark, QUEUE_SCHEMA)
    messages = queue.withColumnRenamed(text_column, "line").withColumn(
        "line", F.col("line").cast("string")
    )
    writer = Connector.of(target).stream_writer(
        build_score_messages(messages.drop("topic", "retained"))
    )
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_writer(writer)


def message_queue_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all queued scores and return the latest retained message for each team."""
    folder = create_scratch_folder(spark, "devices")
    source = {
        "format": "parquet",
        "path": f"{folder}/queue",
        "recursiveFileLookup": "true",
    }
    target = {"format": "parquet", "path": f"{folder}/topics"}
    for _ in replay(load(spark, data_dir, "game_messages"), source["path"]):
        run_message_queue_io(
            spark, source=source, target=target, checkpoint=f"{folder}/checkpoint"
        )
    return get_latest_retained_messages(
        Connector.of(target).read(spark, DEVICE_MESSAGE_SCHEMA)
    )


def run_wide_column_export(
    spark: SparkSession, *, source: str, target: dict, columns: dict
) -> None:
    """Apply a table of mutations and write one mapped entity per row key to a wide-column database."""
    cells = resolve_live_cells(
        validate_mutation_groups(read_table(spark, source)).accepted
    )
    Connector.of(target).write(pivot_to_entities(cells, columns))


def wide_column_store_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mutations to a wide-column store and read back each row's motto and wins."""
    store = {"format": "orc", "path": create_scratch_folder(spark, "wide-columns")}
    mutations_path = get_table_path(data_dir, "cell_mutations")
    run_wide_column_export(
        spark, source=mutations_path, target=store, columns=PLAYER_COLUMNS
    )
    return Connector.of(store).read(spark, "row_key string, motto binary, wins binary")


def write_documents(lines: DataFrame, schema: str, store: Connector) -> DataFrame:
    """Bulk-write JSON lines that match the schema as documents, and return rejected lines with a ``reason``."""
    documents, rejected = parse_json(
        lines.select("line"), "line", StructType.fromDDL(schema), quoted_numbers=True
    )
    store.write(documents)
    return rejected


def run_document_export(
    spark: SparkSession,
    *,
    source: str,
    target: dict,
    rejects: str,
    schema: str = CUSTOMER_SCHEMA,
) -> Report:
    """Bulk-write JSON Lines files to a document database or search index, and quarantine the invalid lines."""
    return quarantine(
        write_documents(read_text(spark, source), schema, Connector.of(target)), rejects
    )


def run_connector_import(
    spark: SparkSession, *, source: dict, schema: str, output: str, where: str = "true"
) -> None:
    """Import rows from an external database into an empty table, using a parallel scan with predicate pushdown."""
    df = Connector.of(source).read(spark, schema).filter(where)
    write_table(df.to(StructType.fromDDL(schema)), output)


def document_store_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile lines to a document store and read back the customers on a paid tier."""
    folder = create_scratch_folder(spark, "documents")
    store = files(f"{folder}/store", "json")
    quarantine(
        write_documents(load(spark, data_dir, "profile_lines"), CUSTOMER_SCHEMA, store),
        f"{folder}/rejects",
    )
    return store.read(spark, CUSTOMER_SCHEMA).filter(F.col("tier") != "free")
