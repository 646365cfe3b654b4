"""Jobs that export tables to files and import files as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.text import format_delimited
from sluiceway.operators.joins import join_by_key
from sluiceway.operators.metrics import Report
from sluiceway.plans.exchange.arrow_blocks import ArrowBlockFormat
from sluiceway.sources.avro import read_avro, write_avro
from sluiceway.sources.chunks import (
    CHUNK_BYTES,
    parse_lines,
    read_stored_files,
    store_files,
)
from sluiceway.sources.compression import Compression
from sluiceway.sources.formats import read_files, write_files
from sluiceway.sources.hadoop import SEQUENCE_FILES, InputFormat, read_pairs
from sluiceway.sources.paths import list_files
from sluiceway.sources.scratch import materialize, create_scratch_folder
from sluiceway.sources.tables import load, load_repartitioned, read_table, write_table
from sluiceway.sources.text import Sharding, read_text, write_text
from sluiceway.sources.tfrecord import read_tfrecords, write_tfrecords
from sluiceway.sources.xml import read_xml, write_xml

_PHONE_NUMBER = {
    "type": "record",
    "name": "phone_number",
    "namespace": "topLevelRecord",
    "fields": [
        {"name": "area_code", "type": ["null", "long"]},
        {"name": "local_number", "type": ["null", "long"]},
    ],
}
# Evolved profile schema: drops some fields, widens age to double and adds region.
PROFILE_READER_SCHEMA = {
    "type": "record",
    "name": "topLevelRecord",
    "fields": [
        {"name": "customer_identifier", "type": ["null", "string"]},
        {"name": "user_name", "type": ["null", "string"]},
        {"name": "age", "type": ["null", "double"]},
        {"name": "lifetime_points", "type": ["null", "long"]},
        {"name": "joined_on", "type": ["null", {"type": "int", "logicalType": "date"}]},
        {
            "name": "updated_at",
            "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}],
        },
        {"name": "avatar", "type": ["null", "bytes"]},
        {"name": "phone_number", "type": ["null", _PHONE_NUMBER]},
        {
            "name": "children",
            "type": ["null", {"type": "array", "items": ["null", "string"]}],
        },
        {"name": "region", "type": "string", "default": "unknown"},
    ],
}


def run_text_ingest(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    compression: Compression = Compression.AUTO,
    header_lines: int = 1,
) -> Report:
    """Import lines from plain and compressed text files into an empty table, skipping each file's header."""
    write_table(
        read_text(spark, source, compression, header_lines).select("file_name", "line"),
        output,
    )
    return (
        list_files(spark, source)
        .agg(F.count("size").alias("files"), F.sum("size").alias("bytes"))
        .first()
        .asDict()
    )


def to_delimited_lines(df: DataFrame) -> DataFrame:
    """Format each row as an unquoted, comma-delimited ``line``, replacing line breaks with spaces."""
    return df.select(
        F.translate(format_delimited(*df.columns), "\r\n", "  ").alias("line")
    )


def run_text_export(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    shards: int,
    template: str = Sharding.template,
    suffix: str = ".csv",
    header: str | None = None,
    footer: str | None = None,
    compression: Compression = Compression.NONE,
) -> Report:
    """Export a table as a fixed number of text shards with templated names, a header and a footer."""
    lines = to_delimited_lines(read_table(spark, source))
    sharding = Sharding(shards, template, suffix)
    return {
        "files": len(write_text(lines, output, sharding, header, footer, compression))
    }


def sharded_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export news events to eight gzip shards and read back each line with its ``role``: header, data or footer."""
    folder = create_scratch_folder(spark, "export")
    events = load(spark, data_dir, "news_events").select(
        "event_id", "actiongeo_countrycode", "actor1name"
    )
    write_options = {
        "header": "event_id,country,actor",
        "footer": "end",
        "compression": Compression.GZIP,
    }
    write_text(
        to_delimited_lines(events),
        f"{folder}/events",
        Sharding(8, suffix=".csv"),
        **write_options,
    )

    lines = materialize(
        read_text(spark, folder).select("file_name", "line_id.place", "line")
    )
    bounds = lines.groupBy("file_name").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    role = F.when(F.col("place") == F.col("first"), "header").when(
        F.col("place") == F.col("last"), "footer"
    )
    return join_by_key(lines, bounds, ["file_name"]).select(
        "file_name", role.otherwise("data").alias("role"), "line"
    )


def run_avro_export(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    codec: str = "deflate",
    metadata: dict | None = None,
) -> None:
    """Export a table to a new folder of Avro files, along with the given metadata."""
    write_avro(read_table(spark, source), output, codec, metadata)


def run_avro_import(
    spark: SparkSession, *, source: str, output: str, reader_schema: dict | None = None
) -> None:
    """Import Avro files matching a pattern into an empty table, with an optional reader schema."""
    write_table(read_avro(spark, source, reader_schema), output)


def avro_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the profiles to Avro and read them back with an evolved schema."""
    folder = f"{create_scratch_folder(spark, 'avro')}/profiles"
    write_avro(
        load(spark, data_dir, "player_profiles"),
        folder,
        metadata={"table": "player_profiles"},
    )
    return read_avro(spark, folder, PROFILE_READER_SCHEMA)


def run_tfrecord_export(
    spark: SparkSession,
    *,
    source: str,
    column: str,
    output: str,
    shards: int | None = None,
    compression: Compression = Compression.NONE,
) -> None:
    """Export one column of a table to a new folder of TFRecord files."""
    write_tfrecords(read_table(spark, source), column, output, shards, compression)


def run_tfrecord_import(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    compression: Compression = Compression.AUTO,
) -> None:
    """Import TFRecord files matching a pattern into an empty table, verifying every checksum."""
    write_table(read_tfrecords(spark, source, compression), output)


def tfrecord_export_import(
    spark: SparkSession, data_dir: str, shards: int | None = None
) -> DataFrame:
    """Export all post bodies to gzip TFRecord files and read them back with their stored checksums."""
    folder = f"{create_scratch_folder(spark, 'tfrecord')}/posts"
    write_tfrecords(
        load(spark, data_dir, "chat_posts"), "body", folder, shards, Compression.GZIP
    )
    record_length = F.length("record").cast("long").alias("record_length")
    return read_tfrecords(spark, folder).select(
        "record", record_length, "data_checksum"
    )


def run_xml_export(
    spark: SparkSession, *, source: str, output: str, root: str, record: str
) -> Report:
    """Export a table to a new folder of XML files, skipping rows with invalid XML characters."""
    return {
        "rows_left_out": write_xml(
            read_table(spark, source), output, root, record
        ).count()
    }


def run_xml_import(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    root: str,
    record: str,
    schema: str,
) -> None:
    """Import the record elements of XML files matching a pattern into an empty table."""
    write_table(read_xml(spark, source, root, record, schema), output)


def xml_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the news events to XML and read them back."""
    folder = f"{create_scratch_folder(spark, 'xml')}/events"
    events = load(spark, data_dir, "news_events").select(
        "event_id", "actor1name", "sourceurl", "num_mentions"
    )
    write_xml(events, folder, "events", "event")
    return read_xml(spark, folder, "events", "event", events.schema)


def run_keyed_file_import(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    key_type: str,
    value_type: str,
    input_format: str = SEQUENCE_FILES,
    key: str = "key",
    value: str = "value",
) -> None:
    """Import key-value files into an empty table, transforming ``key`` and ``value`` with SQL expressions."""
    file_format = InputFormat(input_format, key_type, value_type)
    write_table(
        read_pairs(
            spark, source, file_format, lambda _: F.expr(key), lambda _: F.expr(value)
        ),
        output,
    )


def run_chunked_file_store(
    spark: SparkSession, *, source: str, output: str, chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Append files matching a pattern to a table as numbered chunks, keyed by file path."""
    store_files(
        spark.read.format("binaryFile").load(source),
        "path",
        "content",
        output,
        chunk_bytes,
    )


def chunked_file_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each document as a file in 1,024-byte chunks and read back its lines."""
    table_path = create_scratch_folder(spark, "chunks")
    store_files(
        load_repartitioned(spark, data_dir, "documents", "doc_id", "text"),
        "doc_id",
        "text",
        table_path,
        1_024,
    )
    lines = read_stored_files(spark, table_path, parse_lines)
    return lines.select(
        F.col("file_id").alias("doc_id"),
        F.col("line_number").cast("int"),
        "line",
        "chunk_count",
    )


def custom_format_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts in a custom splittable file format and read them back."""
    folder = f"{create_scratch_folder(spark, 'blocks')}/posts"
    posts = load(spark, data_dir, "chat_posts").select("post_id", "author", "body")
    write_files(posts, folder, ArrowBlockFormat())
    return read_files(spark, folder, ArrowBlockFormat(), posts.schema)
