"""Files stored in a table as numbered chunks: ``file_id``, ``version``, ``chunk_index``, ``chunk_count``, ``data``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.functions.text import LINE_ENDING, split_into_chunks
from sluiceway.operators.aggregates import collect_sorted
from sluiceway.operators.joins import join_by_key
from sluiceway.operators.ordering import with_lag, with_running_sums
from sluiceway.operators.rows import with_computed
from sluiceway.operators.user_code import Schema, scan_groups
from sluiceway.sources.compression import as_stream
from sluiceway.sources.scratch import materialize
from sluiceway.sources.tables import (
    WriteDisposition,
    open_table,
    read_table,
    write_table,
)

Parser = Callable[[DataFrame], DataFrame]

CHUNK_BYTES = 255 << 10
_CHUNK_KEY = ["file_id", "chunk_index"]
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def store_files(
    files_df: DataFrame,
    file_id: ColumnOrName,
    content: ColumnOrName,
    table: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Split each file's binary content into chunks and append them to the table as a new version.

    Only a file's last chunk may be smaller than ``chunk_bytes``. An empty file is stored as one row with null ``data``.
    """
    if chunk_bytes < 1:
        raise ValueError(f"chunk size must be positive, got {chunk_bytes}")
    # Split as a string, because each substring of a binary value would copy the entire value first.
    content_text = F.decode(as_column(content).cast("binary"), _SINGLE_BYTE_CHARSET)
    split_df = with_computed(
        files_df, "_pieces", split_into_chunks(content_text, chunk_bytes)
    )
    target_table = open_table(files_df.sparkSession, table)
    last_write_id = (
        target_table.read().agg(F.max("version.write")).first()[0]
        if target_table.exists()
        else None
    )
    version = F.struct(
        F.lit((last_write_id or 0) + 1).alias("write"),
        F.monotonically_increasing_id().alias("row"),
    )
    file_cols = {
        "file_id": as_column(file_id),
        "version": version,
        "chunk_count": F.size("_pieces"),
    }
    chunks = split_df.withColumns(file_cols).select(
        *file_cols, F.posexplode_outer("_pieces").alias("chunk_index", "data")
    )
    write_table(
        chunks.withColumn("data", F.encode("data", _SINGLE_BYTE_CHARSET)),
        table,
        WriteDisposition.APPEND,
    )


def read_stored_files(spark: SparkSession, table: str, parser: Parser) -> DataFrame:
    """Parse the latest version of each file, using :func:`parse_lines` or a parser from :func:`stream_parser`."""
    chunks = read_table(spark, table)
    versions_df = chunks.filter(F.zeroifnull("chunk_index") == 0)
    file_stats_df = versions_df.groupBy("file_id").agg(
        F.max("version").alias("last"), F.count("*").alias("versions")
    )
    multi_version_df = materialize(
        file_stats_df.filter("versions > 1").drop("versions")
    )
    is_latest = F.col("version") == F.coalesce("last", "version")
    latest_df = join_by_key(chunks, multi_version_df, ["file_id"], "left").filter(
        is_latest
    )
    return parser(latest_df.dropna(subset="chunk_index").drop("version", "last"))


def stream_parser(
    parse: Callable[[BinaryIO], Iterable[Sequence]], schema: Schema
) -> Parser:
    """Build a parser for non-splittable formats. ``parse`` receives each file as a binary stream."""

    def parse_chunks(chunks: DataFrame) -> DataFrame:
        chunk_data_df = chunks.select(*_CHUNK_KEY, "data")
        return scan_groups(
            chunk_data_df,
            ["file_id"],
            ["chunk_index"],
            lambda rows: parse(as_stream(data for _, data in rows)),
            schema,
        )

    return parse_chunks


def parse_lines(chunks: DataFrame) -> DataFrame:
    """Parse each file into UTF-8 lines: ``file_id``, ``line_number`` (1-based), ``line`` and ``chunk_count``.

    Files are never reassembled. Each chunk is split on line endings independently, and only its first
    and last fragments are shuffled, to be concatenated with those of adjacent chunks.
    """
    text_df = chunks.withColumn("text", F.decode("data", _SINGLE_BYTE_CHARSET)).drop(
        "data"
    )
    with_offsets_df = text_df.join(_compute_line_offsets(text_df), _CHUNK_KEY)
    chunk_text = F.when(F.col("finishes_crlf"), F.substr("text", F.lit(2))).otherwise(
        F.col("text")
    )
    split_df = with_computed(
        with_offsets_df, "pieces", F.split(chunk_text, LINE_ENDING)
    ).withColumn("endings", F.size("pieces") - 1)
    exploded_df = split_df.select(
        *_CHUNK_KEY,
        "chunk_count",
        "first_line",
        "endings",
        F.posexplode("pieces").alias("place", "text"),
    )
    fragments_df = exploded_df.withColumn(
        "line_number", F.col("first_line") + F.col("place")
    )

    line_key = ["file_id", "line_number", "chunk_count"]
    is_terminated = F.col("place") < F.col("endings")
    is_interior = (F.col("place") > 0) & is_terminated
    boundary_df = fragments_df.filter(
        ~is_interior & (is_terminated | (F.col("text") != ""))
    )
    merged_df = boundary_df.groupBy(*line_key).agg(
        F.array_join(collect_sorted("text", ["chunk_index"]), "").alias("text")
    )
    lines_df = (
        fragments_df.filter(is_interior)
        .select(*line_key, "text")
        .unionByName(merged_df)
    )
    line = F.encode("text", _SINGLE_BYTE_CHARSET).cast("string").alias("line")
    return lines_df.select("file_id", "line_number", line, "chunk_count")


def _compute_line_offsets(text_df: DataFrame) -> DataFrame:
    """Return each chunk's starting line number and whether its first byte completes a CRLF."""
    chunk_stats_df = materialize(
        text_df.select(
            *_CHUNK_KEY,
            F.regexp_count("text", F.lit(LINE_ENDING)).alias("endings"),
            F.col("text").startswith("\n").alias("starts_lf"),
            F.col("text").endswith("\r").alias("ends_cr"),
        )
    )
    lagged_df = with_lag(
        chunk_stats_df, ["file_id"], ["chunk_index"], {"after_cr": "ends_cr"}
    )
    finishes_crlf = F.col("starts_lf") & F.col("after_cr").eqNullSafe(True)
    line_break_count = F.col("endings") - finishes_crlf.cast("int")
    cumulative_df = with_running_sums(
        lagged_df, ["file_id"], ["chunk_index"], {"ended": line_break_count}
    )
    first_line = F.col("ended") - line_break_count + 1
    return cumulative_df.select(
        *_CHUNK_KEY,
        first_line.alias("first_line"),
        finishes_crlf.alias("finishes_crlf"),
    )
