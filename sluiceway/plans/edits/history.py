"""Parsing of wiki edits and ranking of edit sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.functions.json_values import json_integer, json_string, parse_object
from sluiceway.functions.times import DAY, HOUR, format_time
from sluiceway.operators.aggregates import row_count
from sluiceway.operators.metrics import Report
from sluiceway.operators.ranking import key_in_sample, top
from sluiceway.operators.records import as_json, parse_json
from sluiceway.operators.rows import ValidationResult, with_computed
from sluiceway.operators.sessions import aggregate_sessions
from sluiceway.operators.windows import (
    Windows,
    assign_windows,
    calendar_months,
    fixed_windows,
    window_max_timestamp,
)
from sluiceway.sources.tables import load_repartitioned, quarantine
from sluiceway.sources.text import SINGLE_FILE, read_text, write_text

EDIT_SCHEMA = "revision_id bigint, is_minor boolean, title string, contributor_username string, comment string"
_SESSION_COLUMNS = ["user_name", "session_start", "session_end", "edit_count"]
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def parse_and_serialize_edits(lines: DataFrame) -> ValidationResult:
    """Parse JSON lines into typed edits, and serialize the valid ones back to JSON in the ``printed`` column."""
    schema = StructType.fromDDL(EDIT_SCHEMA)
    edits, rejected = parse_json(lines, "line", schema)
    return ValidationResult(
        edits.withColumn("printed", as_json(schema.names)), rejected
    )


def json_parse_and_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid edits as typed records, each with its JSON serialization."""
    return parse_and_serialize_edits(
        load_repartitioned(spark, data_dir, "edit_lines")
    ).accepted


def run_json_parse_and_print(
    spark: SparkSession, *, source: str, output: str, rejects: str
) -> Report:
    """Rewrite JSON Lines edit files with only the fields in the schema, and quarantine invalid lines."""
    edits, rejected = parse_and_serialize_edits(
        read_text(spark, source).select("line_id", "line")
    )
    write_text(edits.select(F.col("printed").alias("line")), output)
    return quarantine(rejected, rejects)


def sessionize_edits(lines: DataFrame, user_fraction: float = 1.0) -> DataFrame:
    """Group each named user's edits into sessions with a one-hour inactivity gap, optionally sampling users."""
    parsed = with_computed(
        lines, "edit", parse_object("line", ["contributor_username", "timestamp"])
    )
    edits = parsed.select(
        json_string(F.col("edit.contributor_username")).alias("user_name"),
        F.timestamp_seconds(json_integer(F.col("edit.timestamp"), "int")).alias("time"),
    )
    sampled = edits.filter(key_in_sample("user_name", user_fraction))
    return aggregate_sessions(
        sampled, ["user_name"], "time", HOUR, {"edit_count": row_count()}
    ).toDF(*_SESSION_COLUMNS)


def get_longest_sessions(
    sessions: DataFrame, time: Column, windows: Windows, limit: int
) -> DataFrame:
    """Assign sessions to windows by ``time`` and return the top ``limit`` sessions by edit count per window."""
    order_by = ["edit_count", "user_name", "session_start"]
    ranked = top(
        assign_windows(sessions, time, windows),
        ["window_start"],
        order_by,
        limit,
        place="session_rank",
    )
    return ranked.select("window_start", "session_rank", *_SESSION_COLUMNS)


def get_longest_session_per_month(sessions: DataFrame) -> DataFrame:
    """Return the session with the most edits per calendar month, assigning sessions by their max timestamp."""
    return get_longest_sessions(
        sessions, window_max_timestamp("session_end"), calendar_months(), 1
    )


def get_longest_sessions_per_30_days(sessions: DataFrame) -> DataFrame:
    """Return the ten sessions with the most edits per 30-day window, assigning sessions by their end time."""
    return get_longest_sessions(
        sessions, F.col("session_end"), fixed_windows(30 * DAY), 10
    )


def top_edit_session_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user session with the most edits in each calendar month."""
    top_sessions = get_longest_session_per_month(
        sessionize_edits(load_repartitioned(spark, data_dir, "edit_lines"))
    )
    return top_sessions.select(
        F.col("window_start").alias("month_start"), *_SESSION_COLUMNS
    )


def top_edit_sessions_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten user sessions with the most edits in each 30-day window."""
    return get_longest_sessions_per_30_days(
        sessionize_edits(load_repartitioned(spark, data_dir, "edit_lines"))
    )


def run_top_edit_session_per_month(
    spark: SparkSession, *, source: str, output: str, user_fraction: float = 1.0
) -> None:
    """Read JSON Lines edits and write each month's top session by edit count to a single text file."""
    top_sessions = get_longest_session_per_month(
        sessionize_edits(read_text(spark, source), user_fraction)
    )
    write_text(_format_session_lines(top_sessions), output, SINGLE_FILE)


def run_top_edit_sessions_30_days(
    spark: SparkSession, *, source: str, output: str, user_fraction: float = 1.0
) -> None:
    """Read JSON Lines edits and write the top ten sessions by edit count per 30-day window to text files."""
    write_text(
        _format_session_lines(
            get_longest_sessions_per_30_days(
                sessionize_edits(read_text(spark, source), user_fraction)
            )
        ),
        output,
    )


def _format_session_lines(sessions: DataFrame) -> DataFrame:
    start, end, window_start = (
        format_time(name, _TIMESTAMP_FORMAT)
        for name in ("session_start", "session_end", "window_start")
    )
    line = F.format_string(
        "%s : [%s..%s) : %d : %s", "user_name", start, end, "edit_count", window_start
    )
    return sessions.select(line.alias("line"))
