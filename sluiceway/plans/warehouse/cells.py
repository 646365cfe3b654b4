"""Jobs that maintain and scan a wide-column table."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import seconds
from sluiceway.operators.metrics import Report
from sluiceway.operators.sketches import ordered_quantiles
from sluiceway.sources.cells import CellTable, get_latest_versions
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import (
    FolderTable,
    WriteDisposition,
    load,
    quarantine,
    read_table,
    write_table,
)
from sluiceway.streaming.replay import backfill, assign_steps_by_group
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import read_topic

MUTATION_SCHEMA = (
    "mutation_id bigint, group_id bigint, row_key string, mutation string, column_family string, "
    "qualifier string, cell_time timestamp, cell_value binary"
)


def run_compact_cells(spark: SparkSession, *, table: str) -> None:
    """Compact a wide-column table by merging applied mutations into its cells, making later scans cheaper."""
    CellTable(spark, table).compact()


def run_apply_mutations(
    spark: SparkSession, *, source: str, output: str, rejects: str
) -> Report:
    """Apply a table of mutations to a wide-column table and quarantine invalid mutation groups."""
    return quarantine(
        CellTable(spark, output).apply(read_table(spark, source), uuid.uuid4().hex),
        rejects,
    )


def apply_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all live cells after applying the mutation log."""
    return _build_table_from_log(spark, data_dir).scan()


def run_key_range_scan(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    start: str | None = None,
    stop: str | None = None,
    where: str = "true",
) -> None:
    """Scan a row key range with a SQL filter and overwrite ``output`` with the latest matching cell versions."""
    write_table(
        get_latest_versions(CellTable(spark, source).scan(start, stop, F.expr(where))),
        output,
        WriteDisposition.TRUNCATE,
    )


def key_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each ``stats`` column for row keys from ``dune#`` to ``marsh#`` (exclusive)."""
    cells = _build_table_from_log(spark, data_dir).scan(
        "dune#", "marsh#", F.col("column_family") == "stats"
    )
    return get_latest_versions(cells).select(
        "row_key", "qualifier", "cell_time", "cell_value"
    )


def run_stream_apply_mutations(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    rejects: str,
    checkpoint: str,
    interval_seconds: float | None = None,
) -> Report:
    """Stream mutations from a topic into a wide-column table. Each mutation group must be published atomically."""
    cell_table = CellTable(spark, output)
    quarantine_table = FolderTable(spark, rejects)

    def apply_batch(mutations: DataFrame, load_name: str) -> None:
        quarantine_table.append_once(cell_table.apply(mutations, load_name), load_name)

    stream = read_topic(spark, source, MUTATION_SCHEMA, clock=None)
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).for_each_batch(
        stream, apply_batch
    )


def stream_apply_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the mutation log as a stream and return each column's latest cell and version count."""
    mutations = load(spark, data_dir, "cell_mutations")
    job = partial(
        run_stream_apply_mutations, rejects=create_scratch_folder(spark, "rejects")
    )
    steps = assign_steps_by_group(mutations, "mutation_id", "group_id")
    return get_latest_versions(
        backfill(
            mutations, job, steps, read=lambda table: CellTable(spark, table).scan()
        )
    )


def approx_key_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 101 boundary row keys that split the mutation log into 100 ranges of roughly equal size."""
    return ordered_quantiles(
        load(spark, data_dir, "cell_mutations"), [], "row_key", 101
    )


def _build_table_from_log(spark: SparkSession, data_dir: str) -> CellTable:
    cell_table = CellTable(spark, create_scratch_folder(spark, "cells"))
    cell_table.apply(load(spark, data_dir, "cell_mutations"), "log")
    return cell_table
