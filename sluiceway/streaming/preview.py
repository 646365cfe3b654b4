"""Preview an unbounded stream with a row or time limit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from sluiceway.functions.times import ZERO_DURATION
from sluiceway.operators.metrics import Report, counter
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.streaming.runs import StagedStream, StreamRun


def take_from_stream(
    stream: DataFrame,
    table: str,
    max_rows: int | None = None,
    max_time: timedelta | None = None,
    show_rows: int = 0,
) -> Report:
    """Append a stream to a table until ``max_rows`` rows are written or ``max_time`` elapses.

    Without a time limit, only rows that are already available are processed. ``show_rows`` is the
    number of rows to print from each micro-batch.
    """
    if max_rows is None and max_time is None:
        raise ValueError("give a row limit, a time limit or both")
    spark = stream.sparkSession

    def has_reached_row_limit(report: Report) -> bool:
        return max_rows is not None and report.get("rows_taken", 0) >= max_rows

    def show_batch(batch: DataFrame) -> DataFrame:
        batch.show(show_rows)
        return batch

    preview = (stream if max_rows is None else stream.limit(max_rows)).observe(
        "preview", counter("rows_taken")
    )
    run = StreamRun(
        spark,
        create_scratch_folder(spark, "preview"),
        None if max_time is None else ZERO_DURATION,
        has_reached_row_limit,
        max_time,
    )
    return run.to_table(
        StagedStream(preview).then(show_batch) if show_rows else preview, table
    )
