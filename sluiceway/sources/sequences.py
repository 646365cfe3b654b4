"""Batch and streaming sources of integer sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Return a DataFrame whose ``number`` column contains the integers in ``[start, end)``."""
    _check_bounds(start, end)
    return spark.range(start, end).toDF("number")


def sequence_as_stream(
    spark: SparkSession, start: int, end: int | None, rows_per_batch: int
) -> DataFrame:
    """Return the integers in ``[start, end)`` as a stream, which is unbounded if ``end`` is None.

    Each micro-batch generates ``rows_per_batch`` numbers, so the trigger interval sets the rate. The
    offset is saved in the query's checkpoint. The observed metric ``past_end`` signals when to stop.
    """
    _check_bounds(start, end)
    if rows_per_batch < 1:
        raise ValueError(f"the rate must be positive, got {rows_per_batch}")
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
    )
    numbers_df = rate_df.select((F.col("value") + start).alias("number"))
    if end is None:
        return numbers_df
    in_range = F.col("number") < end
    return numbers_df.observe(
        "sequence", F.count_if(~in_range).alias("past_end")
    ).filter(in_range)


def _check_bounds(start: int, end: int | None) -> None:
    if start < 0:
        raise ValueError(f"a sequence cannot start below zero, got {start}")
    if end is not None and end < start:
        raise ValueError(f"a sequence cannot end at {end}, before its start {start}")
