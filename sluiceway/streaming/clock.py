"""The arrival clock, and deadlines by which Spark's state store emits and forgets."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.functions.times import MILLISECOND, ZERO_DURATION, shift_time
from sluiceway.operators.windows import Windows, assign_windows

ARRIVAL = "arrival_time"
DEADLINE = "_deadline"

# Spark compares the watermark against whichever column has this metadata key.
_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"


def with_clock(
    stream_df: DataFrame,
    time_col: str = ARRIVAL,
    watermark_delay: timedelta = MILLISECOND,
) -> DataFrame:
    """Set the stream's watermark to the maximum ``time_col`` seen so far minus ``watermark_delay``.

    ``watermark_delay`` is how far a row may lag behind rows from earlier micro-batches. The default
    accepts rows with the same timestamp. Every row counts toward the watermark, even if it is filtered
    out downstream, because Catalyst doesn't push filters below ``observe``.
    """
    watermarked_df = stream_df.withWatermark(
        time_col, f"{watermark_delay // MILLISECOND} milliseconds"
    )
    return watermarked_df.observe(
        f"clock-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("_ticks")
    )


def clear_watermark(df: DataFrame) -> DataFrame:
    """Clear the metadata of every watermark column."""
    for field in df.schema:
        if _WATERMARK_METADATA_KEY in field.metadata:
            df = df.withMetadata(field.name, {})
    return df


def with_deadline(stream_df: DataFrame, deadline: Column) -> DataFrame:
    """Add a deadline column. The next stateful operator finalizes a group when the watermark reaches it."""
    return (
        clear_watermark(stream_df)
        .withColumn(DEADLINE, deadline)
        .withMetadata(DEADLINE, {_WATERMARK_METADATA_KEY: 0})
    )


def drop_expired_rows(stream_df: DataFrame, deadline: Column) -> DataFrame:
    """Apply :func:`with_deadline` and drop rows that arrive at or after their deadline."""
    if (
        stream_df.isStreaming
        and _WATERMARK_METADATA_KEY not in stream_df.schema[ARRIVAL].metadata
    ):
        raise ValueError("the stream needs an arrival clock; see with_clock")
    return with_deadline(stream_df, deadline).filter(F.col(ARRIVAL) < F.col(DEADLINE))


def assign_open_windows(
    stream_df: DataFrame,
    time_col: ColumnOrName,
    windows: Windows,
    allowed_lateness: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Assign rows to their unexpired windows. A window expires ``allowed_lateness`` after its end."""
    if allowed_lateness < ZERO_DURATION:
        raise ValueError("allowed lateness must not be negative")
    return drop_expired_rows(
        assign_windows(stream_df, time_col, windows),
        shift_time("window_end", allowed_lateness),
    )


def get_deadline_keys(stream_df: DataFrame) -> list[str]:
    """Return the deadline column as a grouping key, if present. Without it, state is never evicted."""
    return [DEADLINE] if DEADLINE in stream_df.columns else []
