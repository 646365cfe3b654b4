"""Streaming jobs for sources whose partitions or splits advance independently."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR, MINUTE, seconds, shift_time
from sluiceway.operators.metrics import Report
from sluiceway.operators.windows import fixed_windows
from sluiceway.plans.actions.windows import activity_measures
from sluiceway.plans.exchange.external import QUEUE_SCHEMA
from sluiceway.sources.broker_log import read_log
from sluiceway.sources.connectors import Connector
from sluiceway.sources.endless import SegmentFolderSource, read_unbounded
from sluiceway.sources.paths import SharedPath
from sluiceway.streaming.clock import ARRIVAL
from sluiceway.streaming.partition_clocks import WatermarkStrategy, aggregate_log
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import deduplicate


def run_hourly_log_totals(
    spark: SparkSession,
    *,
    source: dict,
    topic: str,
    partitions: int,
    output: str,
    checkpoint: str,
    lag_minutes: int = 2,
    has_ended: bool = False,
) -> Report:
    """Aggregate scores from a broker log keyed by team per event-time hour, waiting for the slowest partition.

    Each value is JSON with ``score`` and ``event_micros`` fields. Each partition's watermark follows its log time.
    """
    action = F.from_json(
        F.col("value").cast("string"), "score int, event_micros bigint"
    )
    records = read_log(spark, Connector.of(source), topic)
    actions = records.withColumns(
        {"team": F.col("key").cast("string"), "score": action.score}
    )
    event_time = F.when(F.isnotnull("score"), F.timestamp_micros(action.event_micros))
    watermark = WatermarkStrategy(
        partitions, event_time, shift_time(ARRIVAL, -lag_minutes * MINUTE)
    )
    return aggregate_log(
        actions,
        watermark,
        ["team"],
        fixed_windows(HOUR),
        activity_measures(),
        output,
        checkpoint,
        has_ended,
    )


def run_segment_import(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    interval_seconds: float | None = None,
) -> Report:
    """Stream messages from folders of numbered segments to a table, deduplicating by ID even if a split lags."""
    records = read_unbounded(
        spark, SegmentFolderSource(str(SharedPath(spark, source))), QUEUE_SCHEMA
    )
    messages = deduplicate(records, ["message_id"]).toDF(
        "message_id", "payload", "record_time"
    )
    return StreamRun(spark, checkpoint, seconds(interval_seconds)).to_table(
        messages, output
    )
