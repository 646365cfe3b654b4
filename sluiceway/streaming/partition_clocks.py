"""Windowed aggregation over a partitioned log with per-partition watermarks.

Spark keeps one watermark per stream, which the fastest partition would drive, so two queries run in
sequence. The first checks each record against its partition's watermark and publishes partial aggregates to a
topic, with a heartbeat at the minimum watermark across partitions. The second uses those heartbeats to close windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import ZERO_DURATION
from sluiceway.operators.aggregates import (
    Measures,
    merge_partial_aggregates,
    partial_aggregates,
)
from sluiceway.operators.metrics import Report
from sluiceway.operators.ordering import with_lag
from sluiceway.operators.rows import cached
from sluiceway.operators.windows import WINDOW, Windows, assign_windows
from sluiceway.sources.tables import FolderTable
from sluiceway.streaming.clock import ARRIVAL, DEADLINE, with_deadline
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import (
    END_OF_STREAM,
    create_heartbeat,
    publish,
    read_topic,
)


@dataclass(frozen=True)
class WatermarkStrategy:
    """User-defined expressions for a record's event ``time`` and its partition's ``watermark`` after that record.

    Watermarks must be non-decreasing. No window closes until each of the log's ``partitions`` has had a record.
    """

    partitions: int
    time: Column
    watermark: Column


def aggregate_log(
    records: DataFrame,
    strategy: WatermarkStrategy,
    keys: Sequence[str],
    windows: Windows,
    measures: Measures,
    output: str,
    checkpoint: str,
    has_ended: bool = False,
) -> Report:
    """Aggregate the available records from ``read_log`` and append windows closed in all partitions to a table.

    A record is dropped from a window and counted in ``late_records`` if the watermark after the previous record
    in its partition had reached the window's end. Records without an event time only advance the watermark.
    If ``has_ended`` is true, all windows close.
    """
    spark = records.sparkSession
    topic = f"{checkpoint}/partial-results"
    watermarks = FolderTable(spark, f"{checkpoint}/watermarks")
    counts = Counter(late_records=0)

    def publish_partial_aggregates(batch: DataFrame, load_id: str) -> None:
        previous_loads = [name for name in watermarks.loads() if name < load_id][-1:]
        combined = (
            batch.unionByName(watermarks.read(previous_loads), allowMissingColumns=True)
            if previous_loads
            else batch
        )
        watermarks.append_once(
            combined.groupBy("partition").agg(
                *(F.max(c).alias(c) for c in ("offset", "_mark"))
            ),
            load_id,
        )
        min_watermark = F.when(F.count("_mark") >= strategy.partitions, F.min("_mark"))
        heartbeat = create_heartbeat(
            spark,
            F.coalesce(
                watermarks.read([load_id]).agg(min_watermark).scalar(),
                F.timestamp_millis(F.lit(0)),
            ),
        )

        windowed = assign_windows(
            with_lag(combined, ["partition"], ["offset"], {"_before": "_mark"}),
            "_time",
            windows,
        )
        is_late = (
            (F.col("_before") >= F.col("window_end")).eqNullSafe(True).alias("_late")
        )
        with cached(
            windowed.groupBy(*keys, *WINDOW, is_late).agg(
                F.count("*").alias("_n"), *partial_aggregates(measures)
            )
        ) as partials:
            on_time = (
                partials.filter("NOT _late")
                .drop("_late", "_n")
                .withColumn(ARRIVAL, F.timestamp_millis(F.lit(0)))
            )
            if FolderTable(spark, topic).append_once(
                on_time.unionByName(heartbeat, allowMissingColumns=True), load_id
            ):
                counts["late_records"] += (
                    partials.filter("_late").agg(F.sum("_n")).first()[0] or 0
                )

    timestamped = records.withColumns(
        {"_time": strategy.time, "_mark": strategy.watermark}
    )
    input_report = StreamRun(spark, f"{checkpoint}/records").for_each_batch(
        timestamped, publish_partial_aggregates
    )
    publish(
        create_heartbeat(
            spark, END_OF_STREAM if has_ended else F.timestamp_millis(F.lit(0))
        ),
        topic,
    )

    schema = (
        assign_windows(timestamped, "_time", windows)
        .groupBy(*keys, *WINDOW, ARRIVAL)
        .agg(*partial_aggregates(measures))
        .schema
    )
    # Spark's watermark starts at the Unix epoch, so keep earlier windows open until the first heartbeat.
    deadline = F.greatest("window_end", F.timestamp_millis(F.lit(1)))
    partials = with_deadline(
        read_topic(spark, topic, schema, disorder=ZERO_DURATION), deadline
    )
    results = (
        partials.groupBy(*keys, *WINDOW, DEADLINE)
        .agg(*merge_partial_aggregates(measures))
        .drop(DEADLINE)
    )
    report = StreamRun(spark, f"{checkpoint}/windows").to_table(results, output)
    return {**report, **counts, "input_rows": input_report["input_rows"]}
