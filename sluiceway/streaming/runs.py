"""Write streams to tables with exactly-once semantics across retries and restarts."""

from __future__ import annotations

import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from sluiceway.functions.times import MILLISECOND
from sluiceway.operators.metrics import Report
from sluiceway.session import get_core_count, default_settings
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.tables import FolderTable, open_table
from sluiceway.streaming.clock import clear_watermark
from sluiceway.streaming.state import BUCKETS_SETTING, get_bucket_count

BatchTransform = Callable[[DataFrame], DataFrame]

_POLL_SECONDS = 1
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StagedStream:
    """A stream, its output mode, and the transformations to apply to each micro-batch.

    Streaming DataFrames don't support ranking or row numbering, but their micro-batches do.
    """

    stream: DataFrame
    mode: str = "append"
    steps: Sequence[BatchTransform] = ()

    def then(self, transform: BatchTransform) -> StagedStream:
        """Return a copy with ``transform`` appended to the steps."""
        return replace(self, steps=(*self.steps, transform))

    def finish(self, batch: DataFrame) -> DataFrame:
        """Apply the transformations to one micro-batch, in order."""
        for transform in self.steps:
            batch = transform(batch)
        return batch


@dataclass(frozen=True)
class StreamRun:
    """One run of a streaming query, which resumes from its ``checkpoint``.

    Without an ``interval``, it processes the available data and returns. Otherwise it triggers a
    micro-batch at that interval until ``until(report)`` is true or ``max_time`` elapses. The report holds
    the totals of all observed counters, the watermark, the state size and the number of late rows
    dropped by stateful operators. Aggregations count dropped rows once per key and window.
    ``caught_up`` is true if the latest micro-batch found no new data in any source.
    """

    spark: SparkSession
    checkpoint: str
    interval: timedelta | None = None
    until: Callable[[Report], bool] | None = None
    max_time: timedelta | None = None

    def to_table(self, stream: DataFrame | StagedStream, table: str) -> Report:
        """Append the stream to a table, creating it if needed. Several queries may share a folder table."""
        staged = stream if isinstance(stream, StagedStream) else StagedStream(stream)
        if staged.steps:
            return self.to_tables(staged.stream, {table: staged.finish}, staged.mode)
        if staged.mode == "append" and not isinstance(
            open_table(self.spark, table), FolderTable
        ):
            return self._run(clear_watermark(staged.stream).writeStream, table)
        target = self._folder_table(table)
        return self.for_each_batch(
            staged.stream, target.append_once, staged.mode, spill=False
        )

    def to_tables(
        self,
        stream: DataFrame,
        outputs: Mapping[str, BatchTransform],
        mode: str = "append",
        spill: bool = True,
    ) -> Report:
        """Append each micro-batch to several folder tables, applying each table's transformation first."""
        targets = [
            (self._folder_table(table), transform)
            for table, transform in outputs.items()
        ]

        def append_batch(batch: DataFrame, load_id: str) -> bool:
            written = [
                target.append_once(transform(batch), load_id)
                for target, transform in targets
            ]
            return any(written)

        return self.for_each_batch(stream, append_batch, mode, spill)

    def to_files(
        self, stream: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> Report:
        """Append the stream to a folder as Parquet files partitioned by ``partition_by``."""
        writer = (
            clear_watermark(stream)
            .writeStream.format("parquet")
            .partitionBy(*partition_by)
        )
        return self.to_writer(writer.option("path", folder))

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
        spill: bool = True,
    ) -> Report:
        """Call ``handler(batch, load_id)`` for each micro-batch. ``load_id`` is unique and stable across retries.

        The micro-batch is first spilled to a staging table next to the checkpoint. ``handler`` can then read
        it repeatedly without rerunning the stateful operators, and with adaptive query execution, which
        the streaming session lacks. If ``spill`` is false, ``handler`` must return whether it consumed
        the entire micro-batch, since Spark only commits the state after a full read.
        """
        writer_id = self._pinned("writer", uuid.uuid4().hex[:16])
        batch_lock = threading.Lock()

        def process_batch(batch: DataFrame, load_id: str) -> None:
            if spill:
                with SharedPath(self.spark, self.checkpoint).staging() as staging:
                    batch.write.parquet(f"{staging}/rows")
                    handler(
                        self.spark.read.schema(batch.schema).parquet(f"{staging}/rows"),
                        load_id,
                    )
            elif not handler(batch, load_id):
                batch.count()

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            if not batch_lock.acquire(blocking=False):
                raise InterruptedError(
                    "the query is stopping; this micro-batch is left to the next run"
                )
            try:
                process_batch(clear_watermark(batch), f"{writer_id}-{batch_id:010d}")
            finally:
                batch_lock.release()

        return self._run(
            stream.writeStream.outputMode(mode).foreachBatch(on_batch),
            before_stop=batch_lock.acquire,
        )

    def to_writer(self, writer: DataStreamWriter) -> Report:
        """Run the query with a preconfigured writer."""
        return self._run(writer)

    def _run(
        self,
        writer: DataStreamWriter,
        table: str | None = None,
        before_stop: Callable[[], object] = lambda: None,
    ) -> Report:
        bucket_count = str(get_bucket_count(self.spark))
        if (pinned_count := self._pinned("buckets", bucket_count)) != bucket_count:
            raise ValueError(
                f"{BUCKETS_SETTING} must stay {pinned_count} for this checkpoint, got {bucket_count}"
            )
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.interval // MILLISECOND} milliseconds"
            )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_core_count(self.spark))
        }
        with default_settings(self.spark, _STATE_SETTINGS | shuffle_settings):
            query = writer.toTable(table) if table else writer.start()
        tracker = _ProgressTracker()
        start_time = time.monotonic()
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                report = tracker.update(query)
                elapsed = timedelta(seconds=time.monotonic() - start_time)
                if (self.until and self.until(report)) or (
                    self.max_time is not None and elapsed >= self.max_time
                ):
                    break
        finally:
            before_stop()
            query.stop()
        return tracker.update(query)

    def _folder_table(self, table: str) -> FolderTable:
        target = open_table(self.spark, table)
        if not isinstance(target, FolderTable):
            raise ValueError(
                f"this stream can only be written exactly once to a path, not to {table!r}"
            )
        return target

    def _pinned(self, name: str, initial_value: str) -> str:
        """Return a setting that is fixed for the checkpoint's lifetime, storing ``initial_value`` on first use."""
        file = SharedPath(self.spark, f"{self.checkpoint}/pinned/{name}")
        if not file.exists():
            file.write(initial_value)
        return file.read_text()


class _ProgressTracker:
    """Accumulates a query's progress metrics, since Spark retains only the most recent updates."""

    def __init__(self) -> None:
        self._counts: Counter[str] = Counter(input_rows=0, late_rows_dropped=0)
        self._latest: Report = {}
        self._last_batch, self._last_seen = -1, ""

    def update(self, query: StreamingQuery) -> Report:
        latest = query.lastProgress
        if latest is not None and latest.timestamp != self._last_seen:
            self._last_seen = latest.timestamp
            is_next_batch = (
                latest.batchId == self._last_batch + 1
                and "addBatch" in latest.durationMs
            )
            for progress in [latest] if is_next_batch else query.recentProgress:
                if (
                    progress.batchId > self._last_batch
                    and "addBatch" in progress.durationMs
                ):
                    self._add(progress)
        return {**self._counts, **self._latest}

    def _add(self, progress: StreamingQueryProgress) -> None:
        self._last_batch = progress.batchId
        state_operators = progress.stateOperators
        self._counts["input_rows"] += progress.numInputRows
        self._counts["late_rows_dropped"] += sum(
            operator.numRowsDroppedByWatermark for operator in state_operators
        )
        for metrics in progress.observedMetrics.values():
            self._counts.update(
                {
                    name: n
                    for name, n in metrics.asDict().items()
                    if not name.startswith("_")
                }
            )
        state_rows = sum(operator.numRowsTotal for operator in state_operators)
        self._latest = {
            "watermark": progress.eventTime.get("watermark"),
            "state_rows": state_rows,
            "caught_up": all(
                source.startOffset == source.endOffset for source in progress.sources
            ),
        }
