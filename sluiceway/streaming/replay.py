"""Backfill by replaying an archived table through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.session import get_core_count, default_settings
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.scratch import create_scratch_folder
from sluiceway.sources.tables import read_table
from sluiceway.streaming.clock import ARRIVAL
from sluiceway.streaming.topics import END_OF_STREAM, create_heartbeat

STEP_ROWS_SETTING = "spark.sluiceway.replay.rowsPerStep"
_EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
_ROWS_PER_CORE = 2_000_000
_MIN_STEPS, _MAX_STEPS = 2, 1_000
_FINAL_STEP = 2**63 - 1


def assign_steps(df: DataFrame, position: Column) -> Column:
    """Return a step number column that splits rows into micro-batch-sized ranges of the integer ``position``."""
    return _step_number(position, _compute_step_boundaries(df, position))


def assign_steps_by_group(df: DataFrame, position: str, group: str) -> Column:
    """Like :func:`assign_steps`, but never split a group across steps."""
    group_ranges = df.groupBy(group).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    boundaries = _compute_step_boundaries(group_ranges, F.col("first"))
    boundaries_in_group = F.filter(
        _as_array(boundaries), lambda x: (F.col("first") < x) & (x <= F.col("last"))
    )
    invalid_boundaries = (
        group_ranges.select(F.explode(boundaries_in_group).alias("cut"))
        .agg(F.collect_set("cut"))
        .first()[0]
    )
    return _step_number(
        F.col(position),
        [boundary for boundary in boundaries if boundary not in invalid_boundaries],
    )


def replay(df: DataFrame, topic: str, step: Column | None = None) -> Iterator[bool]:
    """Publish a table to a new topic in steps, in arrival order by default, then end the stream.

    Yields after each step so the topic's consumer can catch up. The yielded value is true for the last step.
    """
    spark = df.sparkSession
    topic_path = SharedPath(spark, topic)
    numbered = df.withColumn(
        "step", assign_steps(df, F.unix_micros(ARRIVAL)) if step is None else step
    )
    end_marker = create_heartbeat(spark, END_OF_STREAM).withColumn(
        "step", F.lit(_FINAL_STEP)
    )
    with topic_path.staging() as staging:
        numbered.unionByName(end_marker, allowMissingColumns=True).write.partitionBy(
            "step"
        ).parquet(str(staging))
        steps = sorted(int(name.removeprefix("step=")) for name in staging.names())
        for batch_steps in [*([step_number] for step_number in steps[:-2]), steps[-2:]]:
            for step_number in batch_steps:
                (staging / f"step={step_number}").move_to(
                    topic_path / f"step-{step_number}"
                )
            yield _FINAL_STEP in batch_steps


def replay_together(tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """:func:`replay` each table to its topic, in lockstep.

    Finished topics repeat their end-of-stream heartbeat at every step, since a restart loses per-input watermarks.
    """
    for step_number, statuses in enumerate(
        zip_longest(*(replay(df, topic) for topic, df in tables.items()))
    ):
        for (topic, df), status in zip(tables.items(), statuses):
            if status is None:
                create_heartbeat(df.sparkSession, END_OF_STREAM).write.parquet(
                    f"{topic}/ended-{step_number}"
                )
        yield


def backfill(
    df: DataFrame,
    job: Callable[..., object],
    step: Column | None = None,
    read: Callable[[str], DataFrame] | None = None,
    settle_each_step: bool = False,
) -> DataFrame:
    """Replay a table through ``job(spark, source=, output=, checkpoint=)`` and return the job's output.

    The job restarts from its checkpoint for every step. Its output is loaded with ``read``, as a table
    by default. Unless ``settle_each_step`` is set, a step's watermark is applied together with the next
    step's rows, which saves a micro-batch.
    """
    spark = df.sparkSession
    scratch_folder = create_scratch_folder(spark, "backfill")
    output = f"{scratch_folder}/output"
    checkpoint = f"{scratch_folder}/checkpoint"
    with SharedPath(spark, scratch_folder).staging() as staging:
        for is_last in replay(df, f"{staging}/topic", step):
            with default_settings(
                spark, {_EMPTY_BATCHES_SETTING: str(is_last or settle_each_step)}
            ):
                job(
                    spark,
                    source=f"{staging}/topic",
                    output=output,
                    checkpoint=checkpoint,
                )
    return read(output) if read else read_table(spark, output)


def _compute_step_boundaries(df: DataFrame, position: Column) -> list[int]:
    spark = df.sparkSession
    rows_per_step = int(
        spark.conf.get(STEP_ROWS_SETTING, str(_ROWS_PER_CORE * get_core_count(spark)))
    )
    num_steps = min(max(math.ceil(df.count() / rows_per_step), _MIN_STEPS), _MAX_STEPS)
    boundaries = df.agg(
        F.percentile_approx(position, [i / num_steps for i in range(1, num_steps)])
    ).first()[0]
    return sorted(set(boundaries or []))


def _step_number(position: Column, boundaries: Sequence[int]) -> Column:
    return F.size(F.filter(_as_array(boundaries), lambda x: x <= position)).cast("long")


def _as_array(boundaries: Sequence[int]) -> Column:
    return F.lit(list(boundaries)).cast("array<bigint>")
