"""Tests for processing-time timers on keys with sharded buffers."""

from pyspark.sql import functions as F

from sluiceway.functions.times import MINUTE, SECOND
from sluiceway.plans.actions.live_state import run_wall_clock_timers
from sluiceway.sources.tables import read_table
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import publish, read_topic
from sluiceway.streaming.triggers import AfterDelay
from sluiceway.streaming.wall_clock import flush_by_wall_clock


def test_later_rows_in_other_shards_share_first_row_deadline(spark, tmp_path):
    def publish_and_process(ids_df, until):
        publish(ids_df.coalesce(1).withColumn("key", F.lit("a")), f"{tmp_path}/topic")
        stream_df = read_topic(
            spark, f"{tmp_path}/topic", "key string, id long", clock=None
        )
        run = StreamRun(
            spark, f"{tmp_path}/checkpoint", SECOND, until, max_time=2 * MINUTE
        )
        run.to_table(
            flush_by_wall_clock(stream_df, ["key"], AfterDelay(15 * SECOND), lanes=4),
            f"{tmp_path}/output",
        )

    publish_and_process(spark.range(1), until=lambda report: report["input_rows"] > 0)
    publish_and_process(
        spark.range(1, 20),
        until=lambda report: report["input_rows"] > 0 and report["state_rows"] == 0,
    )
    first_row, *later_rows = (
        read_table(spark, f"{tmp_path}/output").orderBy("id").collect()
    )
    assert [row.id for row in later_rows] == list(range(1, 20))
    assert all(
        (row.due_at == first_row.due_at) == (row.buffered_at < first_row.due_at)
        for row in later_rows
    )


def test_backlog_is_buffered_in_micro_batches_without_stopping_at_empty_file(
    spark, tmp_path
):
    paths = {name: f"{tmp_path}/{name}" for name in ("source", "output", "checkpoint")}
    for start, stop in [(0, 0), (0, 10), (10, 20)]:
        actions_df = spark.range(start, stop).selectExpr(
            "'red' AS team", "id AS delivery_id", "1 AS score"
        )
        actions_df.coalesce(1).write.mode("append").parquet(paths["source"])
    run_wall_clock_timers(
        spark, **paths, align_seconds=2, batch_bytes=1, stop_when_drained=True
    )
    flushed_rows = read_table(spark, paths["output"]).orderBy("delivery_id").collect()
    assert [row.delivery_id for row in flushed_rows] == list(range(20))
    assert len({row.buffered_at for row in flushed_rows}) == 2
