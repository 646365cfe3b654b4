"""Tests for per-task Python memory usage in keyed stateful processing."""

import mmap
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.sources.tables import read_table
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.state import KEY, StateUpdate, _bundle_by_bucket, process_keyed
from sluiceway.streaming.topics import publish, read_topic

KEYS, STATE_BYTES = 400, 1 << 20


def test_task_with_small_output_does_not_buffer_state_for_all_keys(spark, tmp_path):
    def allocate_state(state, rows, now):
        rss_bytes = int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE
        return StateUpdate(os.urandom(STATE_BYTES), [(rss_bytes,)])

    single_task_spark = spark.newSession()
    single_task_spark.conf.set("spark.sql.shuffle.partitions", "1")
    publish(
        single_task_spark.range(KEYS).selectExpr(
            "id", "timestamp_seconds(1) AS arrival_time"
        ),
        f"{tmp_path}/topic",
    )
    stream_df = read_topic(
        single_task_spark, f"{tmp_path}/topic", "id long, arrival_time timestamp"
    )
    result_df = process_keyed(
        stream_df.selectExpr("id", "1 AS value"),
        ["id"],
        [],
        allocate_state,
        "resident long not null",
    )
    StreamRun(single_task_spark, f"{tmp_path}/checkpoint").to_table(
        result_df, f"{tmp_path}/output"
    )

    ids, rss_samples = zip(*read_table(spark, f"{tmp_path}/output").collect())
    assert sorted(ids) == list(range(KEYS))
    assert max(rss_samples) - min(rss_samples) < KEYS * STATE_BYTES / 2


def test_task_input_batch_size_is_bounded(spark, tmp_path):
    def record_batch_size(batch):
        return (
            pa.table(batch)
            .drop_columns("held")
            .append_column("held", pa.repeat(batch.nbytes, len(batch)))
        )

    def emit_batch_stats(state, rows, now):
        return StateUpdate(None, [(len(rows["held"]), int(rows["held"].max()))])

    input_df = spark.range(0, 150_000, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(1) AS arrival_time"
    )
    publish(input_df, f"{tmp_path}/topic")
    stream_df = read_topic(
        spark, f"{tmp_path}/topic", "id long, arrival_time timestamp"
    )
    wide_df = stream_df.selectExpr(
        "id % 3 AS key", "repeat('x', 150) AS text", "0L AS held"
    )
    result_df = process_keyed(
        wide_df,
        ["key"],
        [],
        emit_batch_stats,
        "rows long, held long",
        reduce=record_batch_size,
    )
    StreamRun(spark, f"{tmp_path}/checkpoint").to_table(result_df, f"{tmp_path}/output")

    _, row_counts, batch_bytes = zip(*read_table(spark, f"{tmp_path}/output").collect())
    assert row_counts == (50_000,) * 3
    assert max(batch_bytes) < 8 << 20


@pytest.mark.parametrize("keys", [4, 4_096])
def test_bundles_fill_to_size_limit_regardless_of_key_cardinality(keys):
    ids = np.arange(4_096)
    batch = pa.record_batch(
        {KEY: (ids % keys).astype(str), "id": ids, "_bucket": ids % 4}
    )
    bundles = pa.Table.from_batches(_bundle_by_bucket(iter([batch]), None)).to_pylist()
    assert {len(bundle["id"]) for bundle in bundles} == {16}
    rows = [
        (row_id, key, bundle["_bucket"])
        for bundle in bundles
        for row_id, key in zip(bundle["id"], bundle[KEY])
    ]
    assert sorted(rows) == [
        (row_id, str(row_id % keys), row_id % 4) for row_id in range(4_096)
    ]
