"""Tests for streaming query termination, failure handling and checkpoint recovery."""

import time
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.functions.times import HOUR, SECOND
from sluiceway.operators.windows import fixed_windows
from sluiceway.plans.exchange.services import run_sequence_stream
from sluiceway.sources.sequences import sequence, sequence_as_stream
from sluiceway.sources.tables import get_table_path, load, read_table
from sluiceway.streaming.clock import assign_open_windows
from sluiceway.streaming.preview import take_from_stream
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import publish, read_topic
from tests.comparison import assert_rows_equal, collect_rows


def test_retry_after_partial_multi_table_write_does_not_duplicate_rows(spark, tmp_path):
    def raise_sink_error(batch_df):
        raise OSError("sink down")

    def run_query(second_transform):
        counts_df = (
            read_topic(spark, f"{tmp_path}/topic", "id long", clock=None)
            .groupBy("id")
            .count()
        )
        outputs = {
            f"{tmp_path}/first": lambda batch_df: batch_df,
            f"{tmp_path}/second": second_transform,
        }
        StreamRun(spark, f"{tmp_path}/checkpoint").to_tables(
            counts_df, outputs, "update"
        )

    publish(spark.range(2), f"{tmp_path}/topic")
    with pytest.raises(StreamingQueryException, match="sink down"):
        run_query(raise_sink_error)
    publish(spark.range(1), f"{tmp_path}/topic")
    run_query(lambda batch_df: batch_df)
    for table in ("first", "second"):
        assert_rows_equal(
            read_table(spark, f"{tmp_path}/{table}"), [(0, 1), (1, 1), (0, 2)]
        )


def test_replaying_written_but_uncommitted_batch_updates_state(script):
    harness = script(lambda df: df.select("id").dropDuplicates(), "id")
    assert harness.send((1, "a", 0, 0, 0)) == [(1,)]
    for commit_file in (harness.folder / "checkpoint/commits").iterdir():
        commit_file.unlink()
    assert harness.send((1, "a", 0, 0, 0), (2, "a", 0, 0, 0)) == [(2,)]


def test_stream_writes_to_catalog_table(spark, tmp_path):
    table = f"table_{uuid.uuid4().hex}"
    for start in (0, 1):
        publish(spark.range(start, start + 1), f"{tmp_path}/topic")
        stream_df = read_topic(spark, f"{tmp_path}/topic", "id long", clock=None)
        StreamRun(spark, f"{tmp_path}/checkpoint").to_table(stream_df, table)
    assert_rows_equal(read_table(spark, table), [(0,), (1,)])


def test_sequence_stream_resumes_from_checkpoint(spark, tmp_path):
    paths = {"output": f"{tmp_path}/output", "checkpoint": f"{tmp_path}/checkpoint"}
    run_sequence_stream(
        spark, **paths, start=5, end=25, rows_per_second=1, max_seconds=4
    )
    assert 0 < read_table(spark, paths["output"]).count() < 20
    run_sequence_stream(spark, **paths, start=5, end=25, rows_per_second=100)
    assert_rows_equal(
        read_table(spark, paths["output"]).select("number"),
        collect_rows(sequence(spark, 5, 25)),
    )
    with pytest.raises(ValueError, match="below zero"):
        run_sequence_stream(spark, **paths, start=-1)


@pytest.mark.parametrize("max_rows", [None, 7])
def test_unbounded_stream_stops_at_row_or_time_limit(spark, tmp_path, capsys, max_rows):
    start_time = time.monotonic()
    max_duration = HOUR if max_rows else 4 * SECOND
    take_from_stream(
        sequence_as_stream(spark, 0, None, 5),
        str(tmp_path),
        max_rows,
        max_duration,
        show_rows=2,
    )
    row_count = read_table(spark, str(tmp_path)).count()
    assert (
        row_count == max_rows
        if max_rows
        else row_count >= 5 and time.monotonic() - start_time >= 4
    )
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_window_assignment_requires_arrival_clock(spark, odd_dir):
    stream_df = read_topic(
        spark,
        get_table_path(odd_dir, "chat_posts"),
        "arrival_time timestamp",
        clock=None,
    )
    with pytest.raises(ValueError, match="arrival clock"):
        assign_open_windows(stream_df, "arrival_time", fixed_windows(HOUR))
