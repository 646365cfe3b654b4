"""Tests for lagging partitions, custom sources, side inputs and rejected inserts, using synthetic records."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR, MILLISECOND, MINUTE
from sluiceway.operators.windows import fixed_windows
from sluiceway.plans.exchange.external import QUEUE_SCHEMA, run_broker_log_io
from sluiceway.plans.exchange.logs import run_hourly_log_totals, run_segment_import
from sluiceway.sources.broker_log import RECORD_SCHEMA
from sluiceway.sources.retries import RetryingInsert
from sluiceway.sources.tables import read_table
from sluiceway.streaming.folds import sum_of
from sluiceway.streaming.side_inputs import with_side_aggregates
from tests.comparison import assert_rows_equal, collect_rows
from tests.streaming.conftest import minute


def append_records(spark, base_dir, records):
    rows = [
        (b"red", value.encode(), "scores", partition, offset, minute(time))
        for partition, offset, value, time in records
    ]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{base_dir}/log"
    )
    return {
        "source": {"format": "parquet", "path": f"{base_dir}/log"},
        "topic": "scores",
        "checkpoint": f"{base_dir}/state",
    }


def test_hourly_window_closes_only_after_lagging_partition_passes_window_end(
    spark, tmp_path
):
    def ingest_scores(*scores):
        event_micros = int(minute(5).timestamp()) * 10**6
        records = [
            (
                partition,
                offset,
                f'{{"score":{score},"event_micros":{event_micros}}}',
                time,
            )
            for partition, offset, score, time in scores
        ]
        report = run_hourly_log_totals(
            spark,
            **append_records(spark, tmp_path, records),
            partitions=2,
            output=f"{tmp_path}/out",
        )
        return report["late_records"], collect_rows(
            read_table(spark, f"{tmp_path}/out").select("total_score")
        )

    assert ingest_scores(
        (0, 0, 1, 6), (0, 1, 2, 300), (0, 2, 100, 301), (1, 0, 4, 7)
    ) == (1, [])
    assert ingest_scores((0, 3, 100, 302), (1, 1, 8, 63)) == (1, [(15,)])


def test_republishes_log_from_offset_and_resumes_after_restart(spark, tmp_path):
    target = {"format": "parquet", "path": f"{tmp_path}/out"}
    for offsets in (range(3), range(3, 4)):
        log_options = append_records(
            spark,
            tmp_path,
            [(0, offset, f"user,team{offset},1,0", 0) for offset in offsets],
        )
        run_broker_log_io(
            spark,
            **log_options,
            target=target,
            output_topic="teams",
            from_offsets={"0": 2},
        )
    assert_rows_equal(
        spark.read.parquet(target["path"]).select("key", "topic"),
        [(b"team2", "teams"), (b"team3", "teams")],
    )


def test_custom_source_resumes_and_is_notified_only_of_committed_offsets(
    spark, tmp_path
):
    for segments in ({"a/0": [1, 2], "b/0": [2]}, {"a/1": [3], "c/0": [1, 4]}):
        for segment_name, ids in segments.items():
            segment_df = spark.createDataFrame(
                [(record_id, "", minute(-record_id)) for record_id in ids], QUEUE_SCHEMA
            )
            segment_df.coalesce(1).write.parquet(f"{tmp_path}/source/{segment_name}")
        report = run_segment_import(
            spark,
            source=f"{tmp_path}/source",
            output=f"{tmp_path}/out",
            checkpoint=f"{tmp_path}/state",
        )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out"),
        [(record_id, "", minute(-record_id)) for record_id in (1, 2, 3, 4)],
    )
    assert (report["input_rows"], (tmp_path / "source/a/_committed").read_text()) == (
        3,
        "1",
    )


def test_rows_wait_for_side_input_window_and_state_expires_after_allowed_lateness(
    script,
):
    def enrich(df):
        main_df = df.filter("key = 'main'")
        side_df = df.filter("key = 'side'")
        return with_side_aggregates(
            main_df,
            side_df,
            "event_time",
            fixed_windows(5 * MINUTE),
            {"sum": sum_of("score")},
            -1,
            HOUR,
        )

    harness = script(enrich, "id", "sum")
    assert harness.send((1, "main", 0, 1, 1), (2, "side", 3, 2, 2)) == []
    assert harness.send(
        (3, "side", 4, 3, 4), (4, "side", 9, 3, 5), (5, "main", 0, 6, 11)
    ) == [(1, 7), (5, -1)]
    assert harness.send((6, "main", 0, 1, 64), (7, "main", 0, 1, 71)) == [(6, 7)]
    assert harness.report["state_rows"] == 0


@pytest.mark.parametrize(
    ("policy", "inserted", "failed"),
    [
        ("never", [(0, 1)], [(1, 1), (2, 1)]),
        ("transient", [(0, 1), (1, 2)], [(2, 2)]),
        (lambda error: F.col("id") == 2, [(0, 1), (2, 3)], [(1, 1)]),
    ],
)
def test_rejected_rows_are_retried_or_dead_lettered_without_duplicates(
    spark, tmp_path, policy, inserted, failed
):
    def simulate_error(attempt):
        return F.when(F.col("id") >= attempt, "timeout" if attempt == 1 else "invalid")

    insert = RetryingInsert(
        f"{tmp_path}/table",
        f"{tmp_path}/failed",
        simulate_error,
        policy,
        first_pause=MILLISECOND,
    )
    for _ in range(2):
        insert(spark.range(0, 3, numPartitions=1), "load")
    assert_rows_equal(
        read_table(spark, insert.table).select("id", "attempts"), inserted
    )
    assert_rows_equal(read_table(spark, insert.failed).select("id", "attempts"), failed)


def test_rows_are_scanned_once_per_attempt_and_once_for_final_write(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    scanned_row_counts = []

    def spy_on_write(writer, *args, **kwargs):
        scanned_row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in writer._df.inputFiles())
        )
        original_write(writer, *args, **kwargs)

    def simulate_error(attempt):
        return F.when(F.col("id") < 10, "invalid").when(
            (F.col("id") < 110) & F.lit(attempt < 3), "timeout"
        )

    spark.range(1_000, numPartitions=1).write.parquet(f"{tmp_path}/rows")
    insert = RetryingInsert(
        f"{tmp_path}/table",
        f"{tmp_path}/failed",
        simulate_error,
        first_pause=MILLISECOND,
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    insert(spark.read.parquet(f"{tmp_path}/rows"), "load")
    assert scanned_row_counts == [1_000, 100, 100, 990, 10]


def test_insert_handles_empty_loads_nulls_and_duplicates(spark, tmp_path):
    def simulate_error(attempt):
        return F.when(F.lit(attempt == 1), F.col("error"))

    insert = RetryingInsert(
        f"{tmp_path}/table",
        f"{tmp_path}/failed",
        simulate_error,
        lambda _: F.col("id") > 0,
    )
    insert(spark.createDataFrame([], "id long, error string"), "empty")
    for table in (insert.table, insert.failed):
        assert read_table(spark, table).columns == [
            "id",
            "error",
            "last_error",
            "attempts",
        ]
    rows = [(None, None), (None, "timeout"), (1, ""), (1, ""), (0, "timeout")]
    insert(spark.createDataFrame(rows, "id long, error string"), "odd")
    assert_rows_equal(
        read_table(spark, insert.table),
        [(None, None, None, 1), (1, "", "", 2), (1, "", "", 2)],
    )
    assert_rows_equal(
        read_table(spark, insert.failed),
        [(None, "timeout", "timeout", 1), (0, "timeout", "timeout", 1)],
    )


def test_load_fails_after_max_retries(spark, tmp_path):
    insert = RetryingInsert(
        f"{tmp_path}/table",
        f"{tmp_path}/failed",
        lambda _: F.lit("invalid"),
        "always",
        5,
        MILLISECOND,
    )
    with pytest.raises(RuntimeError, match="after 5 retries"):
        insert(spark.range(0, 1, numPartitions=1), "load")
