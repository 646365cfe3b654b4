"""Tests for sinks and metrics when every task fails once after processing most of its rows."""

import sqlite3
from contextlib import closing
from functools import partial

import pytest
from pyspark import TaskContext

from sluiceway.operators.metrics import Metrics, counter
from sluiceway.plans.exchange.arrow_blocks import ArrowBlockFormat
from sluiceway.sources.databases import execute_for_rows
from sluiceway.sources.formats import read_files, write_files
from sluiceway.sources.tables import read_table, write_table
from tests.comparison import assert_rows_equal

NUM_ROWS = 50_000
ALL_ROWS = [(number,) for number in range(NUM_ROWS)]


@pytest.fixture
def flaky(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return spark.range(0, NUM_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_files_from_failed_attempts_are_discarded(spark, tmp_path, flaky):
    write_files(flaky, f"{tmp_path}/out", ArrowBlockFormat())
    assert_rows_equal(
        read_files(spark, f"{tmp_path}/out", ArrowBlockFormat(), "id long"), ALL_ROWS
    )
    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == 2


def test_retried_tasks_write_and_count_rows_exactly_once(spark, tmp_path, flaky):
    metrics = Metrics()
    write_table(metrics.watch(flaky, counter("rows")), str(tmp_path))
    assert metrics.report() == {"rows": NUM_ROWS}
    assert_rows_equal(read_table(spark, str(tmp_path)), ALL_ROWS)


def test_task_failure_after_commit_does_not_insert_duplicates(spark, tmp_path):
    class FailAfterCommitConnection(sqlite3.Connection):
        def commit(self):
            super().commit()
            if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    connect = partial(
        sqlite3.connect,
        f"{tmp_path}/test.db",
        timeout=60,
        factory=FailAfterCommitConnection,
    )
    with closing(connect()) as connection:
        connection.execute("CREATE TABLE numbers (number BIGINT)")
        assert (
            execute_for_rows(
                spark.range(NUM_ROWS), connect, "INSERT INTO numbers VALUES (?)", 3
            )
            == NUM_ROWS
        )
        assert_rows_equal(connection.execute("SELECT * FROM numbers"), ALL_ROWS)
