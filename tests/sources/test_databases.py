import sqlite3
import uuid
from contextlib import closing
from functools import partial

import pytest

from sluiceway.sources import databases
from tests.comparison import assert_rows_equal, get_physical_plan

INSERT = "INSERT INTO numbers VALUES (?)"


@pytest.fixture
def connect(tmp_path):
    connect = partial(sqlite3.connect, f"{tmp_path}/test.db", timeout=60)
    with closing(connect()) as connection:
        connection.execute("CREATE TABLE numbers (number BIGINT CHECK (number >= 0))")
    return connect


def stored(connect):
    with closing(connect()) as connection:
        return connection.execute("SELECT number FROM numbers ORDER BY 1").fetchall()


@pytest.mark.parametrize(("connections", "batch_rows"), [(1, 1_000), (5, 3)])
def test_results_are_independent_of_connection_count_and_batch_size(
    spark, connect, connections, batch_rows
):
    assert (
        databases.execute_for_rows(
            spark.range(50), connect, INSERT, connections, batch_rows
        )
        == 50
    )
    ranges_df = spark.createDataFrame([(0, 10), (10, 20), (45, 99)])
    query = "SELECT number FROM numbers WHERE number >= ? AND number < ?"
    result_df = databases.query_for_rows(ranges_df, connect, query, "number long")
    assert_rows_equal(result_df, [(number,) for number in [*range(20), *range(45, 50)]])


def test_retried_task_writes_rows_exactly_once(spark, connect):
    databases.execute_for_rows(spark.range(0), connect, INSERT)
    with pytest.raises(sqlite3.IntegrityError):
        databases.execute_once(connect, "task", INSERT, iter([[(1,)], [(-1,)]]))
    assert [
        databases.execute_once(connect, "task", INSERT, iter([[(1,)], [(2,)]]))
        for _ in range(2)
    ] == [2, 2]
    assert stored(connect) == [(1,), (2,)]


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    input_df = spark.createDataFrame(
        [(1, ""), (2, None), (3, " x ")], "ID int, NAME string"
    )
    databases.write_jdbc(input_df, url, "names", connections=2)
    names_df = databases.read_jdbc(
        spark, url, "SELECT * FROM names", ["ID < 3", "ID >= 3"]
    )
    assert names_df.rdd.getNumPartitions() == 2
    assert_rows_equal(names_df.filter("ID > 1"), [(2, None), (3, " x ")])
    assert "GreaterThan(ID,1)" in get_physical_plan(names_df.filter("ID > 1"))
