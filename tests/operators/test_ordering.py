from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from sluiceway.operators.ordering import (
    group_into_batches,
    sort_values,
    with_row_number,
    with_lag,
    with_running_sums,
)
from sluiceway.session import default_settings
from tests.comparison import assert_rows_equal, get_physical_plan

SCHEMA = "key string, name string, id int, value int"


def make_skewed_rows():
    random = Random(1)
    keys = ["hot"] * 5 + [None] * 3 + ["", "cold"]
    names = [None, "", "a", "é", "\U0001f600", "～"]
    rows = [
        (random.choice(keys), random.choice(names), i, random.choice([None, -5, 1, 7]))
        for i in range(600)
    ]
    return rows + [(f"rare {i}", None, i, 1) for i in range(20)]


def compute_expected_scan(rows, key_fn):
    for _, group in groupby(
        sorted(
            rows, key=lambda r: (repr(key_fn(r)), r[1] is not None, r[1] or "", r[2])
        ),
        key_fn,
    ):
        total, previous = 0, None
        for position, row in enumerate(group, 1):
            total += row[3] or 0
            yield *row, position, total, previous
            previous = row[3]


@pytest.mark.parametrize("slice_rows", [3, 60, 10_000])
def test_running_sums_and_lag_are_independent_of_slice_size(spark, slice_rows):
    df = spark.createDataFrame(make_skewed_rows(), SCHEMA)
    order_by = ["name", "id"]
    expected = list(compute_expected_scan(make_skewed_rows(), lambda row: row[0]))
    running_sums_df = with_running_sums(
        df, ["key"], order_by, {"position": F.lit(1), "total": "value"}, slice_rows
    )
    assert_rows_equal(running_sums_df, [row[:-1] for row in expected])
    lagged_df = with_lag(df, ["key"], order_by, {"previous": "value"}, slice_rows)
    assert_rows_equal(lagged_df, [(*row[:4], row[-1]) for row in expected])
    assert ("_slice" in get_physical_plan(running_sums_df)) == (slice_rows < 10_000)


def test_skips_sampling_when_max_key_rows_fits_one_slice(spark):
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 0).isNull())
    assert "_slice" not in get_physical_plan(
        with_running_sums(
            failing_df, [], ["id"], {"total": "id"}, 100, max_key_rows=100
        )
    )
    assert "_slice" in get_physical_plan(
        with_running_sums(
            spark.range(100), [], ["id"], {"total": "id"}, 10, max_key_rows=100
        )
    )


def test_single_key_is_distributed_across_partitions(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(
            spark.range(40_000), [], [-F.col("id")], slice_rows=500
        )
        mismatch_count = F.count_if(F.col("position") != 40_000 - F.col("id"))
        by_partition = numbered_df.groupBy(F.spark_partition_id())
        partition_stats = by_partition.agg(
            F.count("id").alias("rows"), mismatch_count.alias("wrong")
        ).collect()
    assert max(stats.rows for stats in partition_stats) < 12_000 and not any(
        stats.wrong for stats in partition_stats
    )


def test_batches_preserve_nulls_and_only_last_batch_is_partial(spark):
    df = spark.createDataFrame(
        [("a", 3, None), ("a", 1, "x"), ("a", 2, None), (None, 1, "y")], ["k", "n", "v"]
    )
    expected = [("a", 0, 2, ["x", None]), ("a", 1, 1, [None]), (None, 0, 1, ["y"])]
    assert_rows_equal(group_into_batches(df, ["k"], ["n"], "v", 2), expected)
    with pytest.raises(ValueError):
        group_into_batches(df, ["k"], ["n"], "v", 0)


def test_sorts_values_by_key_and_secondary_key(spark):
    rows = [("k1", 2), ("k2", 2), ("k1", 3), ("k2", 1), ("k1", 1)]
    assert sort_values(
        spark.createDataFrame(rows, "k string, n int"), ["k"], ["n"]
    ).collect() == sorted(rows)
