import math
import uuid

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sluiceway.operators import user_code
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("failing_row", [None, 2])
def test_setup_and_teardown_run_once_per_task_attempt(spark, tmp_path, failing_row):
    def set_up():
        return (tmp_path / uuid.uuid4().hex).open("w")

    def process(row, log):
        log.write("row ")
        if row["id"] == failing_row:
            raise ValueError("bad row")
        return [(row["id"],)] * row["id"]

    def tear_down(log):
        log.write("done")
        log.close()

    result_df = user_code.flat_map_rows(
        spark.range(0, 3, numPartitions=1), process, "id long", set_up, tear_down
    )
    if failing_row is None:
        assert_rows_equal(result_df, [(1,), (2,), (2,)])
    else:
        with pytest.raises(PythonException, match="bad row"):
            result_df.collect()
    attempts = 1 if failing_row is None else 2
    assert [log.read_text() for log in tmp_path.iterdir()] == [
        "row row row done"
    ] * attempts


def test_groups_stream_in_order_across_arrow_batches(spark):
    def check_ascending(rows):
        numbers = [number for (number,) in rows]
        yield len(numbers), numbers == sorted(numbers)

    df = (
        spark.range(30_000)
        .repartition(5)
        .withColumn("key", F.when(F.col("id") > 4, "large"))
    )
    result_df = user_code.scan_groups(
        df, ["key"], ["id"], check_ascending, "rows long, ascending boolean"
    )
    assert_rows_equal(result_df, [(None, 5, True), ("large", 29_995, True)])


def test_split_ranges_covers_every_element(spark):
    sizes_df = spark.createDataFrame([(0,), (None,), (4,), (9,)], "size int")
    assert_rows_equal(
        user_code.split_ranges(sizes_df, "size", 4),
        [(4, 0, 4), (9, 0, 4), (9, 4, 8), (9, 8, 9)],
    )


def test_map_text_ranges_supports_python_udf(spark):
    format_chunk_udf = user_code.make_scalar_udf(
        lambda chunk, context: f"{context}|{chunk}", "string"
    )
    texts_df = spark.createDataFrame(
        [("a\n\U0001f600de",), ("",), (None,)], "text string"
    )
    result_df = user_code.map_text_ranges(
        texts_df, "text", 3, format_chunk_udf, "shown", context=2
    )
    assert_rows_equal(result_df, [(0, 3, "|a\n\U0001f600"), (3, 5, "\n\U0001f600|de")])


@pytest.mark.parametrize("partitions", [1, 6])
def test_combiners_are_independent_of_partitioning(spark, partitions):
    rows = [
        ("a", 12, "x"),
        ("a", 18, "y"),
        ("a", None, "x"),
        (None, 2**60 + 1, None),
        ("b", None, None),
    ]
    combiners = {
        "names": user_code.Combiner(
            ["name"], "array<string>", set, set.union, set.union, sorted
        ),
        "divisor": user_code.binary_combiner("number", "long", math.gcd),
    }
    partitioned_df = spark.createDataFrame(
        rows, "key string, number long, name string"
    ).repartition(partitions)
    expected = [("a", ["x", "y"], 6), (None, [], 2**60 + 1), ("b", [], None)]
    assert_rows_equal(
        user_code.combine_by_key(partitioned_df, ["key"], combiners), expected
    )
