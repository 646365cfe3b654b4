import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluiceway.operators.leaders import SlicingConfig, top_k_changes
from sluiceway.operators.ranking import key_in_sample, sample_fixed_size, top
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows


@pytest.mark.parametrize("count", [0, 3, 1_200])
def test_top_per_key(spark, count):
    df = spark.range(3_000).withColumn("key", F.when(F.col("id") >= 2, "hot"))
    expected = [(2_999 - i, "hot", i + 1) for i in range(count)] + [
        (1, None, 1),
        (0, None, 2),
    ][:count]
    assert_rows_equal(top(df, ["key"], ["id"], count), expected)


def test_top_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    assert "Partial" in get_physical_plan(top(df, ["key"], ["id"], 5))
    assert "TakeOrderedAndProject" in get_physical_plan(top(df, [], ["key"], 5))


def test_sampling_by_row_id_depends_on_seed_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return collect_rows(
            sample_fixed_size(
                spark.range(0, 500, numPartitions=num_partitions), [], 20, ["id"], seed
            )
        )

    assert collect_sample(1, 0) == collect_sample(7, 0) != collect_sample(7, 1)
    assert (
        sample_fixed_size(spark.range(500).select(F.lit("same")), [], 20).count() == 20
    )


def test_key_sampling_approximates_requested_fraction(spark):
    sampled_df = spark.range(20_000).filter(
        key_in_sample(F.md5(F.col("id").cast("string")), 0.1)
    )
    assert sampled_df.count() == pytest.approx(2_000, rel=0.1)


@pytest.mark.parametrize("size", [1, 3])
def test_top_k_changes_match_full_recomputation_at_each_timestamp(spark, size):
    random, rows, expected = Random(5), [], []
    for group, updates_per_step in [("hot", 6), ("cold", 1)]:
        counts, previous_top_k = {}, []
        for time in range(20):
            updates = {
                item: random.randrange(4)
                for item in random.sample("abcdefghijkl", updates_per_step)
            }
            rows += [(group, time, *update) for update in updates.items()]
            counts |= updates
            top_k = sorted(
                ((count, item) for item, count in counts.items() if count), reverse=True
            )[:size]
            expected += [(group, time, top_k)] * (top_k != previous_top_k)
            previous_top_k = top_k
    counts = spark.createDataFrame(
        rows, "name string, time long, item string, uses long"
    )
    result_df = top_k_changes(counts, "name", "time", "item", "uses", size)
    assert_rows_equal(result_df, expected)
    assert "WindowGroupLimit" in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_top_k_for_null_group_starts_at_first_positive_count_and_ends_empty(spark):
    rows = [
        (None, -5, "a", 0),
        (None, 1, "a", 2),
        (None, 2, "b", 1),
        (None, 3, "a", 0),
        (None, 9, "b", 0),
    ]
    counts_df = spark.createDataFrame(
        rows, "name string, time long, item string, uses long"
    )
    expected = [(None, 1, [(2, "a")]), (None, 3, [(1, "b")]), (None, 9, [])]
    assert_rows_equal(
        top_k_changes(counts_df, "name", "time", "item", "uses", 1), expected
    )


@pytest.mark.parametrize(
    ("span", "lane_rows"), [(1, 1_000), (7, 1_000), (100, 1_000), (7, 5)]
)
def test_top_k_changes_are_independent_of_slicing(spark, span, lane_rows):
    random = Random(8)
    rows = [
        (group, time, item, random.choice([None, -1, 0, 0, 1, 2, 3]))
        for group, updates_per_step in [("hot", 6), (None, 3), ("", 1)]
        for time in random.sample(range(-20, 20), 25)
        for item in random.sample([None, "", *"abcdefghij"], updates_per_step)
    ]
    counts_df = spark.createDataFrame(
        rows, "name string, time long, item string, uses long"
    )
    intervals_df = counts_df.withColumn(
        "until", F.lead("time").over(Window.partitionBy("name", "item").orderBy("time"))
    )
    sliced_df = top_k_changes(
        intervals_df,
        "name",
        "time",
        "item",
        "uses",
        3,
        SlicingConfig(span, 19, 2, lane_rows),
    )
    assert_rows_equal(
        sliced_df, top_k_changes(counts_df, "name", "time", "item", "uses", 3).collect()
    )


@pytest.mark.parametrize(("items", "merges"), [(10, 0), (40, 1), (160, 2)])
def test_large_group_is_merged_in_stages_with_bounded_fan_in(spark, items, merges):
    counts_df = spark.range(items).selectExpr(
        "string(id < 0) AS name", "0L AS time", "id", "1 AS uses", "5L AS until"
    )
    result_df = top_k_changes(
        counts_df,
        "name",
        "time",
        "id",
        "uses",
        1,
        SlicingConfig(10, 5, 2, lane_rows=10),
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*_lane", get_physical_plan(result_df)
            )
        )
        == merges
    )
    assert_rows_equal(result_df, [("false", 0, [(1, items - 1)]), ("false", 5, [])])


def test_top_k_changes_avoids_broadcast_when_exploded_size_is_underestimated(spark):
    counts_df = spark.range(10).selectExpr(
        "explode(sequence(1, 1000000)) AS name", "id AS time", "id", "id AS uses"
    )
    assert "Broadcast" not in get_physical_plan(
        top_k_changes(counts_df, "name", "time", "id", "uses", 3)
    )
