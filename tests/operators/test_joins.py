import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR
from sluiceway.operators import joins, side_inputs
from sluiceway.operators.sizes import can_broadcast
from sluiceway.operators.windows import fixed_windows
from sluiceway.session import default_settings
from sluiceway.sources.scratch import materialize
from tests.comparison import assert_rows_equal, get_physical_plan

PAIRS = [
    ("both", 4, "bar"),
    ("both", 6, "bar"),
    ("both", 4, None),
    ("both", 6, None),
    (None, None, "nil"),
]


@pytest.fixture
def left(spark):
    return spark.createDataFrame(
        [("both", 4), ("both", 6), ("left", 1), (None, None)], "key string, number long"
    )


@pytest.fixture
def right(spark):
    rows = [("both", "bar"), ("both", None), ("right", "r"), (None, "nil")]
    return spark.createDataFrame(rows, "key string, text string")


@pytest.mark.parametrize("fanout", [1, 5])
def test_inner_join_matches_null_keys(left, right, fanout):
    assert_rows_equal(joins.inner_join(left, right, ["key"], fanout), PAIRS)


@pytest.mark.parametrize("known_to_be_small", [False, True])
def test_outer_joins_apply_placeholders_only_to_unmatched_rows(
    left, right, known_to_be_small
):
    if known_to_be_small:
        left = materialize(left)
        right = materialize(right)
    assert can_broadcast(right) == known_to_be_small
    right_defaults = {"text": ""}
    left_defaults = {"number": -1}
    assert_rows_equal(
        joins.left_outer_join(left, right, ["key"], right_defaults),
        [*PAIRS, ("left", 1, "")],
    )
    assert_rows_equal(
        joins.right_outer_join(left, right, ["key"], left_defaults),
        [*PAIRS, ("right", -1, "r")],
    )
    expected = [*PAIRS, ("left", 1, ""), ("right", -1, "r")]
    assert_rows_equal(
        joins.full_outer_join(left, right, ["key"], left_defaults, right_defaults),
        expected,
    )


@pytest.mark.parametrize("placeholder", [{}, {"text": None}, {"other": 1}])
def test_rejects_invalid_placeholders(left, right, placeholder):
    with pytest.raises(ValueError):
        joins.full_outer_join(left, right, ["key"], {"number": 0}, placeholder)


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, uniform_df: joins.left_outer_join(
            uniform_df, skewed_df, ["key"], {"id": -1}
        ),
        lambda skewed_df, uniform_df: joins.anti_join(skewed_df, uniform_df, ["key"]),
        lambda skewed_df, uniform_df: side_inputs.lookup_unique(
            skewed_df, uniform_df, ["key"]
        ).accepted,
    ],
    ids=[
        "outer join with a hot right side",
        "anti join",
        "lookup in an aggregated side",
    ],
)
def test_uses_skew_join_when_broadcast_is_disabled(spark, join):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("key"), "id"
    )
    uniform_df = spark.range(100).select(
        F.col("id").alias("key"), F.lit("x").alias("text")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with default_settings(spark, settings):
        joined_df = join(skewed_df, uniform_df)
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_cogroup_and_single_element(left, right):
    grouped_df = joins.cogroup({"numbers": left, "texts": right}, ["key"])
    expected = [
        ("both", [4, 6], [None, "bar"]),
        ("left", [1], []),
        ("right", [], ["r"]),
        (None, [None], ["nil"]),
    ]
    assert_rows_equal(
        grouped_df.select("key", "numbers.number", "texts.text"), expected
    )
    unmatched_df = grouped_df.filter("key in ('left', 'right')")
    assert_rows_equal(
        unmatched_df.select(joins.single_element("texts.text", F.lit("none"))),
        [("none",), ("r",)],
    )
    with pytest.raises(PySparkException, match="expected one value"):
        unmatched_df.select(joins.single_element("texts.text")).collect()


def test_singleton_side_input(spark):
    def read_singleton(num_rows, default=None):
        return (
            spark.range(1)
            .select(side_inputs.as_singleton(spark.range(7, 7 + num_rows), default))
            .first()[0]
        )

    assert (read_singleton(1), read_singleton(1, -1), read_singleton(0, -1)) == (
        7,
        7,
        -1,
    )
    for num_rows in (0, 2):
        with pytest.raises((PySparkException, Py4JJavaError), match="needs one row"):
            read_singleton(num_rows)


def test_lookup_unique_rejects_duplicate_and_missing_keys(left, right):
    accepted_df, rejected_df = side_inputs.lookup_unique(left, right, ["key"])
    assert_rows_equal(accepted_df, [(None, None, "nil")])
    assert_rows_equal(
        rejected_df,
        [("both", 4, "ambiguous"), ("both", 6, "ambiguous"), ("left", 1, "unlisted")],
    )
    with pytest.raises(PySparkException, match="repeated key"):
        side_inputs.lookup_unique(left, right, ["key"], strict=True).accepted.collect()


def test_predicate_join_and_side_input_size_limit(spark, left):
    matched_df = side_inputs.join_on_predicate(
        left, spark.range(2, 5), "id", lambda divisor: F.col("number") % divisor == 0
    )
    assert_rows_equal(matched_df.drop("key"), [(4, 2), (4, 4), (6, 2), (6, 3)])
    with pytest.raises(ValueError, match="look it up by key"):
        side_inputs.as_list(spark.range(1_000), "id", max_bytes=100)


def test_substring_join_distinguishes_values_with_long_common_prefix(spark):
    prefix = "x" * 40
    side_df = spark.createDataFrame(
        [(prefix + "a",), (prefix + "b",), ("x",), ("x",), ("",), (None,)],
        "name string",
    )
    main_df = spark.createDataFrame([(f"x{prefix}a",), ("",), (None,)], "text string")
    assert_rows_equal(
        side_inputs.join_on_substring(main_df, "text", side_df, "name").select("name"),
        [(prefix + "a",), ("x",)],
    )
    assert_rows_equal(
        side_inputs.join_on_substring(main_df, "text", side_df.limit(0), "name"), []
    )


def test_random_side_value_is_null_for_empty_side_input(spark, right):
    assert_rows_equal(
        side_inputs.with_random_side_value(
            spark.range(2), "id", right.limit(0), "text"
        ),
        [(0, None), (1, None)],
    )


def test_windowed_side_input_requires_windowed_main_input(left, right):
    with pytest.raises(ValueError, match="windowed main input"):
        side_inputs.join_windowed_side_input(left, right, fixed_windows(HOUR))
