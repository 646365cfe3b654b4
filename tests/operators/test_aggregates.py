import math

import pytest
from pyspark.sql import functions as F

from sluiceway.operators import aggregates as A
from sluiceway.operators.sketches import (
    estimate_distinct_count,
    numeric_quantiles,
    ordered_quantiles,
)
from sluiceway.plans.warehouse.cells import approx_key_quantiles
from tests.comparison import assert_rows_equal, collect_rows

ROWS = [
    ("a", 1, 2**31 - 1),
    ("a", 2, 2**31 - 1),
    ("a", 3, None),
    (None, 1, -4),
    ("none", 1, None),
]
SCHEMA = "key string, at int, value int"


def make_measures():
    return {
        "rows": A.row_count(),
        "total": A.total("value"),
        "least": A.least("value"),
        "mean": A.mean("value"),
        "first": A.least_by("value", ["at"]),
        "latest": A.greatest_by("value", ["at"]),
        "any": A.any_true(F.col("value") < 0),
        "all": A.all_true(F.col("value") < 0),
        "distinct": estimate_distinct_count("value", 16),
    }


@pytest.mark.parametrize("fanout", [1, 3])
def test_aggregates_measures_per_key(spark, fanout):
    max_int = 2**31 - 1
    expected = [
        ("a", 3, 2 * max_int, max_int, float(max_int), max_int, None, False, False, 1),
        (None, 1, -4, -4, -4.0, -4, -4, True, True, 1),
        ("none", 1, 0, None, None, None, None, False, True, 0),
    ]
    assert_rows_equal(
        A.combine_per_key(
            spark.createDataFrame(ROWS, SCHEMA), ["key"], make_measures(), fanout
        ),
        expected,
    )


def test_empty_input_returns_identity_values_or_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    identities = (0, 0, None, None, None, None, False, True, 0)
    assert_rows_equal(A.combine_globally(empty_df, make_measures()), [identities])
    assert_rows_equal(
        A.combine_globally(
            empty_df, {"mean": A.mean("value").or_else(math.nan)}, fanout=2
        ),
        [(math.nan,)],
    )
    assert_rows_equal(
        A.combine_globally(empty_df, make_measures(), row_if_empty=False), []
    )
    assert_rows_equal(
        A.combine_per_key_and_overall(empty_df, ["key"], make_measures(), "key"),
        [("all", None, *identities)],
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [([0.1] * 30, 0.1), ([10.1, 10.2, 10.3], 10.2), ([2e-9, 2e-9], 2e-9)],
)
def test_deterministic_mean_avoids_floating_point_drift(spark, values, mean):
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "value double"
    ).coalesce(1)
    assert (
        A.combine_globally(df, {"mean": A.deterministic_mean("value")}).first()[0]
        == mean
    )


def test_group_by_key_preserves_nulls_and_duplicates(spark):
    grouped_df = A.group_by_key(
        spark.createDataFrame(ROWS, SCHEMA), ["key"], "value", "values"
    )
    assert_rows_equal(
        grouped_df,
        [("a", [None, 2**31 - 1, 2**31 - 1]), (None, [-4]), ("none", [None])],
    )


def test_distinct_by_keeps_one_complete_row_per_key(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert_rows_equal(A.distinct_by(df, ["key"], ["at"]), ROWS[2:])
    assert_rows_equal(
        A.distinct_by(df, ["key"], ["at"], last=False), [ROWS[0], *ROWS[3:]]
    )


def test_distinct_count_estimate_accuracy(spark):
    low_cardinality_col = F.when(
        F.col("id") < 9_998, F.col("id").cast("string")
    ).otherwise("")
    estimates = {
        "small": estimate_distinct_count(low_cardinality_col, 10_000),
        "large": estimate_distinct_count("id", error=0.02),
    }
    result = A.combine_globally(spark.range(300_000), estimates).first()
    assert result.small == 9_999 and result.large == pytest.approx(300_000, rel=0.03)


@pytest.mark.parametrize(
    "setting", [{}, {"sample_size": 15}, {"error": 0.009}, {"error": 0.51}]
)
def test_rejects_invalid_sketch_settings(spark, setting):
    with pytest.raises(ValueError):
        estimate_distinct_count("id", **setting)


@pytest.mark.parametrize("quantiles", [numeric_quantiles, ordered_quantiles])
def test_quantiles_of_small_groups(spark, quantiles):
    rows = [("range", n) for n in range(101)] + [
        ("one", 389),
        ("one", None),
        ("none", None),
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    expected = [("range", i, 25 * i) for i in range(5)] + [
        ("one", i, 389) for i in range(5)
    ]
    assert_rows_equal(quantiles(df, ["key"], "value", 5), expected)
    assert_rows_equal(quantiles(df, [], "value", 2), [(0, 0), (1, 389)])
    assert_rows_equal(quantiles(df.limit(0), [], "value", 3), [])


def test_key_quantiles_use_all_rows_of_large_table(spark, tmp_path):
    keys_df = spark.range(300_001).select(
        F.format_string("key%06d", "id").alias("row_key")
    )
    keys_df.write.parquet(f"{tmp_path}/cell_mutations.parquet")
    assert dict(collect_rows(approx_key_quantiles(spark, str(tmp_path)))) == {
        i: f"key{3000 * i:06d}" for i in range(101)
    }
