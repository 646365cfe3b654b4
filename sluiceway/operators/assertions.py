"""Data quality assertions for large DataFrames, run as part of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import exact_column
from sluiceway.operators.rows import union_all

_MAX_EXAMPLES = 5


class ContentsMismatchError(AssertionError):
    """Raised when a DataFrame's contents do not match expectations."""


def diff_rows(
    expected: DataFrame, actual: DataFrame, within: Column | None = None
) -> DataFrame:
    """Return the distinct rows whose ``expected_count`` and ``actual_count`` differ, using null-safe equality.

    ``within`` filters both inputs, for example to one window or to the panes with a given timing.
    """
    tagged_dfs = expected.withColumn("_expected", F.lit(True)), actual.withColumn(
        "_expected", F.lit(False)
    )
    combined_df = union_all(*tagged_dfs).filter(
        F.lit(True) if within is None else within
    )
    counts_df = combined_df.groupBy(*map(exact_column, expected.columns)).agg(
        F.count_if("_expected").alias("expected_count"),
        F.count_if(~F.col("_expected")).alias("actual_count"),
    )
    return counts_df.filter(F.col("expected_count") != F.col("actual_count"))


def assert_empty(df: DataFrame, message: str = "unexpected rows") -> None:
    """Assert that ``df`` is empty, reporting a few example rows on failure."""
    if examples := df.take(_MAX_EXAMPLES):
        raise ContentsMismatchError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def assert_same_rows(
    expected: DataFrame, actual: DataFrame, within: Column | None = None
) -> None:
    """Assert that both DataFrames contain the same rows, counting duplicates and ignoring order."""
    assert_empty(diff_rows(expected, actual, within), "the collections differ")


def assert_all(df: DataFrame, condition: Column) -> None:
    """Assert that ``condition`` is true for every row."""
    assert_empty(df.filter(~condition.eqNullSafe(True)), "rows fail the condition")
