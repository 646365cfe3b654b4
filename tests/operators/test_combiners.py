"""Tests for built-in combiners and single-value cogroups."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from sluiceway.operators.combiners import approx_count_distinct_hashes
from sluiceway.operators.joins import cogroup_single


@pytest.mark.parametrize(("distinct", "error"), [(1_599, 0), (100_000, 0.12)])
def test_estimates_distinct_count_from_merged_accumulators(distinct, error):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, distinct)
    combiner = approx_count_distinct_hashes("hash", 1_600)
    accumulators = (
        combiner.add(combiner.create(), batch)
        for batch in (hashes[:1_000], hashes[500:])
    )
    assert combiner.extract(combiner.merge(*accumulators)) == pytest.approx(
        distinct, rel=error
    )


@pytest.mark.parametrize(("key", "found"), [("0L", 2), ("id", 0)])
def test_cogroup_single_raises_on_duplicate_key_or_missing_value_without_default(
    spark, key, found
):
    inputs = {
        "a": spark.range(2).selectExpr(f"{key} AS key", "id"),
        "b": spark.range(1).selectExpr("id AS key", "id"),
    }
    with pytest.raises(PySparkException, match=f"found {found}"):
        cogroup_single(inputs, ["key"], {}).collect()
