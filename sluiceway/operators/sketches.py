"""Approximate distinct counts and quantiles in bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.operators.aggregates import Measure, count_per_element
from sluiceway.operators.joins import join_by_key
from sluiceway.operators.ordering import with_running_sums
from sluiceway.sources.scratch import materialize

MIN_SAMPLE_SIZE = 16
MIN_ERROR, MAX_ERROR = 0.01, 0.5
_ACCURACY_PER_QUANTILE, _MIN_ACCURACY = 20, 2_000


def sample_size_for_error(error: float) -> int:
    """Return the number of hashes a distinct-count sketch must retain for roughly this relative error."""
    if not MIN_ERROR <= error <= MAX_ERROR:
        raise ValueError(
            f"error must be between {MIN_ERROR} and {MAX_ERROR}, got {error}"
        )
    return math.ceil(4 / error**2)


def estimate_distinct_count(
    value: ColumnOrName, sample_size: int | None = None, error: float | None = None
) -> Measure:
    """Estimate the number of distinct non-null values with a Theta sketch of the ``sample_size`` smallest hashes.

    The estimate is exact below the sample size. Specify either ``sample_size`` or a target relative ``error``.
    """
    if (sample_size is None) == (error is None):
        raise ValueError("give either a sample size or an error")
    sketch_size = sample_size_for_error(error) if sample_size is None else sample_size
    if sketch_size < MIN_SAMPLE_SIZE:
        raise ValueError(
            f"sample size must be at least {MIN_SAMPLE_SIZE}, got {sketch_size}"
        )
    lg_nom_entries = (sketch_size - 1).bit_length()
    # Hash first to support every data type and to count empty strings, which the sketch would skip.
    hashed = F.when(as_column(value).isNotNull(), F.xxhash64(value))
    sketch = F.theta_sketch_agg(hashed, lg_nom_entries)
    return Measure(
        sketch,
        lambda partial: F.theta_union_agg(partial, lg_nom_entries),
        F.theta_sketch_estimate,
    ).or_else(0)


def numeric_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, count: int
) -> DataFrame:
    """Compute ``count`` evenly spaced quantiles of a numeric column per key, with a 0-based ``quantile_index``.

    The first and last are the exact minimum and maximum. The others are input values with a relative
    rank error well under ``1 / count``, and are exact for small groups. Nulls are ignored.
    """
    _validate_quantile_count(count)
    probabilities = [index / (count - 1) for index in range(count)]
    estimates = F.sort_array(
        F.percentile_approx(
            value, probabilities, max(count * _ACCURACY_PER_QUANTILE, _MIN_ACCURACY)
        )
    )
    quantiles = F.concat(
        F.array(F.min(value)), F.slice(estimates, 2, count - 2), F.array(F.max(value))
    )
    quantiles_df = rows.groupBy(*keys).agg(quantiles.alias("_quantiles"))
    return quantiles_df.select(
        *keys, F.posexplode("_quantiles").alias("quantile_index", value)
    )


def ordered_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, count: int
) -> DataFrame:
    """Compute exact quantiles of any sortable column per key, in the format of :func:`numeric_quantiles`.

    Value frequencies are computed first. Each distinct value then covers a range of ranks, and is
    emitted for every quantile whose rank ``index * (group_size - 1) // (count - 1)`` is in that range.
    """
    _validate_quantile_count(count)
    values_df = rows.select(*keys, value).filter(F.col(value).isNotNull())
    counts_df = materialize(count_per_element(values_df, "_copies"))
    ranked_df = with_running_sums(counts_df, keys, [value], {"_end": "_copies"})
    sizes_df = counts_df.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    with_size_df = (
        join_by_key(ranked_df, sizes_df, keys)
        if keys
        else ranked_df.withColumn("_size", sizes_df.scalar())
    )

    def get_first_quantile_index(min_rank: ColumnOrName) -> Column:
        rank_span = F.greatest(F.col("_size") - 1, F.lit(1))
        index = F.call_function(
            "div", as_column(min_rank) * (count - 1) + rank_span - 1, rank_span
        )
        return (
            F.when(as_column(min_rank) == F.col("_size"), count)
            .otherwise(index)
            .cast("int")
        )

    start_index = get_first_quantile_index(F.col("_end") - F.col("_copies"))
    stop_index = get_first_quantile_index("_end")
    indexes = F.when(start_index < stop_index, F.sequence(start_index, stop_index - 1))
    return with_size_df.select(*keys, F.explode(indexes).alias("quantile_index"), value)


def _validate_quantile_count(count: int) -> None:
    if count < 2:
        raise ValueError(f"need at least two quantiles, got {count}")
