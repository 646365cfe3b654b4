"""Counters, distributions and gauges, collected during a job with ``DataFrame.observe``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column, sort_key
from sluiceway.operators.aggregates import (
    complete_aggregates,
    greatest,
    least,
    mean,
    total,
    value_count,
)

Report = dict[str, Any]


def counter(name: str, condition: Column | None = None) -> Column:
    """Count all rows, or only those matching ``condition``."""
    return F.count_if(F.lit(True) if condition is None else condition).alias(name)


def distribution(name: str, value: ColumnOrName) -> list[Column]:
    """Return the count, sum, min, max and mean of the non-null values, named ``<name>_count`` and so on."""
    stats = {
        "count": value_count,
        "sum": total,
        "min": least,
        "max": greatest,
        "mean": mean,
    }
    return complete_aggregates(
        {f"{name}_{stat}": measure(value) for stat, measure in stats.items()}
    )


def gauge(name: str, value: ColumnOrName, order: Sequence[ColumnOrName]) -> Column:
    """Return the last non-null value by ``order``."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), sort_key(order))).alias(
        name
    )


class Metrics:
    """Collects the metrics of one batch job without an extra pass over the data.

    Failed and speculative task attempts are never counted. Metrics observed after the job's
    last shuffle are exact; earlier ones double-count a partition if its shuffle output is lost.
    """

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(self, df: DataFrame, *metrics: Column) -> DataFrame:
        """Return ``df`` with ``metrics`` attached, to be computed by the first action that reads it."""
        self._observations.append(Observation())
        return df.observe(self._observations[-1], *metrics)

    def report(self) -> Report:
        """Return all metrics by name. Call this after the observed DataFrames have been written."""
        return {
            name: value
            for observation in self._observations
            for name, value in observation.get.items()
        }
