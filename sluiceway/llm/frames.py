"""DataFrame helpers shared by the corpus operators: intermediate tables, sampling and column handling."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, all_of
from sluiceway.session import default_settings
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.scratch import create_scratch_folder

Store = Callable[[DataFrame], DataFrame]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame by writing it to shared storage and reading it back.

    Stored tables survive executor loss, and their shuffle files are cleaned up as soon as the write completes.
    The tables are deleted when the context exits, so results must be materialized inside it.
    """
    step_ids = itertools.count()
    with SharedPath(
        spark, create_scratch_folder(spark, "steps")
    ).staging() as folder, default_settings(spark, _STEP_SETTINGS):

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/step-{next(step_ids)}"
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with enough underscores (at least one) to differ from every lowercased column name in ``df``."""
    existing = {column.lower() for column in df.columns}
    return next(
        candidate
        for length in itertools.count(1)
        if (candidate := "_" * length + name) not in existing
    )


def with_results(
    df: DataFrame, results: Mapping[str, Column], *temp_columns: str
) -> DataFrame:
    """Append ``results``, replacing existing columns with the same names, and drop ``temp_columns``."""
    struct_name = unique_column_name(df, "results")
    fields = F.struct(*(value.alias(name) for name, value in results.items()))
    return (
        df.withColumn(struct_name, fields)
        .drop(*results, *temp_columns)
        .select("*", f"{struct_name}.*")
        .drop(struct_name)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Mapping[str, Column], struct_name: str
) -> DataFrame:
    """Left join ``lookup``, adding the matching row as the struct column ``struct_name``, or null if unmatched.

    ``keys`` maps lookup column names to the expressions they must equal, using null-safe equality.
    Spark broadcasts the lookup only if it is small, and otherwise splits skewed partitions.
    """
    join_condition = all_of(
        value.eqNullSafe(F.col(struct_name)[key]) for key, value in keys.items()
    )
    return df.join(
        lookup.select(F.struct("*").alias(struct_name)), join_condition, "left"
    )


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def bounded_sample(
    df: DataFrame,
    size: int,
    keys: Sequence[str],
    seed: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``keys``. Pass ``row_count``, if known, to avoid counting the input.

    Rows are first filtered by hash to slightly more than ``size``, so little data reaches the final partition.
    """
    row_count = df.count() if row_count is None else row_count
    sample_key = uniform(seed, *keys)
    return (
        df.filter(sample_key < (size + 4 * size**0.5) / max(row_count, 1))
        .orderBy(sample_key)
        .limit(size)
    )
