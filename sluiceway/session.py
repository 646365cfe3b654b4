"""Helpers for creating and configuring a Spark session and inspecting cluster parallelism."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "sluiceway",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session configured with ``settings``, using the recommended SQL defaults for any unset keys.

    The library also works in any other session: no result depends on the session's time zone.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, _SQL_DEFAULTS)
    return spark


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently.

    With dynamic allocation the cluster can scale up, so the shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, increased if needed to use every core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def use_small_partitions(
    spark: SparkSession, min_partitions: int
) -> AbstractContextManager[None]:
    """Return a context manager that keeps partitions small for queries that fan out after a shuffle.

    Shuffles start with at least ``min_partitions`` partitions, and adaptive execution coalesces only
    small ones. Values already set on the session take precedence.
    """
    num_partitions = str(max(min_partitions, get_shuffle_partitions(spark)))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return default_settings(spark, settings)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` not already set on the session and return the applied keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
