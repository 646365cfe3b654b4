"""Top-N ranking and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.functions.numbers import INT_MAX
from sluiceway.functions.text import string_hash
from sluiceway.session import get_core_count

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    largest: bool = True,
    place: str = "place",
) -> DataFrame:
    """Return the ``count`` largest (or smallest) rows per key, or globally if there are no keys.

    The ``place`` column holds the 1-based rank. Each task keeps only its local top rows before the
    shuffle, so hot keys do not cause skew.
    """
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")
    sort_cols = [
        as_column(column).desc() if largest else as_column(column).asc()
        for column in order_by
    ]

    def select_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        return candidates_df.withColumn(place, rank).filter(F.col(place) <= count)

    if not keys:
        df = df.orderBy(*sort_cols).limit(count)
    elif count > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        # Above this threshold Spark does not limit groups before the shuffle, so pre-filter by salted key.
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *order_by),
            F.lit(get_core_count(df.sparkSession)),
        )
        df = select_top_n(df.withColumn("_lane", salt), *keys, "_lane").drop(
            "_lane", place
        )
    return select_top_n(df, *keys)


def top_and_bottom(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Union the results of :func:`top` in both directions, with ``side`` set to ``largest`` or ``smallest``."""
    largest_df = top(df, keys, order_by, count).withColumn("side", F.lit("largest"))
    smallest_df = top(df, keys, order_by, count, largest=False).withColumn(
        "side", F.lit("smallest")
    )
    return largest_df.unionByName(smallest_df)


def sample_fixed_size(
    df: DataFrame,
    keys: Sequence[str],
    count: int,
    id_cols: Sequence[ColumnOrName] = (),
    seed: int = 0,
) -> DataFrame:
    """Sample ``count`` rows per key uniformly without replacement, numbering them in ``slot``.

    If ``id_cols`` uniquely identify each row, the sample is deterministic for a given seed.
    Otherwise it also depends on the input partitioning.
    """
    sort_key = F.xxhash64(F.lit(seed), *id_cols) if id_cols else F.rand(seed)
    return top(
        df.withColumn("_ticket", sort_key), keys, ["_ticket"], count, place="slot"
    ).drop("_ticket")


def key_in_sample(key: ColumnOrName, fraction: float) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of all string keys.

    All rows with the same key are kept or dropped together, so sessions and totals stay complete.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, got {fraction}")
    if fraction == 1:
        return as_column(key).isNotNull()
    return F.abs(string_hash(key).cast("long")) <= int(INT_MAX * fraction)
