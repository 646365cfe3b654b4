"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards; there is no hash ring or lookup table to maintain.
Resharding from n to n + 1 shards moves about 1 / (n + 1) of the rows, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.llm.frames import join_lookup, unique_column_name, uniform, with_results
from sluiceway.session import get_shuffle_partitions

_JUMP_MULTIPLIER = np.uint64(2862933555777941757)
_BUCKETS_PER_TASK = 8


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each uint64 key. The vectorized loop advances each key until its next jump is out of range."""
    result = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _JUMP_MULTIPLIER + np.uint64(1)
        next_shards = (
            (result[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        result[active_indices] = next_shards[in_range]
    return result


def shard_for_key(key: ColumnOrName, num_shards: int) -> Column:
    """Return a key's zero-based shard. Keys are hashed as strings, so 7 and "7" share a shard; null is a valid key."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, got {num_shards}"
        )

    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return F.arrow_udf(compute_shards, "int")(F.xxhash64(as_column(key).cast("string")))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    order_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position in the shard. Slots have no gaps.

    Slots are ordered by a seeded hash of the key and the ``order_by`` columns, so each shard is in pseudorandom
    order; include an id in ``order_by`` if keys are not unique. Rows that tie on all of these get adjacent slots in
    arbitrary order. Rows are numbered within buckets (ranges of that hash), so no task has to sort a whole shard.
    """
    num_buckets = -(
        -_BUCKETS_PER_TASK
        * get_shuffle_partitions(df.sparkSession)
        // max(num_shards, 1)
    )
    shard_col, bucket_col, lookup_col = (
        unique_column_name(df, name) for name in ("shard", "lane", "before")
    )
    sort_key = uniform(seed, key, *order_by)
    bucketed = df.withColumns(
        {
            shard_col: shard_for_key(key, num_shards),
            bucket_col: F.floor(sort_key * num_buckets),
        }
    )
    prior_buckets = (
        Window.partitionBy("shard")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        bucketed.groupBy(shard_col, bucket_col).count().toDF("shard", "lane", "count")
    )
    offsets = counts.select(
        "shard",
        "lane",
        F.zeroifnull(F.sum("count").over(prior_buckets)).alias("offset"),
    )
    joined = join_lookup(
        bucketed,
        offsets,
        {"shard": F.col(shard_col), "lane": F.col(bucket_col)},
        lookup_col,
    )
    rank = F.row_number().over(
        Window.partitionBy(shard_col, bucket_col).orderBy(sort_key, key, *order_by)
    )
    return with_results(
        joined,
        {"shard": F.col(shard_col), "slot": F.col(lookup_col)["offset"] + rank - 1},
        shard_col,
        bucket_col,
        lookup_col,
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_num_shards``, with their ``shard`` and ``new_shard``."""
    sharded = with_results(
        df,
        {
            "shard": shard_for_key(key, num_shards),
            "new_shard": shard_for_key(key, new_num_shards),
        },
    )
    return sharded.filter(F.col("shard") != F.col("new_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory as ``shard=<n>/`` partitions, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
