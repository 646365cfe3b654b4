"""Track the top-k items per group over time from a changelog of item counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.numbers import floor_div

MAX_HOT_GROUPS = 2**12
_SAMPLES_PER_BUCKET = 50
_BUCKETS_PER_MERGE = 4


class SlicingConfig(NamedTuple):
    """Settings for partitioning large groups across ``tasks``. Times must be non-null integers no later than ``last``.

    Each time ``span`` is ranked independently. A count is replicated to every span it overlaps, so a span should be
    about as long as a count's validity interval. Groups with more than ``lane_rows`` rows in a span are hashed by
    item into buckets of that size, and only the top items of a few buckets are merged at a time. These settings
    do not affect the result.
    """

    span: int
    last: int
    tasks: int
    lane_rows: int


def top_k_changes(
    df: DataFrame,
    group: str,
    time: str,
    item: str,
    count: str,
    k: int,
    slicing: SlicingConfig | None = None,
) -> DataFrame:
    """Return one row for each group and time at which the group's top ``k`` counts change.

    Each input row sets an item's count from ``time`` onward; a count of 0 removes the item. The output column
    ``leaders`` is an array of (count, item) structs, sorted descending by count and then by item.

    A group's distinct update times are numbered as steps. Each count is valid for an interval of steps, which is
    split into aligned power-of-two blocks. An item in a step's top k is also in its block's top k, so all other
    items are pruned, mostly before the shuffle. Each step then merges one top-k list per block length. Regardless
    of a group's item count, no task needs more of the group than one item's updates or one row per step.

    This takes several shuffles. Short-lived counts, such as those of a sliding window, need only one if ``slicing``
    is set and an ``until`` column holds the strictly later time of the item's next row (null on its last row).
    Steps, blocks and top-k lists then stay local to the task that processes one span of the group.
    """
    if slicing:
        return _changes_by_span(df, group, time, item, count, k, slicing)

    window = Window.partitionBy(group).orderBy(time)
    join_key = F.struct(group, time).alias("_moment")
    step_cols = {
        "_step": F.row_number().over(window) - 1,
        "_steps": F.count("*").over(Window.partitionBy(group)),
    }
    steps = df.select(group, time).distinct().withColumns(step_cols)

    # Force a sort-merge join: both sides grow with the input, but the planner's size estimate
    # ignores exploded rows, so it would broadcast one of them.
    step_lookup = steps.select(join_key, *step_cols).hint("merge")
    updates = df.select(join_key, group, item, count).join(step_lookup, "_moment")
    next_update_step = F.lead("_step").over(
        Window.partitionBy(group, item).orderBy("_step", count)
    )
    intervals = updates.withColumn("_until", F.coalesce(next_update_step, "_steps"))
    blocks = _split_into_aligned_blocks(
        intervals.filter((F.col(count) != 0) & (F.col("_until") > F.col("_step")))
    )

    block_keys = [group, "_first", "_length"]
    top_items = _top_k_per_block(blocks, [group], item, count, k)
    per_block = top_items.groupBy(*block_keys).agg(
        F.collect_list(F.struct(count, item)).alias("leaders")
    )
    step = F.explode(
        F.sequence("_first", F.col("_first") + F.col("_length") - 1)
    ).alias("_step")
    candidates = per_block.select(group, step, "leaders").unionByName(
        steps.drop("_steps"), allowMissingColumns=True
    )

    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("leaders")), asc=False), 1, k)
    ranked = candidates.groupBy(group, "_step").agg(
        F.max(time).alias(time), top_k.alias("leaders")
    )
    has_changed = F.coalesce(
        F.col("leaders") != F.lag("leaders").over(window), F.size("leaders") > 0
    )
    return (
        ranked.withColumn("_is_new", has_changed)
        .filter("_is_new")
        .select(group, time, "leaders")
    )


def _split_into_aligned_blocks(intervals: DataFrame) -> DataFrame:
    """Split ``[_step, _until)`` into the fewest blocks whose ``_length`` is a power of two and divides ``_first``."""
    level = F.explode(
        F.sequence(F.lit(0), F.length(F.bin(F.col("_until") - F.col("_step"))) - 1)
    )
    length = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_level"))
    low = F.ceil(F.col("_step") / length)
    high = F.floor(F.col("_until") / length)
    # At each level, only the first and last blocks can lack a sibling to merge with into a larger block.
    unpaired_starts = F.array(
        F.when(low % 2 == 1, low * length), F.when(high % 2 == 1, (high - 1) * length)
    )
    valid_levels = (
        intervals.withColumn("_level", level)
        .filter(low < high)
        .withColumn("_length", length)
    )
    return valid_levels.withColumn("_first", F.explode(unpaired_starts)).filter(
        F.col("_first").isNotNull()
    )


def _top_k_per_block(
    blocks: DataFrame, keys: Sequence[str], item: str, count: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per key and block, with their ``_rank``."""
    rank = F.row_number().over(
        Window.partitionBy(*keys, "_first", "_length").orderBy(
            F.desc(count), F.desc(item)
        )
    )
    return blocks.withColumn("_rank", rank).filter(F.col("_rank") <= k)


def _changes_by_span(
    df: DataFrame,
    group: str,
    time: str,
    item: str,
    count: str,
    k: int,
    slicing: SlicingConfig,
) -> DataFrame:
    nonzero = df.filter(F.col(count) != 0)
    intervals = _explode_spans(
        nonzero.select(
            group, item, count, F.col(time).alias("_from"), F.col("until").alias("_to")
        ),
        slicing,
    )
    if bucket_counts := _estimate_bucket_counts(df, group, time, slicing):
        intervals = _prune_by_bucket(
            intervals, group, item, count, k, bucket_counts, slicing.tasks
        )
    keys = [group, "_span"]
    top_items = _top_k_per_block(
        _build_time_blocks(intervals, keys, slicing.tasks), keys, item, count, k
    )
    # The rows are already sorted by block. A window function reuses that ordering, unlike a groupBy aggregation.
    top_k = F.collect_list(F.struct(count, item)).over(
        Window.partitionBy(*keys, "_first", "_length")
    )
    changes = _find_changed_steps(
        top_items.withColumn("leaders", top_k).filter(F.col("_rank") == 1), keys, k
    )
    return changes.select(group, F.col("_time").alias(time), "leaders")


def _explode_spans(intervals: DataFrame, slicing: SlicingConfig) -> DataFrame:
    """Explode each interval into one row per ``_span`` from its start to its end, nulling bounds outside the span."""
    first_span = floor_div(F.col("_from"), slicing.span)
    last_span = floor_div(F.coalesce("_to", F.lit(slicing.last)), slicing.span)
    bounds = {
        "_from": F.when(F.col("_span") == first_span, F.col("_from")),
        "_to": F.when(F.col("_span") == last_span, F.col("_to")),
    }
    return intervals.withColumn(
        "_span", F.explode(F.sequence(first_span, last_span))
    ).withColumns(bounds)


def _estimate_bucket_counts(
    df: DataFrame, group: str, time: str, slicing: SlicingConfig
) -> dict[int, int]:
    """Estimate bucket counts, keyed by group hash, for up to ``MAX_HOT_GROUPS`` groups that need multiple buckets."""
    per_bucket = min(_SAMPLES_PER_BUCKET, slicing.lane_rows)
    sample = df.select(group, time).sample(per_bucket / slicing.lane_rows, seed=0)
    spans = sample.groupBy(
        F.xxhash64(group).alias("key"), floor_div(F.col(time), slicing.span)
    ).count()
    hot_df = (
        spans.filter(F.col("count") > per_bucket)
        .groupBy("key")
        .agg(F.ceil(F.max("count") / per_bucket).alias("lanes"))
    )
    return dict(hot_df.orderBy(F.desc("lanes")).take(MAX_HOT_GROUPS))


def _prune_by_bucket(
    intervals: DataFrame,
    group: str,
    item: str,
    count: str,
    k: int,
    bucket_counts: Mapping[int, int],
    num_tasks: int,
) -> DataFrame:
    """Prune hot groups to the top ``k`` per bucket and block, merging buckets in rounds until only a few remain."""
    is_hot = F.xxhash64(group).isin(list(bucket_counts))
    bucket_count_map = F.map_from_arrays(
        F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
    )
    bucket = F.pmod(F.xxhash64(item), bucket_count_map[F.xxhash64(group)])
    keys = [group, "_span", "_lane"]
    hot_df, merge_factor = intervals.filter(is_hot), 1
    while merge_factor < max(bucket_counts.values()):
        blocks = _build_time_blocks(
            hot_df.withColumn("_lane", floor_div(bucket, merge_factor)), keys, num_tasks
        )
        hot_df = _top_k_per_block(blocks, keys, item, count, k).select(
            intervals.columns
        )
        merge_factor *= _BUCKETS_PER_MERGE
    return intervals.filter(~is_hot).unionByName(hot_df)


def _build_time_blocks(
    intervals: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition intervals by key and split them into aligned blocks, each with its own ``_from`` and ``_to``.

    A key's distinct times are numbered as steps from 1. A null bound maps to the step before the first
    or after the last.
    """
    window = Window.partitionBy(*keys).orderBy("_time")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Rows are exploded after the shuffle, so set the partition count to stop AQE from coalescing small partitions.
    partitioned = intervals.repartition(num_tasks, *keys)
    bounds = partitioned.withColumn(
        "_time", F.explode(F.nvl2("_to", F.array("_from", "_to"), F.array("_from")))
    )
    marked = bounds.withColumn(
        "_new_time", F.nullif("_time", F.lag("_time").over(window))
    )
    with_times = marked.withColumn(
        "_times", F.collect_list("_new_time").over(unbounded_window)
    )
    steps = {
        "_step": F.zeroifnull(F.array_position("_times", F.col("_from"))),
        "_until": F.coalesce(
            F.array_position("_times", F.col("_to")), F.size("_times") + 1
        ),
    }
    blocks = _split_into_aligned_blocks(
        with_times.filter(F.col("_time").eqNullSafe(F.col("_from"))).withColumns(steps)
    )
    time_bounds = {
        "_from": F.get("_times", F.col("_first") - 1),
        "_to": F.get("_times", F.col("_first") + F.col("_length") - 1),
    }
    return blocks.withColumns(time_bounds).select(
        *intervals.columns, "_first", "_length"
    )


def _find_changed_steps(blocks: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the ``_time`` and ``leaders`` of each step whose top ``k`` differs from the previous step's."""
    step = F.col("_step")
    start = F.col("_first")
    end = F.col("_first") + F.col("_length")

    def merge_top_k(condition: Column) -> Column:
        return F.slice(
            F.sort_array(
                F.flatten(F.collect_list(F.when(condition, F.col("leaders")))),
                asc=False,
            ),
            1,
            k,
        )

    candidates = blocks.withColumn(
        "_step", F.explode(F.sequence(start, F.nvl2("_to", end, end - 1)))
    )
    # The top k can only change at a block boundary, so take the time from that block's bounds.
    time = F.max(F.when(step == start, F.col("_from")).when(step == end, F.col("_to")))
    ranked = candidates.groupBy(*keys, "_step").agg(
        time.alias("_time"),
        merge_top_k(step < end).alias("leaders"),
        merge_top_k(step > start).alias("_before"),
    )
    # A span's initial top k has a null time and does not count as a change.
    return ranked.filter(
        F.col("_time").isNotNull() & (F.col("leaders") != F.col("_before"))
    )
