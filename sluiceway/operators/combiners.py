"""Built-in combiners for ``combine_by_key`` and streaming panes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sluiceway.operators.user_code import Combiner


def top_values(order: Sequence[str], k: int, value_type: str = "bigint") -> Combiner:
    """Create a combiner that ranks rows by ``order`` descending and returns its last column for the top ``k``."""

    def merge(left: list, right: list) -> list:
        return sorted([*left, *right], reverse=True)[:k]

    def add_batch(acc: list, *columns: np.ndarray) -> list:
        if len(columns[0]) > k:
            top_indices = np.lexsort(columns[::-1])[::-1][:k]
            columns = [column[top_indices] for column in columns]
        return merge(acc, list(zip(*[column.tolist() for column in columns])))

    return Combiner(
        order,
        f"array<{value_type}>",
        list,
        add_batch,
        merge,
        lambda acc: [row[-1] for row in acc],
    )


def approx_count_distinct_hashes(hash_col: str, sample_size: int) -> Combiner:
    """Count distinct 64-bit hashes with a k-minimum values (KMV) sketch. Counts below ``sample_size`` are exact."""

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.concatenate((left, right))
        # A stable sort is cheap here because it only has to merge presorted runs.
        merged.sort(kind="stable")
        tail = merged[1:]
        return np.concatenate((merged[:1], tail[tail != merged[:-1]]))[:sample_size]

    def estimate(sketch: np.ndarray) -> int:
        if len(sketch) < sample_size:
            return len(sketch)
        return round((sample_size - 1) * 2**64 / (int(sketch[-1]) + 2**63))

    return Combiner(
        [hash_col], "bigint", lambda: np.empty(0, np.int64), merge, merge, estimate
    )
