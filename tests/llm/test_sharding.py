"""Tests for jump consistent hashing and shard slot assignment."""

import numpy as np
import pytest

from sluiceway.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import table


@pytest.mark.parametrize(
    "key, shards, shard",
    [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 666, 361), (256, 1024, 520)],
)
def test_jump_hash_matches_known_values(key, shards, shard):
    assert jump_hash(np.array([key], np.uint64), shards).tolist() == [shard]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_pdf = find_moved_rows(spark.range(34_000).toDF("doc_id"), 16, 17).toPandas()
    assert set(moved_pdf.new_shard) == {16} and len(set(moved_pdf.shard)) == 16
    assert len(moved_pdf) == pytest.approx(2_000, rel=0.08)


def test_shards_are_balanced_and_slots_contiguous_regardless_of_partitioning(spark):
    documents_df = spark.range(20_000).toDF("doc_id")
    sharded_df = assign_shards(documents_df, 5)
    for _, shard_pdf in sharded_df.toPandas().groupby("shard"):
        assert sorted(shard_pdf.slot) == list(range(len(shard_pdf))) and len(
            shard_pdf
        ) == pytest.approx(4_000, rel=0.06)
    assert collect_rows(assign_shards(documents_df.repartition(3), 5)) == collect_rows(
        sharded_df
    )


def test_null_and_duplicate_keys_are_written_with_unique_slots(spark, tmp_path):
    rows = [(key, "old", "own") for key in (None, None, 1, 1, 1, -(2**63))]
    sharded_df = assign_shards(
        table(spark, rows, "doc_id long, Slot string, _lane string"), 1
    )
    assert sharded_df.columns == ["doc_id", "_lane", "shard", "slot"]
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/shards/shard=0").select("slot"),
        [(slot,) for slot in range(6)],
    )
