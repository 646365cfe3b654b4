"""Tests for mixing sources to target weights."""

import itertools
import math
import random

import pytest

from sluiceway.llm import reports
from sluiceway.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    mix_sources,
    compute_source_targets,
)
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, table, extract_words


def redistribute_excess(sizes, weights):
    """Compute reference targets by capping sources at 3x their size and iteratively redistributing the excess."""
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )


def test_targets_follow_code_point_order_and_redistribute_excess(spark):
    sources = ["", "B", "a", "src10", "src2", "é", "￿", "😀", None]
    sizes = dict(zip(sources, [5000, 0, 3, 700, 260, 410, 90, 1, 2000]))
    targets_df = compute_source_targets(
        table(spark, sizes.items(), "source string, size long"),
        cyclic_weights([1, 2, 3]),
    )
    assert_rows_equal(
        targets_df.select("source", "target"),
        redistribute_excess(
            sizes, dict(zip(sources, itertools.cycle([1, 2, 3])))
        ).items(),
    )


def test_weighted_sources_use_max_rate_when_budget_is_unreachable(spark):
    sizes_df = table(
        spark, [("a", 10), (None, 20), ("unweighted", 900)], "source string, size long"
    )
    targets_df = compute_source_targets(sizes_df, fixed_weights({"a": 1, None: 1}))
    assert_rows_equal(
        targets_df.select("source", "rate"),
        [("a", 3.0), (None, 3.0), ("unweighted", 0.0)],
    )


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (
            n,
            rng.choices(["hot", "warm", "rare", None], [60, 20, 2, 18])[0],
            rng.randint(1, 99),
        )
        for n in range(30_000)
    ]
    documents_df = table(spark, rows, "doc_id long, source string, tokens long")
    mixed_df = mix_sources(documents_df, cyclic_weights([1, 2, 3]), "tokens")
    mixed_pdf = mixed_df.toPandas()
    for (size, target), source_pdf in mixed_pdf.groupby(["source_size", "target"]):
        assert source_pdf["size"].sum() == pytest.approx(target, rel=0.04)
        assert set(source_pdf.groupby("doc_id").size()) <= {
            math.floor(target / size),
            math.ceil(target / size),
        }
    assert (
        mixed_pdf["copy"].max() == 2
        and not mixed_pdf.duplicated(["doc_id", "copy"]).any()
    )
    assert collect_rows(
        mix_sources(documents_df.repartition(5), cyclic_weights([1, 2, 3]), "tokens")
    ) == collect_rows(mixed_df)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (doc_id, text, None, "old", "own")
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a b")]
    ]
    documents_df = table(
        spark,
        rows,
        "doc_id long, text string, source string, SIZE string, _plan string",
    )
    mixed_df = mix_sources(documents_df, cyclic_weights([1]))
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        "_plan",
        "size",
        "source_size",
        "target",
        "copy",
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "size", "copy"),
        [(row[0], len(extract_words(row[1])), 0) for row in rows],
    )


def test_report_includes_every_document_and_uses_no_python_udfs(spark, sample_dir):
    report_df = reports.source_mix(spark, sample_dir)
    rows = report_df.collect()
    assert len(rows) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert {row.taken / row.size for row in rows} == {0, 1, 2, 3}
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
