"""Tests for connected components."""

import random

from sluiceway.llm.components import find_component_roots
from sluiceway.llm.frames import working_tables
from sluiceway.sources.paths import SharedPath
from tests.comparison import assert_rows_equal
from tests.llm.corpora import find_connected_components, table


def test_finds_roots_of_chains_stars_and_cycles_with_duplicate_edges(spark):
    nodes = random.Random(1).sample(range(300), 300)
    chain = nodes[:70]
    star = nodes[70:250]
    cycle = nodes[250:260]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ] * 2
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(300, edges))
        if node != min(component)
    ]
    with working_tables(spark) as store:
        roots_df = find_component_roots(table(spark, edges, "a long, b long"), store)
        assert_rows_equal(roots_df, expected)
    assert not SharedPath(spark, roots_df.inputFiles()[0]).exists()
