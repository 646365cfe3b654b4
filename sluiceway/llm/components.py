"""Distributed connected components for graphs of any size.

Alternates large-star and small-star steps until every component is a star rooted at its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each step is a per-node minimum,
aggregated map-side, followed by a join, where adaptive query execution handles skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.frames import Store
from sluiceway.operators.joins import join_by_key


def find_component_roots(links: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    src, dst = map(F.col, links.columns)
    edges = store(
        links.filter(src != dst).select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("to")
        )
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.withColumnRenamed("to", "root")


def with_roots(df: DataFrame, roots: DataFrame, node_column: str) -> DataFrame:
    """Set the ``root`` column to the root of each row's node, defaulting to the node itself."""
    joined = join_by_key(df, roots.toDF(node_column, "_root"), [node_column], "left")
    return joined.withColumn("root", F.coalesce("_root", node_column)).drop("_root")


def with_component_id(df: DataFrame, id_column: str) -> DataFrame:
    """Replace ``root`` with ``component_id``, the minimum ``id_column`` value among rows with that root."""
    component_ids = df.groupBy("root").agg(F.min(id_column).alias("component_id"))
    return join_by_key(df, component_ids, ["root"]).drop("root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("to")).toDF("to", "least")
    return join_by_key(edges, min_neighbours, ["to"], "left").select(
        "node", F.coalesce("least", "to").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("to").alias("least"))
    src = F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to"))
    return (
        join_by_key(edges, min_neighbours, ["node"])
        .select(src, "least")
        .toDF("node", "to")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("to", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("points") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
