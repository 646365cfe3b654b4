"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets vectors by
a few shifted and quantized Gaussian projections, so similar vectors are likely to collide in some table.
Candidates in each bucket are then verified exactly. Oversized buckets are split into blocks; a task compares
two blocks at a time and emits only link counts and a spanning forest, never the full list of pairs. Tables are
processed in passes, so a shuffle holds a fixed number of copies of the vectors however many tables are needed.
"""

from __future__ import annotations

import math
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.components import find_component_roots, with_roots, with_component_id
from sluiceway.llm.frames import Store, limit_arrow_batches, working_tables
from sluiceway.llm.texts import list_array, mix64
from sluiceway.operators.joins import join_by_key
from sluiceway.session import get_shuffle_partitions
from sluiceway.sources.scratch import materialize

BLOCK_VECTORS = 512
TABLES_PER_PASS = 8

_BUCKET_WIDTH_IN_RADII = 4
_RANDOM_COLLISIONS_PER_BUCKET = 200
_MIN_PROJECTIONS = 3
_BUNDLE_VECTORS = 4096
_BUCKET_KEYS = ["group", "dimensions", "table", "bucket"]
_BUNDLE_KEYS = ["dimensions", "bundle"]
_TILE_RESULT_SCHEMA = "node long, links long, to long"


class LshConfig(NamedTuple):
    """LSH parameters for a cosine threshold: table count, projections per table and bucket width (``step``)."""

    threshold: float
    tables: int
    projections: int
    step: float
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, num_vectors: int, miss_rate: float, seed: int = 0
    ) -> LshConfig:
        """Choose enough projections to limit random collisions, then enough tables to meet ``miss_rate``."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-6)
        step = _BUCKET_WIDTH_IN_RADII * radius
        required = math.log(
            _RANDOM_COLLISIONS_PER_BUCKET / max(num_vectors, 1),
            _collision_probability(step / math.sqrt(2)),
        )
        num_projections = max(math.ceil(required), _MIN_PROJECTIONS)
        num_tables = math.ceil(
            math.log(
                miss_rate,
                1 - _collision_probability(_BUCKET_WIDTH_IN_RADII) ** num_projections,
            )
        )
        return cls(threshold, num_tables, num_projections, step, seed)

    def buckets(self, vectors: pa.Array, tables: slice = slice(None)) -> pa.Array:
        """Return each vector's bucket in each of the selected hash tables (all tables by default)."""
        num_tables = len(range(self.tables)[tables])
        buckets = np.empty((len(vectors), num_tables), np.int64)
        lengths = pc.list_value_length(vectors).to_numpy()
        for dimensions in np.unique(lengths):
            mask = lengths == dimensions
            buckets[mask] = self.unit_buckets(
                _normalize_rows(vectors.filter(mask)), tables
            )
        return list_array(buckets.ravel(), np.arange(len(vectors) + 1) * num_tables)

    def unit_buckets(self, unit_vectors: np.ndarray, tables: slice) -> np.ndarray:
        """Return the buckets for a matrix of unit vectors, with one row per vector and one column per table."""
        directions, shifts, salts = (
            param[tables] for param in _hash_functions(self, unit_vectors.shape[1])
        )
        cells = np.floor(
            np.tensordot(unit_vectors, directions, (1, 1)) / self.step + shifts
        ).astype(np.int64)
        return mix64((cells + salts).view(np.uint64)).sum(axis=2).view(np.int64)


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_vectors: int = BLOCK_VECTORS,
    tables_per_pass: int = TABLES_PER_PASS,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and mark one per component to keep.

    Similarity is computed in double precision, and pairs below the threshold are never linked. A pair exactly
    at the threshold is missed with probability ``miss_rate`` regardless of input size, and more similar pairs
    far less often. If ``within`` is set, only rows with the same non-null value in that column are compared.
    Null, empty and zero vectors, and those with null or non-finite elements, are never linked. Neither are
    vectors of different dimensions.

    Returns one row per input row: its id, ``n_links`` (the number of other rows linked to it), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether its id is that minimum). Duplicate rows link
    to each other. Null ids are ignored when taking the minimum, and rows tied for the minimum are all kept.

    ``block_vectors`` limits task memory and ``tables_per_pass`` limits shuffle disk usage; neither affects the result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            f"need a threshold in (0, 1] and a miss rate in (0, 1), got {threshold} and {miss_rate}"
        )
    if min(block_vectors, tables_per_pass) < 1:
        raise ValueError(
            f"blocks and passes must not be empty, got {block_vectors} and {tables_per_pass}"
        )
    limit_arrow_batches(rows.sparkSession)
    group = F.col(within) if within else F.lit(0)
    vector = F.when(
        group.isNotNull() & _is_finite_nonzero(F.col(vector_column)),
        F.col(vector_column),
    )
    input_df = rows.select(id_column, group, vector).toDF("id", "group", "vector")
    with working_tables(rows.sparkSession) as store:
        grouped = input_df.dropna(subset="vector").groupBy("group", "vector")
        distinct = grouped.agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = store(distinct.withColumn("node", F.monotonically_increasing_id()))
        links = _find_links(
            nodes, threshold, miss_rate, seed, block_vectors, tables_per_pass, store
        )

        roots = find_component_roots(links.select("node", "to").distinct(), store)
        components = with_component_id(
            with_roots(nodes.select("node", "first_id"), roots, "node"), "first_id"
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        enriched_nodes = nodes.join(components.drop("first_id"), "node").join(
            degrees, "node", "left"
        )
        component_id = F.coalesce("component_id", "id")
        n_links = F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)
        joined = join_by_key(input_df, enriched_nodes, ["group", "vector"], "left")
        result = joined.select(
            "id", n_links, component_id, component_id.eqNullSafe(F.col("id"))
        )
        return materialize(result.toDF(id_column, "n_links", "component_id", "kept"))


def _collision_probability(width_to_distance: float) -> float:
    """Return the collision probability for one projection, given the ratio of bucket width to vector distance."""
    ratio = width_to_distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


@lru_cache(maxsize=4)
def _hash_functions(hashing: LshConfig, dimensions: int) -> tuple[np.ndarray, ...]:
    """Generate each table's projection directions, shifts and salts, seeded so all tasks get the same values."""
    rng = np.random.default_rng([hashing.seed, dimensions])
    count = hashing.projections
    table_params = [
        (
            rng.standard_normal((dimensions, count)),
            rng.random(count),
            rng.integers(2**63, size=count),
        )
        for _ in range(hashing.tables)
    ]
    return tuple(map(np.stack, zip(*table_params)))


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _find_links(
    nodes: DataFrame,
    threshold: float,
    miss_rate: float,
    seed: int,
    block_vectors: int,
    tables_per_pass: int,
    store: Store,
) -> DataFrame:
    """Run :func:`_find_tile_links` on all hash tables, storing each pass and freeing its shuffle before the next."""
    sizes = nodes.groupBy("group").count()
    max_group_size, num_nodes = sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    hashing = LshConfig.for_threshold(threshold, max_group_size, miss_rate, seed)
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    num_bundles = max(num_nodes * tables_per_pass // _BUNDLE_VECTORS, num_partitions)
    results = []
    for start in range(0, hashing.tables, tables_per_pass):
        bucketed = _assign_buckets(
            nodes, hashing, slice(start, start + tables_per_pass)
        )
        bundled = (
            _assign_tiles(bucketed, block_vectors, num_bundles, store)
            .repartition(num_partitions, *_BUNDLE_KEYS)
            .groupBy(*_BUNDLE_KEYS)
        )
        results.append(
            store(
                bundled.applyInArrow(
                    lambda bundle: _find_tile_links(bundle, hashing),
                    _TILE_RESULT_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.union, results)


def _assign_buckets(nodes: DataFrame, hashing: LshConfig, tables: slice) -> DataFrame:
    """Explode each vector into one row per selected hash table, with its bucket in that table."""
    buckets = F.arrow_udf(
        lambda vectors: hashing.buckets(vectors, tables), "array<long>"
    )("vector")
    bucketed = nodes.select(
        "*",
        F.size("vector").alias("dimensions"),
        F.posexplode(buckets).alias("table", "bucket"),
    )
    return bucketed.withColumn("table", F.col("table") + tables.start)


def _assign_tiles(
    bucketed: DataFrame, block_vectors: int, num_bundles: int, store: Store
) -> DataFrame:
    """Explode each bucketed vector into one row per ``tile``: a whole bucket, or two blocks of an oversized one.

    ``side`` is -1 for the first block, 1 for the second and 0 when a block is paired with itself. Most buckets are
    tiny, so they are hashed into ``num_bundles`` bundles; each tile of an oversized bucket gets its own bundle.
    """
    oversized = (
        bucketed.groupBy(*_BUCKET_KEYS)
        .agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    with_blocks = bucketed.join(store(oversized), _BUCKET_KEYS, "left").withColumn(
        "block", F.pmod(F.xxhash64("node"), num_blocks)
    )
    tile = F.xxhash64(
        F.least("block", "partner"), F.greatest("block", "partner"), *_BUCKET_KEYS
    )
    return with_blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(
        F.when(num_blocks > 1, tile)
        .otherwise(F.pmod(F.xxhash64(*_BUCKET_KEYS), F.lit(num_bundles)))
        .alias("bundle"),
        tile.alias("tile"),
        F.sign(F.col("block") - F.col("partner")).cast("byte").alias("side"),
        *("dimensions", "table", "node", "copies", "vector"),
    )


def _find_tile_links(bundle: pa.Table, hashing: LshConfig) -> pa.Table:
    """For each linked node in each tile, return the number of linked rows and the smallest reachable node."""
    bundle = bundle.sort_by([("tile", "ascending"), ("side", "ascending")])
    tiles, sides, tables = (
        bundle[name].to_numpy() for name in ("tile", "side", "table")
    )
    nodes = bundle["node"].to_numpy()
    copies = bundle["copies"].to_numpy()
    unit_vectors = _normalize_rows(bundle["vector"])
    link_counts = np.zeros_like(copies)
    roots = nodes.copy()
    for start, end in pairwise(
        [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
    ):
        if end - start == 1:
            continue
        left, right = _find_similar_pairs(
            unit_vectors[start:end], sides[start:end], hashing.threshold
        )
        if len(left):
            left, right = (
                start + indices
                for indices in _filter_first_collisions(
                    left, right, unit_vectors[start:end], hashing, tables[start]
                )
            )
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            np.add.at(link_counts, src, copies[dst])
            while (roots[left] != roots[right]).any():
                np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "links": link_counts, "to": roots}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray, sides: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs across a tile's blocks that meet the cosine threshold. Rows must be sorted by side."""
    right_start, left_end = sides.searchsorted((0, 1))
    is_similar = unit_vectors[:left_end] @ unit_vectors[right_start:].T >= threshold
    left, right = np.divmod(np.flatnonzero(is_similar), max(is_similar.shape[1], 1))
    right += right_start
    is_ordered = left < right
    return left[is_ordered], right[is_ordered]


def _filter_first_collisions(
    left: np.ndarray,
    right: np.ndarray,
    unit_vectors: np.ndarray,
    hashing: LshConfig,
    table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rehash the paired vectors and drop pairs that collide before ``table``, so each pair is counted once."""
    is_paired = np.zeros(len(unit_vectors), bool)
    is_paired[left] = is_paired[right] = True
    buckets = np.zeros(len(unit_vectors), np.int64)
    for earlier_buckets in hashing.unit_buckets(
        unit_vectors[is_paired], slice(table)
    ).T:
        buckets[is_paired] = earlier_buckets
        is_new = buckets[left] != buckets[right]
        left, right = left[is_new], right[is_new]
        if not len(left):
            break
    return left, right


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize the vectors, first scaling by a power of two to avoid overflow when squaring."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
