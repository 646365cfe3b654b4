"""Exact Jaccard similarity join of documents on their word shingles.

The join is size-aware (Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018).
With shingles sorted by ascending frequency, the first two shingles that two similar sets share fall within
a short prefix of each. The join has three stages:

1. Identical sets are deduplicated, and sets with too many shingles that occur in no other set are pruned.
2. *Light* sets enumerate the two-shingle subsets of their prefix and are joined on those subsets.
   *Heavy* sets, which would produce too many subsets, scan the posting lists of their prefix. The size
   boundary between them is chosen from the estimated cost of each strategy on this corpus.
3. Candidate pairs that pass the length, positional and bitmap filters are verified by exact intersection.

:func:`jaccard_links` returns every link (pair at or above the threshold) between distinct sets.
:func:`jaccard_components` needs only enough links to connect them: it first compares each set with one pivot
from its posting lists, then compares only sets that are still in different components. The cost of a large
cluster of near-duplicates is therefore linear in its size rather than quadratic.

Shingles are compared by 64-bit hash, and the threshold is applied using integer arithmetic.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.llm.components import find_component_roots, with_roots, with_component_id
from sluiceway.llm.frames import (
    Store,
    unique_column_name,
    limit_arrow_batches,
    working_tables,
)
from sluiceway.llm.shingles import BITMAP_WORDS, shingle_set
from sluiceway.operators.joins import join_by_key
from sluiceway.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
LANE_SETS = 512

_SET_KEYS = ["digest", "checksum"]
# The prefilter samples this multiple of the largest fraction of unshared shingles that a linked set can have.
_PREFILTER_MARGIN = 1.6
# Shuffling a row costs about as much as scanning this many posting list entries.
_ROW_COST = 8
_SIZE_CLASSES_PER_DOUBLING = 4


class Links(NamedTuple):
    """Similarity join result in which exact duplicates are grouped rather than expanded into pairs."""

    members: DataFrame
    pairs: DataFrame


class _Index(NamedTuple):
    """Intermediate tables (documents, distinct sets, candidate sets, prefixes) and the light/heavy boundary."""

    documents: DataFrame
    classes: DataFrame
    sets: DataFrame
    prefixes: DataFrame
    boundary: float


def jaccard_components(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    boundary: int | None = None,
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: its id, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``text_hash``, which distinguishes rows with the same id. A text with no words is never linked.
    Ids are only labels: nulls are ignored when taking the minimum, and sharing an id does not link rows.
    ``boundary`` overrides the minimum size of a heavy set; it affects only performance.
    """
    ratio = _threshold_to_fraction(width, threshold)
    with working_tables(documents.sparkSession) as store:
        index = _build_index(
            documents.select(id_column, text_column), width, ratio, boundary, store
        )
        pivot_links = _verify_pairs(
            _pivot_pairs(_build_postings(index.prefixes, index.boundary, ratio)),
            index.sets,
            ratio,
        )
        grouped = store(
            with_roots(
                index.prefixes,
                find_component_roots(pivot_links.select("one", "other"), store),
                "set_id",
            )
        )
        cross_links = _verify_pairs(
            _pairs_across_roots(
                _build_postings(grouped, index.boundary, ratio), ratio, store
            ),
            index.sets,
            ratio,
        )
        merged = with_roots(
            grouped,
            find_component_roots(cross_links.select("low_root", "high_root"), store),
            "root",
        )
        components = with_component_id(
            merged.select(*_SET_KEYS, "first_id", "root"), "first_id"
        ).drop("first_id")
        # Materialize so the next join gets its own shuffle, where partitions skewed by duplicates can be split.
        classes = store(join_by_key(index.classes, components, _SET_KEYS, "left"))
        joined = join_by_key(index.documents, classes.drop("size"), _SET_KEYS, "left")
        result = joined.select(
            "id", "size", F.coalesce("component_id", "first_id", "id"), "text_hash"
        )
        return materialize(
            result.toDF(id_column, "n_shingles", "component_id", "text_hash")
        )


def jaccard_links(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    boundary: int | None = None,
) -> Links:
    """Return every link between distinct shingle sets. Takes the same arguments as :func:`jaccard_components`.

    ``members`` maps each row's id to its ``class_id``, the smallest id with the same set. ``pairs`` holds
    ``class_id``, ``other_class_id`` and ``similarity``; it grows quadratically with near-duplicate cluster size.
    """
    ratio = _threshold_to_fraction(width, threshold)
    with working_tables(documents.sparkSession) as store:
        index = _build_index(
            documents.select(id_column, text_column), width, ratio, boundary, store
        )
        postings = _build_postings(
            index.prefixes.withColumn("root", F.col("set_id")), index.boundary, ratio
        )
        links = _verify_pairs(
            _pairs_across_roots(postings, ratio, store), index.sets, ratio
        )
        pairs = links.select(
            F.least("one_id", "other_id"),
            F.greatest("one_id", "other_id"),
            "similarity",
        )
        members = join_by_key(
            index.documents, index.classes.drop("size"), _SET_KEYS, "left"
        )
        return Links(
            materialize(
                members.select("id", F.coalesce("first_id", "id")).toDF(
                    id_column, "class_id"
                )
            ),
            materialize(pairs.toDF("class_id", "other_class_id", "similarity")),
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`jaccard_components`, with all its columns.

    Rows with the same id and text are deduplicated. Different texts that tie for the smallest id are all kept,
    even if that id is null.
    """
    components = jaccard_components(documents, width, threshold, id_column, text_column)
    join_key = unique_column_name(documents, "key")
    row_id = F.col(id_column).alias("id")
    representatives = components.filter(
        F.col(id_column).eqNullSafe(F.col("component_id"))
    )
    keyed = documents.withColumn(
        join_key, F.struct(row_id, F.xxhash64(text_column).alias("text_hash"))
    )
    representative_keys = representatives.select(
        F.struct(row_id, "text_hash").alias(join_key)
    )
    return (
        keyed.dropDuplicates([join_key])
        .join(representative_keys, join_key, "left_semi")
        .drop(join_key)
    )


def choose_size_boundary(prefixes: DataFrame) -> float:
    """Choose the minimum size of a heavy set, raising it while enumerating subsets is cheaper than scanning.

    A prefix of n shingles yields either n (n - 1) / 2 subsets, or n postings plus ``list_entries`` entries to scan.
    """
    length = F.size("prefix").cast("double")
    saving = _ROW_COST * (length - length * (length - 1) / 2) + F.col("list_entries")
    size_class = F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    boundary = 0.0
    for class_index, total_saving in sorted(
        prefixes.groupBy(size_class).agg(F.sum(saving)).collect()
    ):
        if total_saving < 0:
            break
        boundary = 2 ** ((class_index + 1) / _SIZE_CLASSES_PER_DOUBLING)
    return boundary


def _threshold_to_fraction(width: int, threshold: float) -> Fraction:
    """Validate the arguments and return the threshold as a fraction.

    A threshold above 0.5 guarantees that two distinct linked sets share at least two shingles.
    """
    if width < 1 or not 0.5 < threshold <= 1:
        raise ValueError(
            f"need a positive width and a threshold in (0.5, 1], got {width} and {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _build_index(
    texts: DataFrame, width: int, ratio: Fraction, boundary: int | None, store: Store
) -> _Index:
    limit_arrow_batches(texts.sparkSession)
    texts = texts.toDF("id", "text").withColumn("text_hash", F.xxhash64("text"))
    sketch = shingle_set("text", width, _PREFILTER_MARGIN * (1 - ratio))
    sketches = store(
        texts.withColumn("set", sketch)
        .select("id", "text_hash", "set.*")
        .drop("bitmap")
    )
    classes = store(_build_set_classes(sketches, ratio))
    sets = store(_load_shingle_sets(texts, classes.filter("may_link"), width))
    prefixes = store(_build_prefixes(sets, ratio))
    size_boundary = choose_size_boundary(prefixes) if boundary is None else boundary
    return _Index(
        sketches.drop("shingles"),
        classes.drop("may_link"),
        sets,
        prefixes,
        size_boundary,
    )


def _build_set_classes(sketches: DataFrame, ratio: Fraction) -> DataFrame:
    """Deduplicate the shingle sets and flag those with enough shared shingles to possibly have a link.

    The sketches include every occurrence of each sampled shingle, so one unique to a sketch is unique to its set.
    """
    occurrences = sketches.select("digest", F.explode("shingles").alias("shingle"))
    digest_ranges = occurrences.groupBy("shingle").agg(
        F.min("digest").alias("digest"), F.max("digest").alias("last")
    )
    unshared_counts = (
        digest_ranges.filter(F.col("digest") == F.col("last")).groupBy("digest").count()
    )
    classes = (
        sketches.filter("size > 0")
        .groupBy(*_SET_KEYS, "size")
        .agg(F.min("id").alias("first_id"))
    )
    may_link = _meets_min_overlap(F.col("size") - F.zeroifnull("count"), ratio)
    return (
        classes.join(unshared_counts, "digest", "left")
        .withColumn("may_link", may_link)
        .drop("count")
    )


def _load_shingle_sets(texts: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """Compute each class's full shingle set from one representative document and assign it a ``set_id``."""
    class_keys = classes.select(
        F.col("first_id").alias("id"), F.struct(*_SET_KEYS).alias("wanted")
    )
    joined = join_by_key(texts, class_keys, ["id"]).withColumn(
        "set", shingle_set("text", width)
    )
    sets = joined.select(F.col("id").alias("first_id"), "wanted", "set.*").filter(
        F.col("wanted") == F.struct(*_SET_KEYS)
    )
    return (
        sets.drop("wanted")
        .dropDuplicates(_SET_KEYS)
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _build_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Build each set's prefix: enough of its rarest shared shingles to cover the first two matches of any link.

    ``shared`` counts the set's shingles that also occur in other sets. ``list_entries`` is the total length of
    the posting lists for its prefix.
    """
    occurrences = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = occurrences.groupBy("shingle").count().filter("count > 1")
    rank_window = Window.partitionBy("set_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    ranked = join_by_key(occurrences, frequencies, ["shingle"]).withColumn(
        "rest", F.row_number().over(rank_window)
    )
    prefixes = (
        ranked.filter(_meets_min_overlap(F.col("rest") + 1, ratio))
        .groupBy("set_id")
        .agg(
            F.max("rest").alias("shared"),
            F.sum("count").alias("list_entries"),
            F.sort_array(F.collect_list(F.struct("rest", "shingle")), asc=False)[
                "shingle"
            ].alias("prefix"),
        )
    )
    return (
        sets.drop("shingles")
        .join(prefixes, "set_id")
        .filter(_meets_min_overlap(F.col("shared"), ratio))
    )


def _build_postings(prefixes: DataFrame, boundary: float, ratio: Fraction) -> DataFrame:
    """Build the inverted index: one row per set and join ``key`` (a two-shingle subset or a single shingle).

    ``reach`` is the size of the largest set it can link with, assuming they share no shingles before that key.
    """

    def max_match_size(overlap: Column) -> Column:
        scaled = overlap.cast("long") * (ratio.numerator + ratio.denominator)
        return (
            F.call_function("div", scaled, F.lit(ratio.numerator)) - F.col("size")
        ).alias("reach")

    columns = [name for name in prefixes.columns if name != "prefix"]
    shingles = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    remaining = F.col("shared") - F.col("place")
    light = shingles.filter(F.col("size") < boundary).withColumn(
        "earlier", F.explode(F.slice("prefix", 1, "place"))
    )
    subsets = light.select(
        *columns,
        F.xxhash64("earlier", "shingle").alias("key"),
        max_match_size(remaining + 1),
    )
    singles = shingles.filter(_meets_min_overlap(remaining, ratio)).select(
        *columns, F.col("shingle").alias("key"), max_match_size(remaining)
    )
    # A light set needs a single-shingle posting only where it could match a heavy set.
    return subsets.unionByName(singles.filter(F.greatest("size", "reach") >= boundary))


def _pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with a pivot: the set in its posting lists with the highest ``reach`` to ``size`` ratio.

    This favours the original document in a cluster of near-duplicates.
    """
    pivot_rank = F.struct(
        (F.col("reach") / F.col("size")).alias("room"), "set_id", "size", "reach"
    )
    pivots = postings.groupBy("key").agg(F.max(pivot_rank).alias("pivot"))
    size_filter = (F.col("pivot.size") <= F.col("reach")) & (
        F.col("size") <= F.col("pivot.reach")
    )
    candidates = join_by_key(postings, pivots, ["key"]).filter(
        size_filter & (F.col("set_id") != F.col("pivot.set_id"))
    )
    return (
        candidates.groupBy("set_id").agg(F.max("pivot")["set_id"]).toDF("one", "other")
    )


def _pairs_across_roots(
    postings: DataFrame, ratio: Fraction, store: Store
) -> DataFrame:
    """Return all candidate pairs of sets that have different roots, share a join key and pass the filters.

    Only sets outside a posting list's central component probe that list. Long lists are salted into
    buckets (``lanes``), which are scanned independently.
    """
    key_stats = postings.groupBy("key").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.ceil(F.count("*") / LANE_SETS).alias("lanes"),
        F.max_by("root", F.struct(F.col("reach") / F.col("size"), "root")).alias(
            "central_root"
        ),
        (F.min("root") != F.max("root")).alias("is_mixed"),
    )
    size_filter = (F.col("least_size") <= F.col("reach")) & (
        F.col("size") <= F.col("most_reach")
    )
    entry = F.struct(
        "set_id",
        "root",
        "size",
        "reach",
        "bitmap",
        (F.col("root") != F.col("central_root")).alias("scans"),
    )
    entries = join_by_key(postings, key_stats.filter("is_mixed"), ["key"]).filter(
        size_filter
    )
    entries = store(entries.select("key", "lanes", entry.alias("entry")))

    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lanes") - 1))
    probes = (
        entries.filter("entry.scans")
        .select("key", all_salts, "entry")
        .toDF("key", "lane", "one")
    )
    salted = entries.select(
        "key", F.pmod(F.xxhash64("entry.set_id"), "lanes"), "entry"
    ).toDF("key", "lane", "other")
    one, other = F.col("one"), F.col("other")
    candidates = probes.join(salted, ["key", "lane"]).filter(
        (~other.scans | (one.root < other.root))
        & (one.size <= other.reach)
        & (other.size <= one.reach)
        & _passes_bitmap_filter(one, other, ratio)
    )
    pair_columns = (
        func(one[field], other[field])
        for field in ("set_id", "root")
        for func in (F.least, F.greatest)
    )
    return (
        candidates.select(*pair_columns)
        .toDF("one", "other", "low_root", "high_root")
        .distinct()
    )


def _passes_bitmap_filter(one: Column, other: Column, ratio: Fraction) -> Column:
    hamming_distance = sum(
        F.bit_count(one.bitmap[i].bitwiseXOR(other.bitmap[i]))
        for i in range(BITMAP_WORDS)
    )
    scaled_limit = (one.size + other.size) * (ratio.denominator - ratio.numerator)
    return (
        hamming_distance.cast("long") * (ratio.denominator + ratio.numerator)
        <= scaled_limit
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep the (``one``, ``other``) pairs that meet the threshold, adding representative ids and ``similarity``."""
    for side in ("one", "other"):
        pairs = pairs.join(
            sets.select("set_id", "first_id", "shingles").toDF(
                side, f"{side}_id", f"{side}_set"
            ),
            side,
        )
    overlap = F.size(F.array_intersect("one_set", "other_set")).cast("long")
    total_size = F.size("one_set").cast("long") + F.size("other_set")
    links = pairs.filter(
        overlap * (ratio.numerator + ratio.denominator) >= total_size * ratio.numerator
    )
    return links.withColumn("similarity", overlap / (total_size - overlap))


def _meets_min_overlap(overlap: Column, ratio: Fraction) -> Column:
    """Check whether ``overlap`` is large enough for a set of ``size`` shingles to possibly meet the threshold."""
    return overlap.cast("long") * ratio.denominator >= F.col("size") * ratio.numerator
