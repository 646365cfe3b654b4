"""Mixing the sources of a corpus to target weights, in built-in functions only.

The sizes are totalled per source, each source gets a target and so a repetition rate, and every document is
emitted ``floor(rate)`` times, and once more with the probability of the rate's fraction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.llm.frames import join_lookup, unique_column_name, uniform, with_results
from sluiceway.operators.ordering import with_row_number, with_running_sums
from sluiceway.sources.scratch import materialize

Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """The given weight for each named source, and ``default`` for all others."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def weigh(sources: DataFrame) -> DataFrame:
        named = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(float(default))))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """The weights of ``cycle``, over and over, for the sources in code point order with null last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("need at least one weight, and none that is negative")

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [F.isnull("source"), "source"])
        weight = F.lit([float(weight) for weight in cycle])[
            ((F.col("position") - 1) % len(cycle)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("position")

    return weigh


def word_count(text: ColumnOrName) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Share ``budget`` times the total of (``source``, ``size``) rows among the sources by weight.

    No target exceeds ``max_repeats`` times its source's size: the excess is shared among the others, again
    by weight. If the weighted sources cannot fill the budget, each gives all it may.
    Returns ``source``, ``source_size``, ``weight``, ``target`` and ``rate``.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            f"need a budget of 0 or more and at least one repeat, got {budget} and {max_repeats}"
        )
    sources = weights(
        materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    weight = F.col("weight")
    ceiling = F.col("source_size") * float(max_repeats)

    # Sources reach their ceilings in the order of ceiling per weight. Whichever first few are taken as full,
    # what is left per weight of the rest is at most the true share, and for the right few it is that share.
    weighted = sources.filter(weight > 0)
    all_ceilings = weighted.agg(F.sum(ceiling)).first()[0] or 0.0
    open_from_here = {"open_ceilings": ceiling, "open_weight": weight}
    filling = with_running_sums(
        weighted, [], [-ceiling / weight, "source"], open_from_here
    )
    left = budget * total_size - (all_ceilings - F.col("open_ceilings"))
    share = filling.agg(F.max(left / F.col("open_weight"))).first()[0] or 0.0

    target = F.least(ceiling, weight * share)
    rate = F.zeroifnull(F.try_divide(target, F.col("source_size")))
    return materialize(sources.withColumns({"target": target, "rate": rate}))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: ColumnOrName | None = None,
    budget: float = 1.0,
    max_repeats: int = 3,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target from :func:`source_targets`.

    ``size`` is a document's number of tokens, by default the words of ``text``; null or less than 0 counts
    as 0. Null is a source of its own. A source without any tokens is left out. The draw depends only on the
    seed and the id, so reruns agree and repeated rows share a fate; rows without an id draw by their size.

    Returns a row per copy, with ``size``, ``source_size``, ``target`` and ``copy``, counted from 0, added.
    With ``keep_unused``, a document that is left out comes once, with a null ``copy``.
    """
    tokens = (
        word_count("text")
        if size is None
        else F.greatest(as_column(size).cast("long"), F.lit(0))
    )
    sizes = documents.select(source_column, tokens).toDF("source", "size")
    plan, own_size, copy = (
        unique_column_name(documents, name) for name in ("plan", "size", "copy")
    )
    targets = compute_source_targets(sizes, weights, budget, max_repeats)
    planned = join_lookup(
        documents.withColumn(own_size, tokens),
        targets,
        {"source": F.col(source_column)},
        plan,
    )

    rate = F.col(plan)["rate"]
    draw = uniform(seed, id_column, F.when(F.isnull(id_column), F.col(own_size)))
    copies = F.floor(rate).cast("int") + (draw < rate - F.floor(rate)).cast("int")
    numbers = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    repeated = planned.withColumn(
        copy, F.explode_outer(numbers) if keep_unused else F.explode(numbers)
    )
    added = {
        "size": own_size,
        "source_size": f"{plan}.source_size",
        "target": f"{plan}.target",
        "copy": copy,
    }
    return with_results(
        repeated,
        {name: F.col(path) for name, path in added.items()},
        plan,
        own_size,
        copy,
    )
