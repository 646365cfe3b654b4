"""Side inputs: secondary datasets available to every row of the main input.

Keyed lookups are plain joins without a broadcast hint, so Spark chooses a broadcast or shuffle
join based on the side input's size. Operators that collect the entire side input into a single
value validate its size first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, value_or_raise, exact_column, pack
from sluiceway.operators.aggregates import collect_sorted, group_by_key
from sluiceway.operators.joins import join_by_key
from sluiceway.operators.ordering import with_row_number
from sluiceway.operators.rows import ValidationResult, validate_rows
from sluiceway.operators.windows import WINDOW, Windows, window_max_timestamp
from sluiceway.sources.scratch import materialize

MAX_SIDE_INPUT_BYTES = 8 << 20
_MAX_ANCHOR_BITS = 5


def as_singleton(side_df: DataFrame, default: Any = None) -> Column:
    """Return a single-column side input as a scalar. Multiple rows, or none without a default, fail the job."""
    (col_name,) = side_df.columns
    row_count = F.count(F.lit(1))
    message = F.format_string(
        "a singleton side input needs one row, found %d", row_count
    )
    value = value_or_raise(F.first(exact_column(col_name)), row_count == 1, message)
    return side_df.agg(
        value if default is None else F.when(row_count == 0, default).otherwise(value)
    ).scalar()


def validate_side_input_size(
    side_df: DataFrame, max_bytes: int = MAX_SIDE_INPUT_BYTES
) -> DataFrame:
    """Return ``side_df`` after checking that it is small enough to collect into a single value."""
    size_bytes = side_df.agg(F.sum(F.octet_length(pack(F.struct("*"))))).first()[0] or 0
    if size_bytes > max_bytes:
        raise ValueError(
            f"the side input holds {size_bytes} bytes, over {max_bytes}; look it up by key instead"
        )
    return side_df


def as_list(
    side_df: DataFrame, value_col: str, max_bytes: int = MAX_SIDE_INPUT_BYTES
) -> Column:
    """Collect a small side input into a sorted array, preserving duplicates and nulls."""
    return (
        validate_side_input_size(side_df.select(value_col), max_bytes)
        .agg(collect_sorted(value_col))
        .scalar()
    )


def as_map(
    side_df: DataFrame,
    key_col: str,
    value_col: str,
    max_bytes: int = MAX_SIDE_INPUT_BYTES,
) -> Column:
    """Collect a small side input into a map sorted by key, keeping the maximum value for duplicate keys."""
    entries_df = (
        side_df.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.max(value_col).alias(value_col))
    )
    return (
        validate_side_input_size(entries_df, max_bytes)
        .agg(F.map_from_entries(collect_sorted(F.struct(key_col, value_col))))
        .scalar()
    )


def lookup_unique(
    df: DataFrame, side_df: DataFrame, keys: Sequence[str], strict: bool = False
) -> ValidationResult:
    """Enrich each row with the columns of the single side input row that matches its join key.

    Rows are rejected as ``unlisted`` if there is no match, and as ``ambiguous`` if there are
    multiple matches. With ``strict``, looking up an ambiguous key fails the job.
    """
    values = F.struct(
        *(exact_column(name) for name in side_df.columns if name not in keys)
    )
    lookup_df = side_df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_listings"), F.first(values).alias("_side")
    )
    match_count = F.col("_listings")
    is_ambiguous = (
        value_or_raise(F.lit(False), match_count == 1, "repeated key in a side map")
        if strict
        else match_count > 1
    )
    joined_df = join_by_key(df, lookup_df, keys, "left")
    matched_df, rejected_df = validate_rows(
        joined_df, {"unlisted": match_count.isNull(), "ambiguous": is_ambiguous}
    )
    input_cols = [exact_column(name) for name in df.columns]
    return ValidationResult(
        matched_df.select(*input_cols, "_side.*"),
        rejected_df.select(*input_cols, "reason"),
    )


def lookup_all(
    df: DataFrame,
    side_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a sorted array of all side input values matching each row's key, empty if there is no match."""
    joined_df = join_by_key(
        df, group_by_key(side_df, keys, value_col, output_col), keys, "left"
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array()))


def join_on_predicate(
    df: DataFrame,
    side_df: DataFrame,
    value_col: str,
    predicate: Callable[[Column], Column],
    max_bytes: int = MAX_SIDE_INPUT_BYTES,
) -> DataFrame:
    """Join each row to every value of a small side input that satisfies ``predicate``.

    The predicate is evaluated against every value. :func:`join_on_substring` avoids this cost and the size limit.
    """
    return df.withColumn("_side", as_list(side_df, value_col, max_bytes)).select(
        *map(exact_column, df.columns),
        F.explode(F.filter("_side", predicate)).alias(value_col),
    )


def join_on_substring(
    df: DataFrame, text_col: str, side_df: DataFrame, value_col: str
) -> DataFrame:
    """Join each row to every distinct, non-empty side input value that is a substring of its text.

    This is an equi-join, so the side input can be any size. A value's join key is its longest prefix
    of 1, 2, 4, ... 32 characters. Each text is split into character n-grams of the prefix lengths in
    use, and only values whose prefix matches an n-gram get the full substring check.
    """
    exponent = F.least(
        F.length(F.bin(F.length(value_col))) - 1, F.lit(_MAX_ANCHOR_BITS)
    )
    values_df = side_df.select(value_col).filter(F.col(value_col) != "").distinct()
    prefixes_df = values_df.withColumn(
        "_anchor", F.left(value_col, F.pow(2, exponent).cast("int"))
    )
    prefix_lengths = prefixes_df.agg(F.collect_set(F.length("_anchor"))).first()[0] or [
        1
    ]
    ngrams = F.concat(
        *(
            F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{n}}}))."), 1)
            for n in sorted(prefix_lengths)
        )
    )
    candidates_df = df.withColumn("_anchor", F.explode(F.array_distinct(ngrams))).join(
        prefixes_df, "_anchor"
    )
    return candidates_df.filter(F.contains(text_col, value_col)).drop("_anchor")


def join_windowed_side_input(
    df: DataFrame, side_df: DataFrame, side_windows: Windows
) -> DataFrame:
    """Left join each row to the earliest side input window containing its own window's max timestamp.

    The side window's start is added as ``side_start``. Side input columns are null if that window has no rows.
    """
    if not set(WINDOW) <= set(df.columns):
        raise ValueError("a windowed side input needs a windowed main input")
    side_start = F.array_min(side_windows.containing(window_max_timestamp()))[
        "window_start"
    ]
    keyed_side_df = side_df.withColumnRenamed("window_start", "side_start").drop(
        "window_end"
    )
    return join_by_key(
        df.withColumn("side_start", side_start), keyed_side_df, ["side_start"], "left"
    )


def with_random_side_value(
    df: DataFrame,
    id_col: ColumnOrName,
    side_df: DataFrame,
    value_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add a value sampled uniformly from the side input's distinct values, or null if it is empty.

    The values are indexed and joined on a hash of the row ID, so the side input can be any size and
    the result is deterministic for a given seed.
    """
    values_df = materialize(side_df.select(value_col).distinct())
    sample_index = (
        F.pmod(
            F.xxhash64(F.lit(seed), F.lit(value_col), id_col),
            F.lit(max(values_df.count(), 1)),
        )
        + 1
    )
    indexed_df = with_row_number(values_df, [], [value_col], "_draw")
    return (
        df.withColumn("_draw", sample_index)
        .join(indexed_df, "_draw", "left")
        .drop("_draw")
    )
