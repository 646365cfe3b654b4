"""Filter rows by a regular expression and extract its capture groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName
from sluiceway.functions.regex import Group, Pattern


def extract_groups(
    df: DataFrame, text_col: ColumnOrName, pattern: Pattern, groups: Mapping[str, Group]
) -> DataFrame:
    """Filter to matching rows and add a column for each capture group in ``groups``, by index or name."""
    columns = {name: pattern.extract(text_col, group) for name, group in groups.items()}
    return df.filter(pattern.test(text_col)).withColumns(columns)


def extract_all_groups(
    df: DataFrame, text_col: ColumnOrName, pattern: Pattern, output_col: str = "groups"
) -> DataFrame:
    """Filter to matching rows and add an array of the full match followed by every capture group."""
    groups = (
        pattern.extract(text_col, index)
        for index in range(len(pattern.group_names) + 1)
    )
    return df.filter(pattern.test(text_col)).withColumn(output_col, F.array(*groups))
