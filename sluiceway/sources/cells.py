"""A versioned wide-column table backed by a mutation log.

A cell holds a ``cell_value`` keyed by (``row_key``, ``column_family``, ``qualifier``, ``cell_time``).
A mutation has those columns, plus its type in ``mutation``, its commit sequence number in
``mutation_id``, and a ``group_id``. Mutations in the same group succeed or fail together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import all_not_null
from sluiceway.operators.aggregates import distinct_by
from sluiceway.operators.joins import anti_join, join_by_key, semi_join
from sluiceway.operators.rows import ValidationResult
from sluiceway.sources.tables import FolderTable

COLUMN_KEY = ["row_key", "column_family", "qualifier"]
CELL_KEY = [*COLUMN_KEY, "cell_time"]

# Required columns for each mutation type. For a delete, they also define its scope.
_SET_CELL = "set_cell"
_DELETE_KEYS = {
    "delete_column": COLUMN_KEY,
    "delete_family": COLUMN_KEY[:2],
    "delete_row": COLUMN_KEY[:1],
}
_REQUIRED_COLUMNS = {_SET_CELL: [*CELL_KEY, "cell_value"], **_DELETE_KEYS}


def validate_mutation_groups(mutations_df: DataFrame) -> ValidationResult:
    """Reject every group that contains a mutation with an unknown type or a null required column."""
    required_checks = (
        F.when(F.col("mutation") == kind, all_not_null(*columns))
        for kind, columns in _REQUIRED_COLUMNS.items()
    )
    is_invalid = ~F.coalesce(*required_checks, F.lit(False))
    invalid_df = mutations_df.filter(is_invalid)
    reason = F.when(is_invalid, "invalid_mutation").otherwise("invalid_group")
    rejected_df = semi_join(mutations_df, invalid_df, ["group_id"]).withColumn(
        "reason", reason
    )
    return ValidationResult(
        anti_join(mutations_df, invalid_df, ["group_id"]), rejected_df
    )


def resolve_live_cells(mutations_df: DataFrame) -> DataFrame:
    """Resolve valid mutations to the latest write for each cell, excluding deleted cells.

    A cell's latest write is kept if it follows the latest delete of its column, family and row.
    Mutations are not replayed sequentially, so a hot row key need not be processed by a single task.
    """
    writes_df = distinct_by(
        mutations_df.filter(F.col("mutation") == _SET_CELL), CELL_KEY, ["mutation_id"]
    )
    for kind, key_cols in _DELETE_KEYS.items():
        deletes_df = mutations_df.filter(F.col("mutation") == kind)
        latest_deletes_df = deletes_df.groupBy(*key_cols).agg(
            F.max("mutation_id").alias("_deleted")
        )
        is_live = F.col("_deleted").isNull() | (
            F.col("mutation_id") > F.col("_deleted")
        )
        writes_df = (
            join_by_key(writes_df, latest_deletes_df, key_cols, "left")
            .filter(is_live)
            .drop("_deleted")
        )
    return writes_df


def get_latest_versions(cells_df: DataFrame) -> DataFrame:
    """Return the number of ``versions`` and the latest timestamp and value for each column key."""
    return cells_df.groupBy(*COLUMN_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("cell_time").alias("cell_time"),
        F.max_by("cell_value", "cell_time").alias("cell_value"),
    )


def pivot_to_entities(
    cells_df: DataFrame, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Pivot cells to one row per ``row_key`` with the latest value of each requested column.

    ``columns`` maps output column names to (family, qualifier) pairs.
    """

    def get_latest_value(family: str, qualifier: str) -> Column:
        matches_column = (F.col("column_family") == family) & (
            F.col("qualifier") == qualifier
        )
        return F.max_by("cell_value", F.when(matches_column, F.col("cell_time")))

    return cells_df.groupBy("row_key").agg(
        *(get_latest_value(*column).alias(name) for name, column in columns.items())
    )


class CellTable:
    """A wide-column table stored at ``path``. Only one job may write at a time, in commit order.

    Mutations are appended as one atomic load, so the write cost is proportional to the size of the change.
    Only :meth:`compact` rewrites the table, keeping the live cells and range-partitioning them by key.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = FolderTable(spark, path)

    def apply(self, mutations_df: DataFrame, load_id: str) -> DataFrame:
        """Apply the valid groups, unless ``load_id`` was already applied, and return the rejected mutations."""
        valid_df, rejected_df = validate_mutation_groups(mutations_df)
        changes_df = valid_df.select("mutation_id", "mutation", *CELL_KEY, "cell_value")
        self._table.append_once(
            (
                changes_df.sortWithinPartitions("row_key")
                if self._table.exists()
                else _compact_mutations(changes_df)
            ),
            load_id,
        )
        return rejected_df

    def compact(self) -> None:
        """Compact all loads into one, reusing the latest load ID so a streaming retry of that load is skipped."""
        if len(load_ids := self._table.loads()) > 1:
            self._table.replace(_compact_mutations(self._table.read()), load_ids[-1])

    def scan(
        self,
        start: str | None = None,
        stop: str | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the cells that have a row key in ``[start, stop)`` and match the optional ``where`` filter.

        Row keys are compared in UTF-8 byte order.
        """
        mutations_df = self._table.read()
        if start is not None:
            mutations_df = mutations_df.filter(F.col("row_key") >= start)
        if stop is not None:
            mutations_df = mutations_df.filter(F.col("row_key") < stop)
        cells_df = (
            mutations_df
            if len(self._table.loads()) == 1
            else resolve_live_cells(mutations_df)
        )
        return cells_df.select(*CELL_KEY, "cell_value").filter(
            F.lit(True) if where is None else where
        )


def _compact_mutations(mutations_df: DataFrame) -> DataFrame:
    return (
        resolve_live_cells(mutations_df)
        .repartitionByRange(*CELL_KEY)
        .sortWithinPartitions(*CELL_KEY)
    )
