"""A keyed entity store backed by Spark tables.

An entity has a key (namespace, kind, optional ancestor and name) and a struct of ``properties``.
Each kind in a namespace has its own table. Writes only append deltas, so their cost scales with the
size of the change rather than the store. Deltas are merged on read until the table is compacted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import (
    ColumnOrName,
    as_column,
    value_or_raise,
    sort_key,
)
from sluiceway.operators.aggregates import distinct_by
from sluiceway.operators.joins import anti_join
from sluiceway.sources.tables import FolderTable

ENTITY_KEY = ["ancestor", "key_name"]


def incomplete_key(key_name: ColumnOrName) -> Column:
    """Return a boolean column that is true where the key name is null or empty."""
    return F.coalesce(as_column(key_name).cast("string"), F.lit("")) == ""


class EntityStore:
    """The entities of one namespace and kind in the store at ``path``. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, namespace: str, kind: str
    ) -> None:
        if not kind:
            raise ValueError("entities need a kind")
        self._namespace, self._kind = namespace, kind
        self._table = FolderTable(
            spark, f"{path}/namespace-{quote(namespace, '')}/kind-{quote(kind, '')}"
        )

    def query(
        self, condition: Column | None = None, ancestor: str | None = None
    ) -> DataFrame:
        """Return the current entities, optionally filtered by ``condition`` and to descendants of ``ancestor``.

        An ancestor is a path such as ``shop/order``. The result has the columns ``namespace``,
        ``kind``, ``ancestor``, ``key_name`` and ``properties``.
        """
        df = self._current()
        if ancestor is not None:
            df = df.filter(
                (F.col("ancestor") == ancestor)
                | F.col("ancestor").startswith(f"{ancestor}/")
            )
        scope_cols = F.lit(self._namespace).alias("namespace"), F.lit(self._kind).alias(
            "kind"
        )
        return df.select(*scope_cols, *ENTITY_KEY, "properties").filter(
            F.lit(True) if condition is None else condition
        )

    def upsert(
        self,
        df: DataFrame,
        key_name: ColumnOrName,
        properties: Sequence[ColumnOrName],
        order_by: Sequence[ColumnOrName] = (),
        ancestor: Column | None = None,
        unique_keys: bool = False,
    ) -> None:
        """Insert each row as an entity, fully replacing any existing entity with the same key.

        Rows are deduplicated by key, keeping the last according to ``order_by``. If keys are already unique,
        set ``unique_keys`` to skip that shuffle. An incomplete key fails the job.
        """
        order_cols = [sort_key(order_by).alias("_order")] if order_by else []
        changes_df = df.select(
            *_key(key_name, ancestor),
            F.struct(*properties).alias("properties"),
            *order_cols,
        )
        self._require_same_types(changes_df)
        deduped_df = (
            changes_df
            if unique_keys
            else distinct_by(changes_df, ENTITY_KEY, ["_order"] if order_by else [])
        )
        self._record(deduped_df.drop("_order"))

    def delete(
        self, df: DataFrame, key_name: ColumnOrName, ancestor: Column | None = None
    ) -> None:
        """Delete the entities whose keys appear in ``df``. Unknown and duplicate keys are allowed."""
        if self._table.exists():
            self._record(df.select(*_key(key_name, ancestor)).distinct())

    def delete_where(self, condition: Column) -> None:
        """Delete the entities that match ``condition``."""
        self.delete(self.query(condition), "key_name", F.col("ancestor"))

    def compact(self) -> None:
        """Merge all pending deltas into a new base load."""
        self._table.replace(self._current(), _format_load_name(0))

    def _record(self, changes_df: DataFrame) -> None:
        self._table.append_once(changes_df, _format_load_name(len(self._table.loads())))

    def _current(self) -> DataFrame:
        """Return the current snapshot by merging the latest change for each key into the base load.

        A row with null ``properties`` is a tombstone that marks a deletion.
        """
        load_dfs = [self._table.read([load_name]) for load_name in self._table.loads()]
        if not load_dfs:
            raise LookupError(
                f"no entities of kind {self._kind!r} in namespace {self._namespace!r}"
            )
        if len(load_dfs) == 1:
            return load_dfs[0]
        changes_df = _union_entities(
            [
                df.withColumn("_write", F.lit(index))
                for index, df in enumerate(load_dfs[1:])
            ]
        )
        latest_df = distinct_by(changes_df, ENTITY_KEY, ["_write"]).drop("_write")
        return _union_entities(
            [anti_join(load_dfs[0], changes_df, ENTITY_KEY), latest_df]
        ).filter(F.col("properties").isNotNull())

    def _require_same_types(self, changes_df: DataFrame) -> None:
        stored_types = (
            dict(self._current().select("properties.*").dtypes)
            if self._table.exists()
            else {}
        )
        for name, incoming_type in changes_df.select("properties.*").dtypes:
            if stored_types.get(name, incoming_type) != incoming_type:
                raise TypeError(
                    f"property {name!r} is stored as {stored_types[name]}, not {incoming_type}"
                )


def _key(key_name: ColumnOrName, ancestor: Column | None) -> list[Column]:
    name_col = value_or_raise(
        as_column(key_name).cast("string"),
        ~incomplete_key(key_name),
        "incomplete entity key",
    )
    ancestor_col = F.lit(None) if ancestor is None else ancestor
    return [ancestor_col.cast("string").alias("ancestor"), name_col.alias("key_name")]


def _format_load_name(sequence_number: int) -> str:
    return f"write-{sequence_number:09d}"


def _union_entities(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by name, allowing missing columns because entities of one kind may have different properties."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
