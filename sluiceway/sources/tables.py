"""Warehouse table I/O with create and write dispositions.

A table is identified by its catalog name, such as ``sales.orders``, or by a path containing a slash.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.columns import value_or_raise, exact_column
from sluiceway.operators.metrics import Metrics, Report, counter
from sluiceway.operators.rows import repartition_small_input
from sluiceway.sources.paths import SharedPath
from sluiceway.sources.scratch import create_scratch_folder

MAX_DESTINATIONS = 10_000
_CONCURRENT_WRITES = 8
_GENERATION = re.compile(r"generation-\d{6}")


class CreateDisposition(StrEnum):
    """What to do if the target table is missing."""

    IF_NEEDED = "if-needed"
    NEVER = "never"


class WriteDisposition(StrEnum):
    """What to do with existing rows in the target table."""

    IF_EMPTY = "if-empty"
    APPEND = "append"
    TRUNCATE = "truncate"


class TableMissingError(LookupError):
    """The target table doesn't exist and the create disposition forbids creating it."""


class TableNotEmptyError(RuntimeError):
    """The target table has rows but the write disposition requires it to be empty."""


class CatalogTable:
    """A table in the session catalog, stored in any format the catalog supports."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._name = spark, name

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._spark.catalog.tableExists(self._name)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._spark.table(self._name)

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        location: str | None = None,
    ) -> None:
        """Append rows. A missing table is created with the given partition columns and location."""
        if self.exists():
            _align_columns(self.read(), df).write.insertInto(self._name)
            return
        # Rebalancing avoids small files and splits skewed partitions across several tasks.
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write
        writer.saveAsTable(
            self._name,
            partitionBy=list(partition_by),
            **({"path": location} if location else {}),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, creating it if needed."""
        if self.exists():
            _align_columns(self.read(), df).write.insertInto(self._name, overwrite=True)
        else:
            self.append(df)


class FolderTable:
    """A Parquet table laid out as ``<path>/generation-NNNNNN/<load>/``.

    Each write is staged and then committed with a single rename, so readers never see partial writes.
    An overwrite starts a new generation, which lets a job overwrite the table it is reading.
    Older generations remain available to active readers until the table's owner deletes them.
    Plain Parquet files and folders are supported as read-only tables.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._root.is_file() or bool(self._root.names())

    def loads(self) -> list[str]:
        """Return the sorted load IDs in the current generation."""
        return self._generation().names()

    def read(self, load_ids: Sequence[str] = ()) -> DataFrame:
        """Read the full table, or only the given loads."""
        generation = self._generation()
        if not generation.exists():
            return self._spark.read.parquet(str(self._root))
        folders = [f"{generation}/{load_id}" for load_id in load_ids] or [
            str(generation)
        ]
        return self._spark.read.option("recursiveFileLookup", True).parquet(*folders)

    def append(self, df: DataFrame) -> None:
        """Append rows, which must match the table's column names and types."""
        self.append_once(
            _align_columns(self.read(), df) if self.exists() else df, uuid.uuid4().hex
        )

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Append rows idempotently by ``load_id``. Return False if that load already exists."""
        target = self._generation() / load_id
        if target.exists():
            return False
        self._publish(df, "rows", target)
        return True

    def replace(self, df: DataFrame, load_id: str = "0") -> None:
        """Overwrite the table by writing a new generation."""
        self._publish(df, f"rows/{load_id}", self._generation(fresh=True))

    def _generation(self, fresh: bool = False) -> SharedPath:
        generations = [
            int(name[-6:]) for name in self._root.names() if _GENERATION.fullmatch(name)
        ]
        return (
            self._root
            / f"generation-{generations[-1] + fresh if generations else 1:06d}"
        )

    def _publish(self, df: DataFrame, staging_subdir: str, target: SharedPath) -> None:
        if self._root.is_file() or not all(
            map(_GENERATION.fullmatch, self._root.names())
        ):
            raise FileExistsError(
                f"{self._root} holds other files and cannot be written as a table"
            )
        with self._root.staging() as staging:
            df.write.parquet(f"{staging}/{staging_subdir}")
            (staging / "rows").move_to(target)


def _align_columns(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    if dict(source_df.dtypes) != dict(target_df.dtypes):
        raise TypeError(
            f"rows of {source_df.schema.simpleString()} don't fit {target_df.schema.simpleString()}"
        )
    return source_df.select(*map(exact_column, target_df.columns))


def open_table(spark: SparkSession, table: str) -> CatalogTable | FolderTable:
    """Return a table handle for a catalog name or a path."""
    return FolderTable(spark, table) if "/" in table else CatalogTable(spark, table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table with its current schema."""
    return open_table(spark, table).read()


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a directory that holds one ``<name>.parquet`` per table."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at the path given by :func:`get_table_path`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def load_repartitioned(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (default: all) with :func:`load`, repartitioned to use every core in CPU-heavy jobs."""
    return repartition_small_input(load(spark, data_dir, name).select(*columns or "*"))


def read_query(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run SQL with bound ``:parameters``, resolving each ``{name}`` placeholder from ``tables``."""
    table_dfs = {
        name: read_table(spark, table) for name, table in (tables or {}).items()
    }
    return spark.sql(sql, dict(parameters or {}), **table_dfs)


def write_table(
    df: DataFrame,
    table: str,
    write_disposition: WriteDisposition = WriteDisposition.IF_EMPTY,
    create_disposition: CreateDisposition = CreateDisposition.IF_NEEDED,
) -> None:
    """Write rows using the given dispositions. The table is unchanged if either rejects the write."""
    target = open_table(df.sparkSession, table)
    if not target.exists():
        if create_disposition == CreateDisposition.NEVER:
            raise TableMissingError(table)
    elif write_disposition == WriteDisposition.IF_EMPTY and not target.read().isEmpty():
        raise TableNotEmptyError(table)
    if write_disposition == WriteDisposition.TRUNCATE:
        target.replace(df)
    else:
        target.append(df)


def quarantine(rejected_df: DataFrame, table: str) -> Report:
    """Overwrite a quarantine table with this run's rejected rows and report the row count."""
    metrics = Metrics()
    write_table(
        metrics.watch(rejected_df, counter("rejected_rows")),
        table,
        WriteDisposition.TRUNCATE,
    )
    return metrics.report()


def write_destinations(
    df: DataFrame,
    destination: Column,
    get_table: Callable[[str], str],
    get_columns: Callable[[str], Sequence[str]],
    write_disposition: WriteDisposition = WriteDisposition.APPEND,
    max_destinations: int = MAX_DESTINATIONS,
) -> list[str]:
    """Route each row to the table for its ``destination``, selecting columns per destination.

    The input is materialized once in a staging table partitioned by destination, so each table
    write scans only its own partition. Returns the destinations that received rows.
    """
    spark = df.sparkSession
    checked_destination = value_or_raise(
        destination, destination.isNotNull(), "a row has no destination"
    )
    routed_df = df.withColumn("_destination", checked_destination).withColumn(
        "route", F.md5("_destination")
    )
    with SharedPath(
        spark, create_scratch_folder(spark, "destinations")
    ).staging() as staging:
        routed_df.hint("rebalance", "route").write.partitionBy("route").parquet(
            f"{staging}/rows"
        )
        staged_df = spark.read.schema(routed_df.schema).parquet(f"{staging}/rows")
        routes = dict(
            staged_df.select("_destination", "route")
            .distinct()
            .take(max_destinations + 1)
        )
        if len(routes) > max_destinations:
            raise ValueError(
                f"rows name more than {max_destinations} tables; partition one table instead"
            )

        def write_destination(name: str) -> None:
            partition_df = staged_df.filter(F.col("route") == routes[name])
            write_table(
                partition_df.select(*get_columns(name)),
                get_table(name),
                write_disposition,
            )

        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            list(pool.map(write_destination, routes))
    return sorted(routes)
