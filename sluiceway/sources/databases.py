"""Relational database access through Spark's JDBC source or any Python DB-API module.

JDBC is faster for transferring whole tables. DB-API adds features that Spark's source lacks: custom
SQL statements, bind parameters, and writes that are idempotent across task retries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.arrow_rows import iter_tuples
from sluiceway.functions.columns import exact_column
from sluiceway.operators.rows import repartition_work_items
from sluiceway.operators.user_code import Schema, flat_map_rows

ConnectionFactory = Callable[[], Any]

BATCH_ROWS = 1_000
LEDGER_TABLE = "sluiceway_loads"


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    connections: int = 8,
    batch_size: int = BATCH_ROWS,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Insert rows into a table, creating it if needed. Each task writes in a single transaction."""
    options = {
        "batchsize": str(batch_size),
        "numPartitions": str(connections),
        **(properties or {}),
    }
    df.write.jdbc(url, table, "append", options)


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    predicates: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the result of a query, with one connection per disjoint SQL condition in ``predicates``.

    Filters on the returned DataFrame are pushed down to the database.
    """
    options = {"fetchsize": str(BATCH_ROWS), **(properties or {})}
    return spark.read.jdbc(
        url,
        f"({query}) result",
        predicates=list(predicates) or None,
        properties=options,
    )


def execute_for_rows(
    df: DataFrame,
    connect: ConnectionFactory,
    statement: str,
    connections: int = 8,
    batch_size: int = BATCH_ROWS,
) -> int:
    """Execute a statement once per row, binding the row's columns as parameters, and return the row count.

    Each task commits its rows together with an idempotency key in a ledger table. A task retried
    after its commit finds the key and skips the write, so every row is applied exactly once.
    """
    with closing(connect()) as connection:
        connection.cursor().execute(
            f"CREATE TABLE IF NOT EXISTS {LEDGER_TABLE} (mark VARCHAR(64) PRIMARY KEY)"
        )
        connection.commit()
    load_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idempotency_key = f"{load_id}-{TaskContext.get().partitionId()}"
        row_count = execute_once(
            connect,
            idempotency_key,
            statement,
            batched(iter_tuples(batches), batch_size),
        )
        yield pa.record_batch({"rows": [row_count]})

    # Hash partitioning gives a retried task the same rows; including the source partition ID spreads duplicates.
    partition_id = F.pmod(
        F.hash(*map(exact_column, df.columns), F.spark_partition_id()),
        F.lit(connections),
    )
    counts_df = df.repartitionById(connections, partition_id).mapInArrow(
        write_partition, "rows long"
    )
    return counts_df.agg(F.zeroifnull(F.sum("rows"))).first()[0]


def execute_once(
    connect: ConnectionFactory,
    idempotency_key: str,
    statement: str,
    batches: Iterator[Sequence[tuple]],
) -> int:
    """Execute all parameter batches in one transaction, unless ``idempotency_key`` is already in the ledger."""
    row_count = 0
    with closing(connect()) as connection:
        cursor = connection.cursor()
        cursor.execute(f"SELECT 1 FROM {LEDGER_TABLE} WHERE mark = '{idempotency_key}'")
        if cursor.fetchall():
            return sum(map(len, batches))
        cursor.execute(f"INSERT INTO {LEDGER_TABLE} VALUES ('{idempotency_key}')")
        for batch in batches:
            cursor.executemany(statement, batch)
            row_count += len(batch)
        connection.commit()
    return row_count


def query_for_rows(
    params_df: DataFrame,
    connect: ConnectionFactory,
    query: str,
    schema: Schema,
    connections: int = 8,
) -> DataFrame:
    """Run a query once per row of ``params_df``, in parallel, and return all result rows.

    To read a large table, pass disjoint key ranges as the parameters.
    """

    def fetch_rows(params: dict[str, Any], connection: Any) -> Iterator[tuple]:
        cursor = connection.cursor()
        cursor.execute(query, tuple(params.values()))
        while batch := cursor.fetchmany(BATCH_ROWS):
            yield from batch

    partitioned_df = repartition_work_items(params_df, connections)
    return flat_map_rows(
        partitioned_df,
        fetch_rows,
        schema,
        connect,
        lambda connection: connection.close(),
    )
