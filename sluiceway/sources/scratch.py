"""Scratch folders on shared storage that survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the cluster's ``spark.checkpoint.dir``, kept until the application ends.

    Only a session on a single machine may leave the setting out; it then uses the temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return str(
        SharedPath(spark, checkpoint_dir or tempfile.gettempdir()).temporary_folder(
            f"sluiceway-{purpose}"
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back to avoid recomputation."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
