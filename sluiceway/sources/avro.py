"""Read and write Avro container files."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.paths import SharedPath

# The class ships with Spark; the short name "avro" needs an extra package.
_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
_METADATA_FILE = "_user_metadata.json"


def write_avro(
    df: DataFrame,
    path: str,
    codec: str = "deflate",
    metadata: Mapping[str, str | int] | None = None,
    writer_schema: Mapping[str, Any] | None = None,
) -> None:
    """Atomically write a new folder of Avro files, storing ``metadata`` in a JSON sidecar file."""
    target = SharedPath(df.sparkSession, path)
    options = {"compression": codec} | (
        {"avroSchema": json.dumps(writer_schema)} if writer_schema else {}
    )
    with target.parent.staging() as staging:
        df.write.format(_FORMAT).options(**options).save(str(staging))
        (staging / _METADATA_FILE).write(json.dumps(dict(metadata or {})))
        staging.move_to(target)


def read_avro(
    spark: SparkSession, pattern: str, reader_schema: Mapping[str, Any] | None = None
) -> DataFrame:
    """Read Avro files. A ``reader_schema`` may drop fields, widen their types or add fields with defaults."""
    options = {"avroSchema": json.dumps(reader_schema)} if reader_schema else {}
    return spark.read.format(_FORMAT).options(**options).load(pattern)


def read_avro_metadata(spark: SparkSession, path: str) -> dict[str, str | int]:
    """Read the sidecar metadata written by :func:`write_avro`."""
    return json.loads((SharedPath(spark, path) / _METADATA_FILE).read_text())
