"""Read key-value files using any Hadoop input format."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_FILES = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"

# The Hadoop Writable class for each Spark SQL type.
_WRITABLES = {
    "boolean": "org.apache.hadoop.io.BooleanWritable",
    "int": "org.apache.hadoop.io.IntWritable",
    "bigint": "org.apache.hadoop.io.LongWritable",
    "float": "org.apache.hadoop.io.FloatWritable",
    "double": "org.apache.hadoop.io.DoubleWritable",
    "string": "org.apache.hadoop.io.Text",
    "binary": "org.apache.hadoop.io.BytesWritable",
}


@dataclass(frozen=True)
class InputFormat:
    """A Hadoop input format's class name, Spark key and value types, and configuration."""

    class_name: str
    key_type: str
    value_type: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unsupported_types := {self.key_type, self.value_type} - set(_WRITABLES):
            raise ValueError(
                f"types must be among {sorted(_WRITABLES)}, got {sorted(unsupported_types)}"
            )


def read_pairs(
    spark: SparkSession,
    pattern: str,
    input_format: InputFormat,
    transform_key: Callable[[Column], Column] = lambda key: key,
    transform_value: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Read key-value pairs using the format's input splits and transform them into ``record_key`` and ``record_value``.

    Input formats are only available through the RDD API, so the pairs are immediately converted to a DataFrame.
    """
    writables = _WRITABLES[input_format.key_type], _WRITABLES[input_format.value_type]
    pair_rdd = spark.sparkContext.newAPIHadoopFile(
        pattern, input_format.class_name, *writables, conf=dict(input_format.settings)
    )
    schema = f"key {input_format.key_type}, value {input_format.value_type}"
    return spark.createDataFrame(pair_rdd, schema, verifySchema=False).select(
        transform_key(F.col("key")).alias("record_key"),
        transform_value(F.col("value")).alias("record_value"),
    )
