"""The loosely typed JSON interchange format that data warehouses use for rows.

Integers are encoded as decimal strings to avoid precision loss, bytes as base64, and dates and
timestamps as strings in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sluiceway.functions.times import to_local_time

# Maps each supported scalar field type to its Spark type.
_FIELD_TYPES = {
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "TIME": StringType(),
}


def build_schema(fields: Sequence[Mapping[str, Any]]) -> StructType:
    """Build a Spark schema from fields with ``name``, ``type``, optional ``mode`` and, for a RECORD, ``fields``.

    The mode is NULLABLE, REQUIRED, or REPEATED (an array of non-null elements).
    """
    schema = StructType()
    for field in fields:
        type_name = field["type"].upper()
        mode = field.get("mode", "NULLABLE").upper()
        base_type = (
            build_schema(field["fields"])
            if type_name == "RECORD"
            else _FIELD_TYPES[type_name]
        )
        schema.add(
            field["name"],
            ArrayType(base_type, False) if mode == "REPEATED" else base_type,
            mode != "REQUIRED",
        )
    return schema


def to_interchange_value(value: Column, data_type: DataType) -> Column:
    """Recursively convert a value to the interchange format."""
    match data_type:
        case StructType():
            fields = (
                to_interchange_value(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value,
                lambda element: to_interchange_value(element, data_type.elementType),
            )
        case MapType():
            return F.transform_values(
                value,
                lambda _, map_value: to_interchange_value(
                    map_value, data_type.valueType
                ),
            )
        case StringType() | BooleanType() | DoubleType() | FloatType():
            return value
        case BinaryType():
            return F.replace(F.base64(value), F.lit("\r\n"))
        case TimestampType():
            return F.concat(to_local_time(value).cast("string"), F.lit(" UTC"))
    return value.cast("string")


def interchange_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value in the interchange format: JSON without null fields if nested, otherwise a plain string."""
    converted = to_interchange_value(value, data_type)
    if is_nested(data_type):
        return F.to_json(converted, {"ignoreNullFields": "true"})
    return converted.cast("string")


def is_nested(data_type: DataType) -> bool:
    """Check whether the type is a struct, array or map."""
    return isinstance(data_type, (StructType, ArrayType, MapType))
