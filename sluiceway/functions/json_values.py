"""Strict, type-checked JSON parsing.

``from_json`` alone is too permissive for a load job: it ignores trailing content and coerces numbers
to strings. This module first parses fields as variants, which preserve their JSON type.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from sluiceway.functions.columns import ColumnOrName, all_of, let
from sluiceway.functions.numbers import JSON_NUMBER, PLAIN_INTEGER, parse_number
from sluiceway.session import apply_default_settings

_END_SENTINEL = f"end of line {secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_object(line: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants; return null unless the line is exactly one JSON object.

    The line is parsed as the first element of an array, followed by a sentinel. The sentinel is the
    second element only if nothing but whitespace follows the object. It is random, so input cannot
    spoof it. For duplicate keys the last value wins, unless the session is configured to reject them.
    """
    apply_default_settings(
        SparkSession.active(), {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    item_schema = StructType(
        [StructField(name, VariantType()) for name in [*field_names, _END_SENTINEL]]
    )
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("error", StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit('{"items":['), line, F.lit(f',{{"{_END_SENTINEL}":1}}]}}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(result: Column) -> Column:
        items = result["items"]
        is_well_formed = (
            result["error"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_END_SENTINEL].isNotNull()
        )
        return F.when(is_well_formed, F.get(items, 0))

    return let(parsed, extract_object)


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_boolean(value: Column) -> Column:
    """Return the value of an unquoted JSON boolean, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_integer(
    value: Column, data_type: DataType | str, quoted_pattern: str | None = None
) -> Column:
    """Cast a JSON integer, or a string matching ``quoted_pattern``; return null if invalid or out of range."""
    unquoted = F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    if quoted_pattern is None:
        return unquoted
    return F.coalesce(
        unquoted, parse_number(json_string(value), quoted_pattern, data_type)
    )


def json_number(
    value: Column, data_type: DataType | str, quoted: bool = False
) -> Column:
    """Cast a JSON number, also accepting numeric strings if ``quoted`` is set; return null for anything else."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    unquoted = F.when(is_number, value.cast("string").try_cast(data_type))
    return (
        F.coalesce(unquoted, parse_number(json_string(value), JSON_NUMBER, data_type))
        if quoted
        else unquoted
    )


def json_items(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return value.try_cast("array<variant>")


def has_required_fields(variants: Column, schema: StructType) -> Column:
    """Check whether every non-nullable field has a value."""
    return all_of(
        ~is_missing(variants[field.name]) for field in schema if not field.nullable
    )


def json_record(
    variants: Column, schema: StructType, quoted_numbers: bool = False
) -> Column:
    """Convert variants to a struct by field name; return null if any value violates the schema."""

    def validate_record(record: Column) -> Column:
        checks = (
            _is_valid_value(variants[field.name], record[field.name], field.nullable)
            for field in schema
        )
        return F.when(variants.isNotNull() & all_of(checks), record)

    values = (
        json_value(variants[field.name], field.dataType, quoted_numbers).alias(
            field.name
        )
        for field in schema
    )
    return let(F.struct(*values), validate_record)


def _json_list(items: Column, data_type: ArrayType, quoted_numbers: bool) -> Column:
    def validate_array(values: Column) -> Column:
        checks = F.zip_with(
            items,
            values,
            lambda item, value: _is_valid_value(item, value, data_type.containsNull),
        )
        return F.when(~F.array_contains(checks, False), values)

    return let(
        F.transform(
            items, lambda item: json_value(item, data_type.elementType, quoted_numbers)
        ),
        validate_array,
    )


def _is_valid_value(variant: Column, value: Column, nullable: bool) -> Column:
    return value.isNotNull() | is_missing(variant) if nullable else value.isNotNull()


def json_value(
    value: Column, data_type: DataType, quoted_numbers: bool = False
) -> Column:
    """Convert a variant to ``data_type``; return null if it is missing or has a type mismatch at any depth."""
    match data_type:
        case StringType():
            return json_string(value)
        case BooleanType():
            return json_boolean(value)
        case IntegralType():
            return json_integer(
                value, data_type, PLAIN_INTEGER if quoted_numbers else None
            )
        case FractionalType():
            return json_number(value, data_type, quoted_numbers)
        case BinaryType():
            return F.try_to_binary(json_string(value), F.lit("base64"))
        case DateType() | TimestampType() | TimestampNTZType():
            return json_string(value).try_cast(data_type)
        case ArrayType():
            return let(
                json_items(value),
                lambda items: _json_list(items, data_type, quoted_numbers),
            )
        case StructType():
            variant_map = value.try_cast("map<string,variant>")
            return let(
                variant_map,
                lambda variants: json_record(variants, data_type, quoted_numbers),
            )
    raise TypeError(f"cannot read {data_type.simpleString()} from JSON")
