"""Parse and serialize JSON lines, and enforce a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from sluiceway.functions.columns import all_of, exact_column
from sluiceway.functions.interchange import interchange_text
from sluiceway.functions.json_values import (
    has_required_fields,
    json_record,
    parse_object,
)
from sluiceway.operators.rows import ValidationResult, validate_rows, with_computed


def parse_json(
    df: DataFrame, json_col: str, schema: StructType, quoted_numbers: bool = False
) -> ValidationResult:
    """Strictly parse ``json_col``, replacing it with the schema's fields in accepted rows.

    Field names must match exactly and extra fields are ignored. A row is rejected as ``malformed``
    if it isn't a single JSON object, as ``missing_required`` if a non-nullable field has no value,
    and as ``wrong_type`` if a value at any nesting level doesn't match its field's type.
    """
    raw_fields = F.col("_members")
    parsed_df = with_computed(df, "_members", parse_object(json_col, schema.names))
    typed_df = with_computed(
        parsed_df, "_record", json_record(raw_fields, schema, quoted_numbers)
    )
    rejection_rules = {
        "malformed": raw_fields.isNull(),
        "missing_required": ~has_required_fields(raw_fields, schema),
        "wrong_type": F.col("_record").isNull(),
    }
    accepted_df, rejected_df = validate_rows(typed_df, rejection_rules)
    other_cols = [exact_column(name) for name in df.columns if name != json_col]
    return ValidationResult(
        accepted_df.select(*other_cols, "_record.*"),
        rejected_df.drop("_members", "_record"),
    )


def as_json(columns: Sequence[str]) -> Column:
    """Serialize columns as a single-line JSON object, omitting null fields."""
    return F.to_json(
        F.struct(*map(exact_column, columns)), {"ignoreNullFields": "true"}
    )


def to_interchange_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``line`` in the warehouse interchange format, based on its schema."""
    record = F.struct(*map(exact_column, df.columns))
    return df.select(interchange_text(record, df.schema).alias("line"))


def conform_to_schema(df: DataFrame, schema: StructType) -> ValidationResult:
    """Conform a DataFrame to ``schema``, matching columns by name.

    Rows with a null in a non-nullable field, at any nesting level, are rejected as ``missing_required``.
    """
    is_valid = all_of(
        _satisfies_nullability(exact_column(field.name), field.dataType, field.nullable)
        for field in schema
    )
    return validate_rows(df.to(schema.toNullable()), {"missing_required": ~is_valid})


def _satisfies_nullability(
    value: Column, data_type: DataType, nullable: bool
) -> Column:
    if isinstance(data_type, StructType):
        children_valid = all_of(
            _satisfies_nullability(value[field.name], field.dataType, field.nullable)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        children_valid = F.forall(
            value,
            lambda item: _satisfies_nullability(
                item, data_type.elementType, data_type.containsNull
            ),
        )
    else:
        children_valid = F.lit(True)
    return F.when(value.isNull(), nullable).otherwise(children_valid)
