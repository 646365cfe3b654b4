"""Reading and writing XML files with one element per row under a single root element."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from sluiceway.functions.columns import all_of, exact_column
from sluiceway.operators.assertions import assert_empty
from sluiceway.operators.rows import validate_rows
from sluiceway.operators.user_code import Schema, flat_map_rows
from sluiceway.sources.compression import Compression, open_decompressed
from sluiceway.sources.paths import list_files, resolve_arrow_file_system

# XML files are not splittable, so limit their size to allow parallel reads.
_RECORDS_PER_FILE = 1_000_000
_FORBIDDEN_IN_XML_1_0 = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"


def write_xml(
    df: DataFrame, output_dir: str, root_tag: str, row_tag: str, charset: str = "UTF-8"
) -> DataFrame:
    """Write well-formed XML files to a new directory, omitting elements for null values.

    Returns the rows rejected for containing characters that are invalid in XML 1.0.
    """
    is_valid = all_of(
        _is_valid_xml_value(exact_column(field.name), field.dataType)
        for field in df.schema
    )
    valid_df, rejected_df = validate_rows(df, {"forbidden_character": ~is_valid})
    declaration = f'version="1.0" encoding="{charset}"'
    options = {
        "rootTag": root_tag,
        "rowTag": row_tag,
        "encoding": charset,
        "declaration": declaration,
        "indent": "",
    }
    valid_df.write.format("xml").options(
        **options, maxRecordsPerFile=_RECORDS_PER_FILE
    ).save(output_dir)
    return rejected_df


def read_xml(
    spark: SparkSession,
    pattern: str,
    root_tag: str,
    row_tag: str,
    schema: Schema,
    charset: str = "UTF-8",
) -> DataFrame:
    """Read XML with the given schema, preserving empty strings and surrounding whitespace.

    An unexpected root tag or a malformed record fails the job.
    """

    def find_root_mismatch(file: dict, _: None) -> Iterator[tuple[str, str]]:
        file_system, path = resolve_arrow_file_system(file["path"])
        with file_system.open_input_file(path) as stream:
            _, element = next(
                iterparse(
                    open_decompressed(stream, Compression.AUTO.of_file(path)), ["start"]
                )
            )
        if element.tag.rpartition("}")[2] != root_tag:
            yield file["path"], element.tag

    mismatched_df = flat_map_rows(
        list_files(spark, pattern), find_root_mismatch, "path string, root string"
    )
    assert_empty(mismatched_df, f"files lack the root element {root_tag!r}")
    options = {
        "rowTag": row_tag,
        "encoding": charset,
        "ignoreSurroundingSpaces": "false",
        "mode": "FAILFAST",
    }
    return spark.read.format("xml").options(**options).schema(schema).load(pattern)


def _is_valid_xml_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return value.isNull() | ~value.rlike(_FORBIDDEN_IN_XML_1_0)
        case ArrayType():
            return value.isNull() | F.forall(
                value, lambda item: _is_valid_xml_value(item, data_type.elementType)
            )
        case StructType():
            return all_of(
                _is_valid_xml_value(value[field.name], field.dataType)
                for field in data_type
            )
    return F.lit(True)
