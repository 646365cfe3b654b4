"""Strict parsers for numeric strings.

A plain cast also accepts padding, exponents and literals such as ``NaN``. These parsers return null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sluiceway.functions.columns import ColumnOrName, as_column
from sluiceway.functions.regex import full_match

SIGNED_INTEGER = r"[+-]?[0-9]+"
PLAIN_INTEGER = r"-?[0-9]+"
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
SMALL_COUNT = r"[0-9]{1,9}"
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_number(text: ColumnOrName, pattern: str, data_type: DataType | str) -> Column:
    """Parse a number, returning null unless the text fully matches ``pattern`` and the value fits the type."""
    return F.when(full_match(text, pattern), as_column(text).try_cast(data_type))


def floor_to(value: Column, step: int, offset: int = 0) -> Column:
    """Round an integer down to the nearest ``offset + k * step``."""
    return value - F.pmod(value - offset, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))
