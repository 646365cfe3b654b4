"""Split text into lines and words, and format values as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column

LINE_ENDING = r"\r\n|\r|\n"
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def letter_words(text: ColumnOrName) -> Column:
    """Extract words made of consecutive Unicode letters."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def ascii_words(text: ColumnOrName) -> Column:
    """Extract words made of consecutive ASCII letters and apostrophes."""
    return F.regexp_extract_all(text, F.lit(r"[A-Za-z']+"), 0)


def index_terms(text: ColumnOrName) -> Column:
    """Extract lowercased terms made of consecutive ASCII letters, digits and underscores.

    Non-ASCII characters are replaced with spaces first, since some of them lowercase to ASCII letters.
    """
    ascii_only = F.regexp_replace(text, r"[^\x00-\x7F]+", " ")
    return F.regexp_extract_all(F.lower(ascii_only), F.lit(r"\w+"), 0)


def hashtags(text: ColumnOrName) -> Column:
    """Extract hashtags: the text after each ``#`` up to the next ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"#(\S+)"), 1)


def lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF, CR or CRLF. The final line ending is optional; empty text yields no lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)([^\r\n]*)(?:{LINE_ENDING}|\z)"), 1
    )


def split_into_chunks(text: ColumnOrName, size: int) -> Column:
    """Split text into chunks of ``size`` code points in a single pass. The last chunk may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}+"), 0)


def trim_spaces_and_controls(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and control characters (U+0000 through U+0020)."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def string_hash(text: ColumnOrName) -> Column:
    """Compute the JVM's 32-bit string hash (``h = 31 * h + unit`` over UTF-16 code units), preserving nulls."""
    hashed = F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast(
        "int"
    )
    return F.when(as_column(text).isNotNull(), hashed)


def printed(value: ColumnOrName) -> Column:
    """Cast a value to a string, rendering nulls as ``null``."""
    return F.coalesce(as_column(value).cast("string"), F.lit("null"))


def format_delimited(*values: ColumnOrName, delimiter: str = ",") -> Column:
    """Format several values, such as a key and its value, as a delimited string."""
    return F.concat_ws(delimiter, *map(printed, values))


def printed_members(values: ColumnOrName, delimiter: str = ",") -> Column:
    """Format the elements of an array as a delimited string."""
    return F.array_join(as_column(values).cast("array<string>"), delimiter, "null")


def format_labelled_fields(*names: str) -> Column:
    """Format columns as ``name: value, name: value``."""
    return F.concat_ws(
        ", ", *(F.concat(F.lit(f"{name}: "), printed(name)) for name in names)
    )
