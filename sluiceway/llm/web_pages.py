"""Column expressions that extract text and metadata from raw HTML and URLs. Null inputs return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName

# Matches comments, code and boilerplate elements, all other tags, and character references.
# Every quantifier is possessive or stops at the end of the page, so matching takes linear time.
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*+>|\z)"
    r"|<[a-z/!?][^<>]*+>"
    r"|&#?\w{1,8};"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})\b"""
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)


def extract_visible_text(html: ColumnOrName) -> Column:
    """Strip markup, scripts, menus and footers from HTML. The result is meant for statistics, not for display."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")


def declared_language(html: ColumnOrName) -> Column:
    """Return the ``html`` tag's lowercase language code without its region, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))
