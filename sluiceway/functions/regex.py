"""Additional regex functions composed from Spark's built-ins. Patterns use Java syntax."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.columns import ColumnOrName, as_column

Group = int | str

# Matches quoted literals, escapes, character class brackets and the start of named and numbered groups.
_SYNTAX_TOKEN_PATTERN = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?|\]|\(\?<(?P<name>[A-Za-z]\w*)>|\((?!\?)", re.DOTALL
)


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not ignore a trailing line break."""
    return Pattern(pattern, whole=True).test(text)


@dataclass(frozen=True)
class Pattern:
    """A regular expression that matches the entire string if ``whole`` is set, or else finds the leftmost match."""

    source: str
    whole: bool = False

    @property
    def _regex(self) -> str:
        return rf"\A(?:{self.source})\z" if self.whole else self.source

    @property
    def group_names(self) -> list[str | None]:
        """The capturing group names in order, with None for unnamed groups."""
        names, class_depth = [], 0
        for token in _SYNTAX_TOKEN_PATTERN.finditer(self.source):
            if token[0].startswith("["):
                class_depth += 1
            elif token[0] == "]":
                class_depth = max(class_depth - 1, 0)
            elif token[0].startswith("(") and not class_depth:
                names.append(token["name"])
        return names

    def group_number(self, group: Group) -> int:
        """Resolve a group's name or number; 0 is the whole match."""
        names = self.group_names
        if isinstance(group, str) and group in names:
            return names.index(group) + 1
        if isinstance(group, int) and 0 <= group <= len(names):
            return group
        raise ValueError(f"pattern {self.source!r} has no group {group!r}")

    def test(self, text: ColumnOrName) -> Column:
        """Check whether the text matches."""
        return as_column(text).rlike(self._regex)

    def extract(self, text: ColumnOrName, group: Group = 0) -> Column:
        """Extract a group; return null if there is no match or the group did not participate in it.

        Spark returns an empty string for both empty and unmatched groups. A backreference
        distinguishes them, since it can only succeed if its group participated in the match.
        """
        number = self.group_number(group)
        group_matched_regex = (
            rf"\A(?>(?s:.*?)(?:{self._regex}))\{number}" if number else self._regex
        )
        extracted = F.nullif(F.regexp_extract(text, self._regex, number), F.lit(""))
        return F.coalesce(
            extracted, F.when(as_column(text).rlike(group_matched_regex), "")
        )


def replace_all(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace every match. The replacement may refer to groups as ``$1`` or ``${name}``."""
    return F.regexp_replace(text, pattern, replacement)


def replace_first(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace only the leftmost match, preserving the pattern's group numbering.

    The rest of the string is captured and appended to the replacement. The lookahead prevents a
    pattern that can match the empty string from matching again at the end of the input.
    """
    first_match_regex = rf"(?:{pattern})(?!(?<=[\s\S])\G)(?<untouchedRest>[\s\S]*)"
    return F.regexp_replace(text, first_match_regex, replacement + "${untouchedRest}")


def split(text: ColumnOrName, pattern: str, keep_empty: bool = False) -> Column:
    """Split on every match, dropping empty strings.

    ``keep_empty`` retains leading and interior empty strings. Trailing ones are still dropped,
    except that empty input yields a single empty string.
    """
    parts = F.split(text, pattern)
    if not keep_empty:
        return F.array_remove(parts, "")
    last_non_empty = F.array_max(
        F.transform(
            parts, lambda part, index: F.when(part != "", index + 1).otherwise(0)
        )
    )
    return F.when(as_column(text) == "", F.array(F.lit(""))).otherwise(
        F.slice(parts, 1, last_non_empty)
    )
