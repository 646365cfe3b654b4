import re

import pytest
from pyspark.sql import functions as F

from sluiceway.functions.regex import Pattern, replace_all, replace_first, split
from sluiceway.operators.patterns import extract_all_groups, extract_groups
from tests.comparison import assert_rows_equal, collect_rows

TEXTS = ["", "abc", "aab\nab", "xx yy", "b$1\\", "\U0001f600a"]


def texts(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_group_parsing_skips_escapes_character_classes_and_lookarounds():
    pattern = Pattern(r"\((a)[(\]][^](](?:x)(?<=y)(?<!z)\Q(\E(?<last>b)")
    assert pattern.group_names == [None, "last"] and pattern.group_number("last") == 2
    for unknown_group in (3, "other"):
        with pytest.raises(ValueError, match="no group"):
            pattern.group_number(unknown_group)


def test_distinguishes_empty_group_from_unmatched_group(spark):
    actual = extract_all_groups(
        texts(spark, "a", "a=", "- a=1 a=2", "b", None),
        "text",
        Pattern(r"a(?:=(\d*))?"),
    )
    assert_rows_equal(
        actual.select("groups"), [(["a", None],), (["a=", ""],), (["a=1", "1"],)]
    )


def test_full_match_rejects_surrounding_characters(spark):
    pattern = Pattern("(?<key>a|ab)(c)?", whole=True)
    actual = extract_groups(
        texts(spark, "ab", "abc", "ab\n", " ab"),
        "text",
        pattern,
        {"key": "key", "value": 2},
    )
    assert_rows_equal(actual, [("ab", "ab", None), ("abc", "ab", "c")])


@pytest.mark.parametrize(
    "pattern", ["(a)", "(a*)", "(x*)", r"(\w)\1", "(b|y)+", r"()\Z", "(q)"]
)
def test_replace_first_matches_python_re(spark, pattern):
    java_pattern = pattern.replace(r"\Z", r"\z")
    actual = texts(spark, *TEXTS).select(
        "text", replace_first("text", java_pattern, "<$1>")
    )
    assert_rows_equal(
        actual, [(text, re.sub(pattern, r"<\1>", text, count=1)) for text in TEXTS]
    )


def test_replace_all_by_group_name(spark):
    assert collect_rows(
        texts(spark, "a1b22").select(replace_all("text", r"(?<n>\d+)", "[${n}]"))
    ) == [("a[1]b[22]",)]


def test_split_drops_trailing_empty_strings(spark):
    actual = texts(spark, "", ",,", ",a,,b,,", None).select(
        split("text", ","), split(F.col("text"), ",", True)
    )
    assert_rows_equal(
        actual, [([], [""]), ([], []), (["a", "b"], ["", "a", "", "b"]), (None, None)]
    )
