"""Tests for parsing a line as a single JSON object. The line with the spoofed end marker is synthetic."""

from sluiceway.functions.json_values import parse_object
from tests.comparison import assert_rows_equal


def test_rejects_spoofed_end_marker_and_allows_duplicate_nested_keys(spark):
    lines = spark.createDataFrame(
        [('{"a":1},{"end of line":1}]} junk',), ('{"a":{"k":1,"k":2}}',)], "line string"
    )
    assert_rows_equal(
        lines.select(parse_object("line", ["a"])["a"].cast("string")),
        [(None,), ('{"k":2}',)],
    )
