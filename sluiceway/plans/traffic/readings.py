"""Field layout and parsing of traffic sensor records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.times import parse_time
from sluiceway.operators.rows import parse_delimited

# Zero-based positions of the comma-separated fields. Lanes 1 to 8 follow, with five fields each.
TIME = 0
STATION = 1
FREEWAY = 2
DIRECTION = 3
STATION_TYPE = 4
TOTAL_FLOW = 7
MEAN_SPEED = 9
LANES = range(1, 9)
FULL_LINE_FIELDS = 48
TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"

FieldReader = Callable[[Column], Column]


def get_lane_field_positions(lane: int) -> tuple[int, int, int]:
    """Return the positions of a lane's flow, occupancy and speed fields."""
    return 6 + 5 * lane, 7 + 5 * lane, 8 + 5 * lane


def make_field_reader(position: int) -> FieldReader:
    """Return a reader that extracts the field at ``position`` as a string."""
    return lambda fields: F.get(fields, position)


def parse_readings(
    lines: DataFrame,
    readers: Mapping[str, FieldReader],
    required_cols: Sequence[str],
    min_fields: int = 0,
) -> DataFrame:
    """Parse sensor lines into a ``time`` column and one column per entry in ``readers``.

    Lines are dropped if ``time`` or any of ``required_cols`` is invalid, or if they have fewer than
    ``min_fields`` fields. Trailing empty fields don't count toward ``min_fields``.
    """

    def parse_event_time(fields: Column) -> Column:
        return F.when(
            F.size(fields) >= min_fields, parse_time(F.get(fields, TIME), TIME_FORMAT)
        )

    trimmed_line = F.rtrim("line", F.lit(","))
    readings = parse_delimited(
        lines,
        trimmed_line,
        {"time": parse_event_time, **readers},
        ["time", *required_cols],
    )
    return readings.filter("parsed").drop("parsed", "line")
