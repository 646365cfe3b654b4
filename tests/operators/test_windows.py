from datetime import date, datetime
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from sluiceway.functions.times import HOUR, MILLISECOND, MINUTE, SECOND
from sluiceway.operators import windows as W
from sluiceway.operators.aggregates import row_count, total
from sluiceway.operators.sessions import aggregate_sessions, merge_windows
from tests.comparison import assert_rows_equal, collect_rows

MS = MILLISECOND
ZONE = "America/Los_Angeles"


def make_timestamp_df(spark, *millis):
    return spark.createDataFrame([(ts,) for ts in millis], "at long").select(
        F.timestamp_millis("at").alias("time")
    )


def windows_to_millis(df):
    return df.select(F.unix_millis("window_start"), F.unix_millis("window_end"), "rows")


@pytest.mark.parametrize(
    ("size", "period", "offset"),
    [(10, 10, 0), (10, 10, 5), (10, 5, 0), (7, 5, 2), (3, 10, 9)],
)
def test_sliding_windows_match_brute_force_counts(spark, size, period, offset):
    times = [-11, -10, -1, 0, 1, 2, 5, 9, 10, 11, 100]
    counts = {
        start: sum(start <= ts < start + size for ts in times)
        for start in range(offset - 50, 150, period)
    }
    windows = W.sliding_windows(size * MS, period * MS, offset * MS)
    result_df = W.aggregate_windows(
        make_timestamp_df(spark, None, *times),
        [],
        "time",
        windows,
        {"rows": row_count()},
    )
    assert_rows_equal(
        windows_to_millis(result_df),
        [(start, start + size, count) for start, count in counts.items() if count],
    )


def test_default_period_is_next_smaller_time_unit():
    periods = [
        W.sliding_windows(size).period for size in (2 * HOUR, HOUR, MINUTE, SECOND)
    ]
    assert periods == [HOUR, MINUTE, SECOND, MILLISECOND]


@pytest.mark.parametrize(("size", "offset"), [(10, -1), (10, 10), (0, 0)])
def test_rejects_invalid_window_size_or_offset(size, offset):
    with pytest.raises(ValueError):
        W.fixed_windows(size * MS, offset * MS)


@pytest.mark.parametrize(
    ("windows", "day", "start", "end"),
    [
        (W.calendar_days(zone=ZONE), "2024-03-10", "2024-03-10", "2024-03-11"),
        (
            W.calendar_days(3, date(2024, 1, 1), ZONE),
            "2023-12-31",
            "2023-12-29",
            "2024-01-01",
        ),
        (W.calendar_weeks(1, 2, ZONE), "2014-01-07", "2014-01-01", "2014-01-08"),
        (
            W.calendar_months(1, date(2024, 1, 31), ZONE),
            "2024-02-29",
            "2024-02-29",
            "2024-03-31",
        ),
        (
            W.calendar_months(7, date(2014, 3, 5), ZONE),
            "2014-03-04",
            "2013-08-05",
            "2014-03-05",
        ),
        (
            W.calendar_years(2, date(2000, 5, 5), ZONE),
            "1969-01-01",
            "1968-05-05",
            "1970-05-05",
        ),
    ],
)
def test_calendar_windows(spark, windows, day, start, end):
    def parse_local_time(text):
        return datetime.fromisoformat(text).replace(tzinfo=ZoneInfo(ZONE))

    df = spark.createDataFrame(
        [(parse_local_time(day),), (parse_local_time(f"{day} 23:59:59.999999"),)],
        "time timestamp",
    )
    assert_rows_equal(
        W.aggregate_windows(df, [], "time", windows, {"rows": row_count()}),
        [(parse_local_time(start), parse_local_time(end), 2)],
    )


@pytest.mark.parametrize(
    ("times", "sessions"),
    [
        ([0, 10, 101], [(0, 10, 1), (10, 20, 1), (101, 111, 1)]),
        ([1, 15, 30, 100, 101, 95, 22, 10, None], [(1, 40, 5), (95, 111, 3)]),
        ([-9, 0, 0], [(-9, 10, 3)]),
    ],
)
def test_sessions_split_at_exact_gap_duration(spark, times, sessions):
    result_df = aggregate_sessions(
        make_timestamp_df(spark, *times), [], "time", 10 * MS, {"rows": row_count()}
    )
    assert_rows_equal(windows_to_millis(result_df), sessions)


def test_merge_windows_matches_sweep_line_and_is_idempotent(spark):
    random = Random(3)
    starts = random.choices(range(-300, 300), k=200)
    intervals = sorted(
        (start, start + random.choice([1, 1, 2, 3, 9])) for start in starts
    )
    expected = []
    for start, end in intervals:
        if expected and start < expected[-1][1]:
            expected[-1] = (
                expected[-1][0],
                max(end, expected[-1][1]),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))
    df = spark.createDataFrame(intervals, W.WINDOW).select(
        *(F.timestamp_millis(bound).alias(bound) for bound in W.WINDOW)
    )
    merged_df = merge_windows(df, [], {"rows": row_count()})
    assert_rows_equal(windows_to_millis(merged_df), expected)
    assert_rows_equal(
        merge_windows(merged_df, [], {"rows": total("rows")}), collect_rows(merged_df)
    )
