"""Streaming traffic totals per freeway, with four firing policies that trade off latency and completeness."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import SMALL_COUNT, parse_number
from sluiceway.functions.times import DAY, MINUTE, seconds
from sluiceway.operators.metrics import Report
from sluiceway.operators.windows import fixed_windows
from sluiceway.plans.traffic import readings as layout
from sluiceway.sources.tables import load
from sluiceway.streaming.clock import ARRIVAL
from sluiceway.streaming.folds import sum_of
from sluiceway.streaming.panes import aggregate_panes
from sluiceway.streaming.replay import backfill
from sluiceway.streaming.runs import StreamRun
from sluiceway.streaming.topics import read_topic
from sluiceway.streaming.triggers import EACH_ARRIVAL, AfterDelay, FiringPolicy

FIRING_POLICIES = {
    "on_time": FiringPolicy(),
    "late_panes": FiringPolicy(late=EACH_ARRIVAL, lateness=DAY),
    "speculative": FiringPolicy(
        early=AfterDelay(MINUTE), late=AfterDelay(MINUTE), on_time=False, lateness=DAY
    ),
    "sequential": FiringPolicy(
        early=AfterDelay(MINUTE), late=AfterDelay(5 * MINUTE), lateness=DAY
    ),
}
_DISCARDING_POLICIES = ["late_panes"]


def run_total_flow(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    checkpoint: str,
    policies: list[str] | None = None,
    window_minutes: int = 30,
    interval_seconds: float | None = None,
) -> Report:
    """Append total flow panes per freeway and window to one table, tagged by firing policy.

    All four policies run by default.
    """
    if unknown_policies := set(policies or []) - set(FIRING_POLICIES):
        raise ValueError(
            f"unknown policies {sorted(unknown_policies)}; choose among {list(FIRING_POLICIES)}"
        )
    selected_policies = {
        name: FIRING_POLICIES[name] for name in policies or FIRING_POLICIES
    }
    readers = {
        "freeway": layout.make_field_reader(layout.FREEWAY),
        "flow": lambda fields: parse_number(
            F.get(fields, layout.TOTAL_FLOW), SMALL_COUNT, "int"
        ),
    }
    lines = read_topic(spark, source, f"line string, {ARRIVAL} timestamp")
    flows = layout.parse_readings(
        lines, readers, ["flow"], layout.FULL_LINE_FIELDS
    ).filter(F.col("flow") > 0)
    run = StreamRun(spark, checkpoint, seconds(interval_seconds))
    windows = fixed_windows(window_minutes * MINUTE)
    aggregations = {"flow": sum_of("flow")}
    panes = aggregate_panes(
        flows,
        ["freeway"],
        aggregations,
        selected_policies,
        time="time",
        windows=windows,
    )

    def select_delta_or_total(measure: str) -> Column:
        delta = F.col(f"pane_{measure}")
        running_total = F.col(f"total_{measure}")
        return F.when(F.col("policy").isin(_DISCARDING_POLICIES), delta).otherwise(
            running_total
        )

    pane_cols = [
        "policy",
        "freeway",
        "window_start",
        "pane_index",
        "fired_at",
        "timing",
        "is_first",
        "is_last",
    ]
    measure_cols = select_delta_or_total("flow").alias(
        "total_flow"
    ), select_delta_or_total("rows").alias("number_of_records")
    return run.to_table(panes.select(*pane_cols, *measure_cols), output)


def total_flow_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one total per freeway at the end of each 30-minute window, dropping late readings."""
    return _replay_total_flow(
        spark, data_dir, "on_time", "timing", "is_first", "is_last"
    )


def total_flow_late_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the on-time total, then a delta for each late arrival, with one day of allowed lateness."""
    return _replay_total_flow(spark, data_dir, "late_panes", "pane_index", "timing")


def total_flow_speculative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit running totals one minute after new readings arrive, whether or not the window has ended."""
    return _replay_total_flow(
        spark, data_dir, "speculative", "pane_index", "fired_at", "timing"
    )


def total_flow_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit running totals one minute after new readings, at window end, then five minutes after late readings."""
    return _replay_total_flow(
        spark, data_dir, "sequential", "pane_index", "fired_at", "timing"
    )


def _replay_total_flow(
    spark: SparkSession, data_dir: str, policy: str, *pane_cols: str
) -> DataFrame:
    lines = load(spark, data_dir, "traffic_lines").select("line", ARRIVAL)
    panes = backfill(lines, partial(run_total_flow, policies=[policy]))
    return panes.select(
        "freeway", "window_start", *pane_cols, "total_flow", "number_of_records"
    )
