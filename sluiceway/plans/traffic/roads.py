"""Lane flows and route speeds in sliding windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import PLAIN_DECIMAL, SMALL_COUNT, parse_number
from sluiceway.functions.regex import full_match
from sluiceway.functions.times import MINUTE
from sluiceway.operators.aggregates import distinct_by, greatest_by
from sluiceway.operators.joins import join_by_key
from sluiceway.operators.ordering import with_lag
from sluiceway.operators.windows import (
    aggregate_windows,
    assign_windows,
    window_max_timestamp,
    sliding_windows,
)
from sluiceway.plans.traffic import readings as layout
from sluiceway.plans.traffic.readings import make_field_reader, parse_readings
from sluiceway.sources.scratch import materialize
from sluiceway.sources.tables import load, load_repartitioned, write_table
from sluiceway.sources.text import read_text

MAIN_LINE = "ML"
_FLOW_PATTERN = f"-?{SMALL_COUNT}"


def _get_busiest_lane(fields: Column) -> Column:
    """Return the lane with the highest flow, breaking ties by highest lane number.

    The first malformed lane and all lanes after it are ignored.
    """
    busiest_lane = F.lit(None)
    for lane in reversed(layout.LANES):
        flow, occupancy, speed = (
            F.get(fields, position)
            for position in layout.get_lane_field_positions(lane)
        )
        is_valid = full_match(
            F.concat_ws(",", flow, occupancy, speed),
            f"{_FLOW_PATTERN},{PLAIN_DECIMAL},{PLAIN_DECIMAL}",
        )
        reading = F.struct(
            flow.try_cast("int").alias("lane_max_flow"),
            F.lit(f"lane{lane}").alias("lane"),
            occupancy.alias("avg_occ"),
            speed.alias("avg_speed"),
        )
        busiest_lane = F.when(is_valid, F.greatest(reading, busiest_lane))
    return busiest_lane


def get_busiest_lanes(
    lines: DataFrame, window_size: timedelta, slide: timedelta
) -> DataFrame:
    """Return the reading with the highest lane flow per station and window, breaking ties by highest ``line_id``."""
    readers = {
        "station_id": make_field_reader(layout.STATION),
        "freeway": make_field_reader(layout.FREEWAY),
        "direction": make_field_reader(layout.DIRECTION),
        "busiest": _get_busiest_lane,
        "total_flow": lambda fields: parse_number(
            F.get(fields, layout.TOTAL_FLOW), _FLOW_PATTERN, "int"
        ),
        "recorded_timestamp": make_field_reader(layout.TIME),
    }
    flow = F.col("busiest.lane_max_flow")
    readings = parse_readings(
        lines, readers, ["busiest"], layout.FULL_LINE_FIELDS
    ).filter(flow >= 0)
    averages = (
        F.col("busiest")[name].cast("double").alias(name)
        for name in ("avg_occ", "avg_speed")
    )
    output_struct = F.struct(
        "freeway",
        "direction",
        "busiest.lane",
        flow,
        *averages,
        "total_flow",
        "recorded_timestamp",
    )
    measures = {"best": greatest_by(output_struct, [flow, "line_id"])}
    busiest_lanes = aggregate_windows(
        readings, ["station_id"], "time", sliding_windows(window_size, slide), measures
    )
    return busiest_lanes.select(
        "station_id", window_max_timestamp().alias("window_timestamp"), "best.*"
    )


def max_lane_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's busiest lane in one-hour windows that slide every five minutes."""
    return get_busiest_lanes(
        load_repartitioned(spark, data_dir, "traffic_lines"), 60 * MINUTE, 5 * MINUTE
    )


def run_max_lane_flow(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    window_minutes: int = 60,
    slide_minutes: int = 5,
) -> None:
    """Read raw sensor files and write each station's busiest lane per sliding window to an empty table."""
    write_table(
        get_busiest_lanes(
            read_text(spark, source), window_minutes * MINUTE, slide_minutes * MINUTE
        ),
        output,
    )


def parse_station_routes(lines: DataFrame) -> DataFrame:
    """Parse tab-separated ``station`` and ``route`` pairs, keeping the last line for each station."""
    parts = F.split("line", "\t", 2)
    station_routes = lines.filter(F.col("line").contains("\t")).select(
        F.get(parts, 0).alias("station"), F.get(parts, 1).alias("route"), "line_id"
    )
    return distinct_by(station_routes, ["station"], ["line_id"]).drop("line_id")


def compute_route_speeds(
    lines: DataFrame, routes: DataFrame, window_size: timedelta, slide: timedelta
) -> DataFrame:
    """Compute the average main-line speed and a slowdown flag per route and window.

    The flag is set when non-increases in speed are at least twice as frequent as increases. Each reading
    is paired with its station's previous reading once, rather than once per window; the comparison
    then counts only in windows that contain both readings.
    """
    readers = {
        "station": make_field_reader(layout.STATION),
        "station_type": make_field_reader(layout.STATION_TYPE),
        "speed": lambda fields: parse_number(
            F.get(fields, layout.MEAN_SPEED), PLAIN_DECIMAL, "double"
        ),
    }
    main_line = parse_readings(lines, readers, ["speed"]).filter(
        F.col("station_type") == MAIN_LINE
    )
    readings = materialize(main_line.select("station", "time", "line_id", "speed"))
    lagged = with_lag(
        readings,
        ["station"],
        ["time", "line_id"],
        {"previous": F.struct("time", "speed")},
    )
    windowed = assign_windows(
        join_by_key(lagged, routes, ["station"]),
        "time",
        sliding_windows(window_size, slide),
    )
    previous_in_window = F.col("previous.time") >= F.col("window_start")
    is_faster = F.col("speed") > F.col("previous.speed")
    return windowed.groupBy(
        "route", window_max_timestamp().alias("window_timestamp")
    ).agg(
        F.avg("speed").alias("avg_speed"),
        (
            F.count_if(previous_in_window & ~is_faster)
            >= 2 * F.count_if(previous_in_window & is_faster)
        ).alias("slowdown_event"),
    )


def route_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's average speed and slowdown flag in three-minute windows that slide every minute."""
    routes = parse_station_routes(
        load(spark, data_dir, "feed_lines").filter(F.col("feed") == "routes")
    )
    return compute_route_speeds(
        load_repartitioned(spark, data_dir, "traffic_lines"), routes, 3 * MINUTE, MINUTE
    )


def run_route_slowdown(
    spark: SparkSession,
    *,
    source: str,
    routes: str,
    output: str,
    window_minutes: int = 3,
    slide_minutes: int = 1,
) -> None:
    """Read raw sensor and station-route files and write route speeds and slowdown flags to an empty table."""
    station_routes = parse_station_routes(read_text(spark, routes))
    write_table(
        compute_route_speeds(
            read_text(spark, source),
            station_routes,
            window_minutes * MINUTE,
            slide_minutes * MINUTE,
        ),
        output,
    )
