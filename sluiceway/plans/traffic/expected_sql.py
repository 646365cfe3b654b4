"""DuckDB SQL for the expected results of the traffic sensor reports."""

from sluiceway.plans.sql_fragments import delayed_firings, number, window_start

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_READINGS = r"""(
    SELECT line_id, arrival_time, string_split(rtrim(line, ','), ',') AS f,
        CASE WHEN regexp_full_match(f[1], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(f[1], '%m/%d/%Y %H:%M:%S') AT TIME ZONE 'UTC' END AS taken
    FROM traffic_lines WHERE taken IS NOT NULL)"""
_FLOWS = f"""(
    SELECT f[3] AS k, {window_start("taken", 30)} AS window_start, window_start + INTERVAL 30 MINUTE AS window_end,
        arrival_time, {number("f[8]", "[0-9]{1,9}", "INT")} AS flow
    FROM {_READINGS} WHERE len(f) >= 48 AND flow > 0 AND arrival_time < window_end + INTERVAL 24 HOUR)"""
_FLOW_AGGREGATES = "sum(flow)::BIGINT AS total_flow, count(*) AS number_of_records"
_WINDOW_EXPIRY = "window_start + INTERVAL 1470 MINUTE"
_RUNNING_TOTALS = f"""
SELECT k AS freeway, window_start,
    (row_number() OVER (PARTITION BY k, window_start ORDER BY fired_at) - 1)::INT AS pane_index,
    fired_at, timing, {_FLOW_AGGREGATES}
FROM firings JOIN flows USING (k, window_start) WHERE arrival_time < fired_at
GROUP BY k, window_start, fired_at, timing
"""

BUSIEST_LANES = f"""
WITH lanes AS (
    SELECT *, {number("f[7 + 5 * i]", "-?[0-9]{1,9}", "INT")} AS flow,
        {number("f[8 + 5 * i]", _DECIMAL_PATTERN, "DOUBLE")} AS occupancy, {number("f[9 + 5 * i]", _DECIMAL_PATTERN, "DOUBLE")} AS speed
    FROM (SELECT *, unnest(range(1, 9)) AS i FROM {_READINGS} WHERE len(f) >= 48)),
readable AS (
    SELECT * FROM lanes
    QUALIFY bool_and(flow + occupancy + speed IS NOT NULL) OVER (PARTITION BY line_id ORDER BY i) AND flow >= 0)
SELECT f[2] AS station_id, window_end - INTERVAL 1 MILLISECOND AS window_timestamp, f[3] AS freeway, f[4] AS direction,
    'lane' || i AS lane, flow AS lane_max_flow, occupancy AS avg_occ, speed AS avg_speed,
    {number("f[8]", "-?[0-9]{1,9}", "INT")} AS total_flow, f[1] AS recorded_timestamp
FROM (SELECT *, {window_start("taken", 5)} + to_minutes(unnest(range(5, 65, 5))) AS window_end FROM readable)
QUALIFY row_number() OVER (PARTITION BY station_id, window_end ORDER BY flow DESC, line_id DESC, i DESC) = 1
"""

ROUTE_SPEEDS = f"""
WITH routes AS (
    SELECT split_part(line, chr(9), 1) AS station, arg_max(substr(line, instr(line, chr(9)) + 1), line_id) AS route
    FROM feed_lines WHERE feed = 'routes' AND contains(line, chr(9)) GROUP BY ALL),
windowed AS (
    SELECT route, station, taken, line_id, {number("f[10]", _DECIMAL_PATTERN, "DOUBLE")} AS speed,
        {window_start("taken", 1)} + to_minutes(unnest([1, 2, 3])) AS window_end
    FROM {_READINGS} JOIN routes ON station = f[2] WHERE f[5] = 'ML' AND speed IS NOT NULL),
compared AS (
    SELECT *, speed > lag(speed) OVER (PARTITION BY station, window_end ORDER BY taken, line_id) AS faster
    FROM windowed)
SELECT route, window_end - INTERVAL 1 MILLISECOND AS window_timestamp, avg(speed) AS avg_speed,
    count(*) FILTER (NOT faster) >= 2 * count(*) FILTER (faster) AS slowdown_event
FROM compared GROUP BY route, window_end
"""

ON_TIME_FLOWS = f"""
SELECT k AS freeway, window_start, 'ON_TIME' AS timing, true AS is_first, true AS is_last, {_FLOW_AGGREGATES}
FROM {_FLOWS} WHERE arrival_time < window_end GROUP BY k, window_start
"""

FLOW_DELTAS = f"""
SELECT k AS freeway, window_start,
    (row_number() OVER (PARTITION BY k, window_start ORDER BY late_at NULLS FIRST) - 1)::INT AS pane_index,
    if(late_at IS NULL, 'ON_TIME', 'LATE') AS timing, {_FLOW_AGGREGATES}
FROM (SELECT *, if(arrival_time >= window_end, arrival_time, NULL) AS late_at FROM {_FLOWS})
GROUP BY k, window_start, late_at
"""

SPECULATIVE_FLOWS = f"""
WITH flows AS {_FLOWS},
firings AS (
    SELECT k, window_start, least(due, {_WINDOW_EXPIRY}) AS fired_at,
        CASE WHEN due < window_start + INTERVAL 30 MINUTE THEN 'EARLY'
            WHEN opened < window_start + INTERVAL 30 MINUTE THEN 'ON_TIME' ELSE 'LATE' END AS timing
    FROM {delayed_firings("flows", 1)})
{_RUNNING_TOTALS}
"""

SEQUENTIAL_FLOWS = f"""
WITH flows AS {_FLOWS},
in_time AS (SELECT * FROM flows WHERE arrival_time < window_end),
overdue AS (SELECT * FROM flows WHERE arrival_time >= window_end),
firings AS (
    SELECT k, window_start, due AS fired_at, 'EARLY' AS timing FROM {delayed_firings("in_time", 1)}
    WHERE due < window_start + INTERVAL 30 MINUTE
    UNION SELECT k, window_start, window_end, 'ON_TIME' FROM in_time
    UNION SELECT k, window_start, least(due, {_WINDOW_EXPIRY}), 'LATE' FROM {delayed_firings("overdue", 5)})
{_RUNNING_TOTALS}
"""
