"""DuckDB SQL queries that define the expected results of the edit history reports."""

from sluiceway.plans.sql_fragments import (
    json_integer,
    json_type,
    json_objects,
    json_string,
    sessions,
    window_start,
)

_LINES = json_objects("edit_lines")
_EDITS = f"""(
    SELECT {json_string("contributor_username")} AS user_name,
        to_timestamp({json_integer("timestamp", "INT")}) AS event_time
    FROM {_LINES} WHERE user_name IS NOT NULL AND event_time IS NOT NULL)"""
_SESSIONS = sessions(_EDITS, 60, "count(*) AS edit_count")
_ORDER_BY_EDIT_COUNT_DESC = (
    "ORDER BY edit_count DESC, user_name DESC, session_start DESC"
)
_TEXT_COLUMNS = ["title", "contributor_username", "comment"]

TYPED_EDITS = f"""
SELECT line_id, {json_integer("revision_id", "BIGINT")} AS revision_id, (j ->> 'is_minor') = 'true' AS is_minor,
    {", ".join(f"{json_string(name)} AS {name}" for name in _TEXT_COLUMNS)}
FROM {_LINES}
WHERE j IS NOT NULL AND (revision_id IS NOT NULL OR {json_type("revision_id")} = 'NULL')
    AND {json_type("is_minor")} IN ('NULL', 'BOOLEAN')
    AND {" AND ".join(f"{json_type(name)} IN ('NULL', 'VARCHAR')" for name in _TEXT_COLUMNS)}
"""

LONGEST_SESSION_PER_MONTH = f"""
SELECT date_trunc('month', (session_end - INTERVAL 1 MILLISECOND) AT TIME ZONE 'UTC')::TIMESTAMP AT TIME ZONE 'UTC'
    AS month_start, *
FROM {_SESSIONS} QUALIFY row_number() OVER (PARTITION BY month_start {_ORDER_BY_EDIT_COUNT_DESC}) = 1
"""

LONGEST_SESSIONS_PER_30_DAYS = f"""
SELECT {window_start("session_end", 30 * 1440)} AS window_start,
    (row_number() OVER (PARTITION BY window_start {_ORDER_BY_EDIT_COUNT_DESC}))::INT AS session_rank, *
FROM {_SESSIONS} QUALIFY session_rank <= 10
"""
