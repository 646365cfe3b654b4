"""DuckDB SQL fragments shared by the ``expected_sql`` modules."""


def window_start(timestamp: str, minutes: float, offset_minutes: int = 0) -> str:
    """Build SQL for the start of the epoch-aligned window of length ``minutes`` that contains ``timestamp``."""
    size_us = int(minutes * 60_000_000)
    shifted_us = f"(epoch_us({timestamp}) - {offset_minutes * 60_000_000})"
    return f"({timestamp} - to_microseconds(({shifted_us} % {size_us} + {size_us}) % {size_us}))"


def number(text: str, pattern: str, sql_type: str) -> str:
    """Build SQL that casts ``text`` to a number, or returns null if it does not fully match ``pattern``."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


def json_objects(table: str) -> str:
    """Build a subquery that parses ``line`` into column ``j``, which is null unless the line is one JSON object."""
    return f"""(SELECT *, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END AS j
        FROM {table})"""


def json_type(path: str) -> str:
    """Build SQL for the JSON type of a field of ``j``, treating a missing field as type ``NULL``."""
    return f"coalesce(json_type(j, '$.{path}'), 'NULL')"


def json_string(path: str) -> str:
    """Build SQL that extracts a string field from ``j``, or returns null for any other type."""
    return f"CASE WHEN {json_type(path)} = 'VARCHAR' THEN j ->> '$.{path}' END"


def json_integer(path: str, sql_type: str, quoted_pattern: str | None = None) -> str:
    """Build SQL that extracts an integer field from ``j`` as ``sql_type``, or returns null if it is invalid.

    Quoted integers are accepted only if they match ``quoted_pattern``.
    """
    allowed_types = "'BIGINT', 'UBIGINT'" + (", 'VARCHAR'" if quoted_pattern else "")
    value = number(f"(j ->> '$.{path}')", quoted_pattern or "-?[0-9]+", sql_type)
    return f"CASE WHEN {json_type(path)} IN ({allowed_types}) THEN {value} END"


def sessions(table: str, gap_minutes: int, measures: str) -> str:
    """Build a subquery that sessionizes rows by ``user_name`` and ``event_time``.

    Each result row holds the user, ``session_start``, ``session_end`` and the given measures.
    """
    return f"""(
        SELECT user_name, min(event_time) AS session_start,
            max(event_time) + INTERVAL {gap_minutes} MINUTE AS session_end, {measures}
        FROM (
            SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY event_time) AS session_number
            FROM (
                SELECT *, coalesce(event_time >= lag(event_time) OVER by_time + to_minutes({gap_minutes}), true)::INT
                    AS opens
                FROM {table} WINDOW by_time AS (PARTITION BY user_name ORDER BY event_time)))
        GROUP BY user_name, session_number)"""


def delayed_firings(table: str, delay_minutes: int) -> str:
    """Build a subquery of pane trigger times per (``k``, ``window_start``) group.

    ``opened`` is the arrival time of the pane's first row, and ``due`` is ``delay_minutes`` later.
    """
    return f"""(
        WITH RECURSIVE instants AS (
            SELECT DISTINCT k, window_start, arrival_time AS opened,
                arrival_time + INTERVAL {delay_minutes} MINUTE AS due
            FROM {table}),
        linked AS (
            SELECT a.*, b.opened AS next_opened
            FROM instants a ASOF LEFT JOIN instants b
                ON a.k = b.k AND a.window_start = b.window_start AND a.due <= b.opened),
        chain AS (
            SELECT * FROM linked QUALIFY row_number() OVER (PARTITION BY k, window_start ORDER BY opened) = 1
            UNION ALL
            SELECT l.* FROM chain c
            JOIN linked l ON l.k = c.k AND l.window_start = c.window_start AND l.opened = c.next_opened)
        SELECT k, window_start, opened, due FROM chain)"""
