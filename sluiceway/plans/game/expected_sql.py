"""Expected results of the score message reports, as DuckDB SQL."""

from sluiceway.plans.sql_fragments import number, sessions, window_start


def _parsed_events_sql(messages: str) -> str:
    return rf"""(
        SELECT *, fields[1] AS user_name, fields[2] AS team, {number("fields[3]", "[+-]?[0-9]+", "INT")} AS score,
            {number("fields[4]", "[+-]?[0-9]+", "BIGINT")} AS millis
        FROM (
            SELECT *, [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN string_split(line, ',')]
                AS fields
            FROM {messages})
        WHERE score IS NOT NULL AND millis IS NOT NULL)"""


_TIMESTAMPED_MESSAGES = r"""(
    SELECT message_id, line, arrival_time, timestamp_ms,
        CASE WHEN regexp_full_match(timestamp_ms, '[0-9]{1,13}') THEN epoch_ms(TRY_CAST(timestamp_ms AS BIGINT))
            ELSE TRY_CAST(p.day || ' ' || p.clock || left(p.fraction, 4) AS TIMESTAMP)
                - to_minutes(if(p.sign = '-', -1, 1) * coalesce(TRY_CAST(p.hh AS INT) * 60 + TRY_CAST(p.mm AS INT), 0))
        END AT TIME ZONE 'UTC' AS event_time
    FROM (
        SELECT DISTINCT *, regexp_extract(
            timestamp_ms,
            '^(\d{4}-\d\d-\d\d)[Tt]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?'
                || '(?:[Zz]|([+-])([01]\d|2[0-3]):([0-5]\d))$',
            ['day', 'clock', 'fraction', 'sign', 'hh', 'mm']) AS p
        FROM game_messages))"""
_STREAMED_EVENTS = f"""(
    SELECT *, {window_start("event_time", 60)} AS window_start FROM {_parsed_events_sql(_TIMESTAMPED_MESSAGES)}
    WHERE event_time IS NOT NULL)"""

SCORE_EVENTS = f"SELECT * FROM {_parsed_events_sql('game_messages')}"

USER_TOTALS = f"SELECT user_name, sum(score)::BIGINT AS total_score FROM {_parsed_events_sql('game_messages')} GROUP BY ALL"

HOURLY_TEAM_TOTALS = f"""
SELECT team, to_timestamp(millis // 3600000 * 3600) AS window_start,
    strftime(window_start AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d %H:%M:%S.%g') AS window_label,
    sum(score)::BIGINT AS total_score
FROM {_parsed_events_sql("game_messages")}
WHERE millis > epoch_ms(TIMESTAMP '1970-01-01 08:00:00') AND millis < epoch_ms(TIMESTAMP '2100-01-01 08:00:00')
GROUP BY ALL
"""

MESSAGE_EVENT_TIMES = f"""
SELECT message_id, line AS payload, event_time,
    CASE WHEN timestamp_ms IS NULL THEN 'missing' WHEN event_time IS NULL THEN 'unreadable' ELSE 'ok' END AS status
FROM {_TIMESTAMPED_MESSAGES}
"""

TEAM_STANDINGS = f"""
SELECT team, window_start, sum(score)::BIGINT AS total_score FROM {_STREAMED_EVENTS}
WHERE arrival_time < window_start + INTERVAL 3 HOUR GROUP BY ALL
"""

USER_STANDINGS = f"SELECT user_name, sum(score)::BIGINT AS total_score FROM {_STREAMED_EVENTS} GROUP BY ALL"

TEAM_TOTALS_WITHOUT_SPAMMERS = f"""
WITH timely AS (SELECT * FROM {_STREAMED_EVENTS} WHERE arrival_time < window_start + INTERVAL 1 HOUR),
honest AS (
    SELECT user_name, window_start FROM timely GROUP BY user_name, window_start
    WINDOW users AS (PARTITION BY window_start)
    QUALIFY 2 * sum(score) * count(*) OVER users <= 5 * sum(sum(score)) OVER users)
SELECT team, window_start, sum(score)::BIGINT AS total_score
FROM timely JOIN honest USING (user_name, window_start) GROUP BY ALL
"""

_ON_TIME_EVENTS = f"(SELECT * FROM {_STREAMED_EVENTS} WHERE arrival_time < event_time + INTERVAL 5 MINUTE)"

MEAN_SESSION_LENGTHS = f"""
SELECT {window_start("(session_end - INTERVAL 1 MILLISECOND)", 30)} AS window_start,
    avg((epoch_ms(session_end) - epoch_ms(session_start)) // 60000) AS mean_duration
FROM {sessions(_ON_TIME_EVENTS, 5, "count(*)")} GROUP BY ALL
"""
