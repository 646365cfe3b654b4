"""Expected results of the export and import reports, as DuckDB SQL."""

from sluiceway.plans.game.expected_sql import SCORE_EVENTS
from sluiceway.plans.sql_fragments import (
    json_integer,
    json_type,
    json_objects,
    json_string,
)
from sluiceway.plans.warehouse.expected_sql import LATEST_CELLS

PROFILES_IN_NEWER_SCHEMA = """
SELECT customer_identifier, user_name, age::DOUBLE AS age, lifetime_points, joined_on, updated_at, avatar,
    phone_number, children, 'unknown' AS region
FROM player_profiles
"""

XML_SAFE_EVENTS = r"""
SELECT event_id, actor1name, sourceurl, num_mentions FROM news_events
WHERE NOT regexp_matches(concat(actor1name, sourceurl), '[^\t\n\r -\x{FFFD}\x{10000}-\x{10FFFF}]')
"""

EVENT_LINES = """
SELECT translate(concat_ws(',', event_id, coalesce(actiongeo_countrycode, 'null'), coalesce(actor1name, 'null')),
    chr(13) || chr(10), '  ') AS line
FROM news_events
"""

NUMBERED_LINES = r"""
SELECT doc_id, generate_subscripts(lines, 1)::INT AS line_number, unnest(lines) AS line,
    ceil(strlen(text) / 1024)::INT AS chunk_count
FROM (
    SELECT *, string_split(regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10)) AS lines
    FROM documents WHERE text <> '')
"""

POST_CONTENTS = "SELECT post_id, author, body FROM chat_posts"

MENTIONED_EVENTS = "SELECT event_id, actor1name, num_mentions, date_added FROM news_events WHERE num_mentions >= 2"

RETAINED_SCORES = f"""
SELECT 'scores/' || replace(url_encode(team), '%20', '+') AS topic,
    encode(json_object('user_name', user_name, 'score', score)::VARCHAR) AS payload, message_id, arrival_time
FROM ({SCORE_EVENTS}) QUALIFY row_number() OVER (PARTITION BY team ORDER BY arrival_time DESC, message_id DESC) = 1
"""

MAPPED_PLAYERS = f"""
SELECT row_key, any_value(cell_value) FILTER (column_family = 'info' AND qualifier = 'motto') AS motto,
    any_value(cell_value) FILTER (column_family = 'stats' AND qualifier = 'wins') AS wins
FROM ({LATEST_CELLS}) GROUP BY row_key
"""

PAYING_CUSTOMERS = f"""
SELECT {json_string("customer_identifier")} AS customer_identifier, {json_string("user_name")} AS user_name,
    {json_string("tier")} AS tier, {json_integer("lifetime_points", "BIGINT", "-?[0-9]+")} AS lifetime_points
FROM {json_objects("profile_lines")}
WHERE customer_identifier IS NOT NULL AND tier <> 'free' AND {json_type("user_name")} IN ('NULL', 'VARCHAR')
    AND (lifetime_points IS NOT NULL OR {json_type("lifetime_points")} = 'NULL')
"""

NUMBER_PER_MESSAGE = """
SELECT row_number() OVER () - 1 AS number, TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_seconds(number) AS event_time
FROM game_messages
"""
