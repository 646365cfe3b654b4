"""DuckDB SQL for the expected results of the news event reports."""

EVENT_LINES = """
SELECT event_id,
    format('Country code: {}, Country name: {}, Event info: Date: {}, Actor1: {}, url: {}', fipscc,
        coalesce(humanname, 'null'), coalesce(sqldate, 'null'), coalesce(actor1name, 'null'),
        coalesce(sourceurl, 'null')) AS line
FROM news_events
JOIN (SELECT * FROM country_codes QUALIFY count(*) OVER (PARTITION BY fipscc) = 1) ON fipscc = actiongeo_countrycode
"""

EVENTS_WITH_COUNTRY_NAMES = """
SELECT event_id, actiongeo_countrycode AS country_code, if(listed, humanname, 'none') AS humanname
FROM news_events
LEFT JOIN (SELECT *, true AS listed FROM country_codes) ON fipscc IS NOT DISTINCT FROM actiongeo_countrycode
"""

EVENTS_WITH_NAME_LISTS = """
SELECT event_id, actiongeo_countrycode, coalesce(all_names, []) AS names
FROM news_events
LEFT JOIN (SELECT fipscc, list(humanname ORDER BY humanname NULLS FIRST) AS all_names FROM country_codes GROUP BY ALL)
    ON fipscc IS NOT DISTINCT FROM actiongeo_countrycode
"""

COUNTRIES_IN_ACTOR_NAMES = """
SELECT event_id, humanname FROM news_events
JOIN (SELECT DISTINCT humanname FROM country_codes WHERE humanname <> '') ON contains(actor1name, humanname)
"""

COUNTRY_LOOKUPS = """
SELECT (SELECT coalesce(list(fipscc ORDER BY fipscc NULLS FIRST), []) FROM country_codes) AS codes,
    coalesce(list(struct_pack(fipscc, humanname) ORDER BY fipscc), []) AS entries, count(*)::INT AS entry_count
FROM (SELECT fipscc, max(humanname) AS humanname FROM country_codes WHERE fipscc IS NOT NULL GROUP BY ALL)
"""

EXTREME_EVENTS = """
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY sign * num_mentions, sign * event_id))::INT AS place,
    event_id, num_mentions
FROM (SELECT *, unnest(['largest', 'smallest']) AS side, unnest([-1, 1]) AS sign FROM news_events)
WHERE num_mentions IS NOT NULL QUALIFY place <= 100
"""

CALENDAR_TOTALS = """
WITH dated AS (
    SELECT num_mentions, (date_added AT TIME ZONE 'America/Los_Angeles')::DATE AS day
    FROM news_events WHERE date_added IS NOT NULL),
assigned AS (
    SELECT num_mentions, unnest(['day', 'two_weeks', 'quarter', 'year']) AS unit,
        unnest([day, day - (((day - DATE '1969-12-29') % 14 + 14) % 14)::INT,
            date_trunc('quarter', day - 14) + INTERVAL 14 DAY,
            date_trunc('year', day - INTERVAL 3 MONTH) + INTERVAL 3 MONTH]::TIMESTAMP[]) AS first_day,
        unnest([INTERVAL 1 DAY, INTERVAL 14 DAY, INTERVAL 3 MONTH, INTERVAL 1 YEAR]) AS span
    FROM dated)
SELECT unit, first_day AT TIME ZONE 'America/Los_Angeles' AS window_start,
    (first_day + span) AT TIME ZONE 'America/Los_Angeles' AS window_end,
    count(*) AS event_count, coalesce(sum(num_mentions), 0)::BIGINT AS mentions
FROM assigned GROUP BY ALL
"""

LINK_PARTS = r"""
SELECT event_id, sourceurl AS url, p.scheme, p.host, nullif(p.port, '') AS port, nullif(p.path, '') AS path,
    nullif(p.query_part, '') AS query_part
FROM (
    SELECT *, regexp_extract(sourceurl, '^(https?)://([a-z0-9.-]+)(:[0-9]+)?(/[a-z0-9/-]*)?(\?[a-z0-9=&]*)?$',
        ['scheme', 'host', 'port', 'path', 'query_part']) AS p
    FROM news_events)
WHERE p.scheme <> ''
"""
