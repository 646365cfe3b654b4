"""Expected results of the text feed reports, as DuckDB SQL."""

from sluiceway.plans.sql_fragments import json_integer, json_objects, json_string

MERGED_CONTACTS = r"""
WITH entries AS (
    SELECT feed, line_id, unnest(regexp_extract(
        replace(replace(line, '\', '\\'), '"', '\"'), '(?s)^([^\t]*)\t+(.*)$', ['name', 'value']))
    FROM feed_lines WHERE feed IN ('email', 'phone', 'snailmail') AND contains(line, chr(9))),
lists AS (
    SELECT name, coalesce(list(value ORDER BY line_id) FILTER (feed = 'email'), ['']) AS e,
        coalesce(list(value ORDER BY line_id) FILTER (feed = 'phone'), ['']) AS p,
        coalesce(list(value ORDER BY line_id) FILTER (feed = 'snailmail'), ['']) AS a
    FROM entries GROUP BY name)
SELECT name, array_to_string(e, ',') AS emails, array_to_string(p, ',') AS phones, a[1] AS address,
    array_to_string(['"' || part || '"' FOR part IN [name, emails, phones, address]], chr(9)) AS line,
    e[1] = '' AS no_email, p[1] = '' AS no_phone, a[1] = '' AS no_address
FROM lists
"""

LEAGUE_TABLE = f"""
WITH matches AS (
    SELECT {json_string("host[0]")} AS host, {json_string("guest[0]")} AS guest,
        sign({json_integer("host[1]", "INT")}::BIGINT - {json_integer("guest[1]", "INT")}) AS lead
    FROM {json_objects("feed_lines")}
    WHERE feed = 'matches' AND json_array_length(j, '$.host') = 2 AND json_array_length(j, '$.guest') = 2
        AND host || guest IS NOT NULL AND lead IS NOT NULL)
SELECT team, sum([0, 1, 3][result + 2])::BIGINT AS points
FROM (SELECT unnest([host, guest]) AS team, unnest([lead, -lead]) AS result FROM matches) GROUP BY team
"""
