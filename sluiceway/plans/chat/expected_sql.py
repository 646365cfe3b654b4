"""DuckDB SQL queries that define the expected results of the chat reports."""

from sluiceway.plans.sql_fragments import window_start

_DEDUPLICATED_POSTS = "(SELECT DISTINCT * FROM chat_posts)"
_TAG_PREFIXES = r"""(
    SELECT *, left(tag, unnest(generate_series(1, length(tag)))) AS prefix
    FROM (SELECT arrival_time, unnest(regexp_extract_all(body, '#([^ \t-\r]+)', 1)) AS tag FROM chat_posts))"""

WORD_COUNTS_PER_WINDOW = rf"""
SELECT {window_start("event_time", 10)} AS window_start, word, count(*) AS occurrences
FROM (SELECT event_time, unnest(regexp_extract_all(body, '\p{{L}}+')) AS word FROM chat_posts)
WHERE event_time IS NOT NULL GROUP BY ALL
"""

FIRST_MENTIONS = """
SELECT post_id, regexp_extract(body, '@([a-z]+)_([0-9]+)') AS mention,
    regexp_extract(mention, '[a-z]+') AS mention_key, regexp_extract(mention, '[0-9]+') AS mention_value
FROM chat_posts WHERE mention <> ''
"""

REWRITTEN_POSTS = r"""
SELECT post_id, regexp_replace(body, '[0-9]+', 'N', 'g') AS all_replaced,
    regexp_replace(body, '#([A-Za-z]+)', '[\1]') AS first_replaced,
    regexp_extract_all(body, '[^,; ]+') AS pieces,
    CASE WHEN body <> '' AND rtrim(body, ',; ') = '' THEN []
        ELSE string_split(translate(rtrim(body, ',; '), '; ', ',,'), ',') END AS all_pieces
FROM chat_posts
"""

CHECKSUMMED_PIECES = """
WITH pieces AS (
    SELECT post_id, (start // 40)::INT AS piece_index, substr(body, start + 1, 40) AS piece, event_time,
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(encode(piece)), '..')] AS bytes
    FROM (SELECT *, unnest(range(0, length(body), 40)) AS start FROM chat_posts))
SELECT post_id, piece_index, piece,
    ((len(bytes) + list_sum([bytes[i] * (len(bytes) - i + 1) FOR i IN generate_series(1, len(bytes))])) % 65521 * 65536
        + (1 + list_sum(bytes)) % 65521)::BIGINT AS checksum,
    event_time
FROM pieces
"""

TOP_TAGS_PER_PREFIX = f"""
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY count(*) DESC, tag DESC))::INT AS tag_rank,
    tag, count(*) AS occurrences
FROM {_TAG_PREFIXES} GROUP BY prefix, tag QUALIFY tag_rank <= 10
"""

TRENDING_TAG_CHANGES = f"""
WITH uses AS (
    SELECT prefix, tag, time_bucket(INTERVAL 5 SECOND, arrival_time) + INTERVAL 5 SECOND AS first_end,
        first_end + INTERVAL 30 MINUTE AS gone
    FROM {_TAG_PREFIXES}),
moments AS (SELECT DISTINCT prefix, unnest([first_end, gone]) AS window_end FROM uses),
counts AS (
    SELECT m.prefix, window_end, tag, count(*) AS n
    FROM moments m JOIN uses u ON u.prefix = m.prefix AND first_end <= window_end AND window_end < gone
    GROUP BY ALL),
lists AS (
    SELECT prefix, window_end,
        coalesce(array_to_string(list(tag || '=' || n ORDER BY n DESC, tag DESC)[:10], ' '), '') AS tags
    FROM moments LEFT JOIN counts USING (prefix, window_end) GROUP BY ALL)
SELECT * FROM lists QUALIFY tags <> lag(tags, 1, '') OVER (PARTITION BY prefix ORDER BY window_end)
"""

WORD_COUNTS_BY_ARRIVAL = f"""
SELECT window_seconds, time_bucket(to_seconds(window_seconds), arrival_time) AS window_start,
    window_start + to_seconds(window_seconds) AS window_end, word, count(*) AS occurrences
FROM (
    SELECT *, unnest([15, 120]) AS window_seconds
    FROM (SELECT arrival_time, unnest(regexp_extract_all(body, '[A-Za-z'']+')) AS word FROM {_DEDUPLICATED_POSTS}))
GROUP BY ALL
"""

ARCHIVED_POSTS = f"""
SELECT post_id, {window_start("event_time", 60)} AS window_start,
    if(arrival_time < window_start + INTERVAL 1 HOUR, 'ON_TIME', 'LATE') AS timing, body
FROM {_DEDUPLICATED_POSTS} WHERE arrival_time < window_start + INTERVAL 25 HOUR
"""
