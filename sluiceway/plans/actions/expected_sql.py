"""DuckDB SQL reference queries that define the expected results of the game action reports."""

from sluiceway.plans.sql_fragments import delayed_firings, sessions, window_start


def _non_null_actions_sql(*required: str) -> str:
    return f"(SELECT * FROM game_actions WHERE {' AND '.join(f'{name} IS NOT NULL' for name in required)})"


def _hourly_actions_sql(lateness_minutes: int, *required: str) -> str:
    return f"""(
        SELECT *, {window_start("event_time", 60)} AS window_start FROM {_non_null_actions_sql("event_time", *required)}
        WHERE arrival_time < window_start + INTERVAL {60 + lateness_minutes} MINUTE)"""


def _periodic_windows_sql(
    relation: str, size: int, period: int, offset: int = 0
) -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, {window_start("event_time", period, offset)} - to_minutes(unnest(range(0, {size}, {period})))
                AS window_start
            FROM {relation})
        WHERE event_time < window_start + INTERVAL {size} MINUTE)"""


_ACTIVITY_AGGREGATES = (
    "count(*) AS actions, coalesce(sum(score), 0)::BIGINT AS total_score"
)
_SCORE_AGGREGATES = """count(score) AS score_count, coalesce(sum(score), 0)::BIGINT AS score_sum,
    min(score) AS score_min, max(score) AS score_max, avg(score) AS score_mean"""
_ACTIONS_WITH_SCORE = _non_null_actions_sql("score", "event_time")
_ACTIONS_WITH_USER = _non_null_actions_sql("user_name", "event_time")

SCORE_SUMMARIES = f"""
SELECT * REPLACE (coalesce(score_min, 2147483647) AS score_min, coalesce(score_max, -2147483648)::INT AS score_max,
    coalesce(score_mean, 'NaN') AS score_mean)
FROM (
    SELECT 'all' AS scope, {_SCORE_AGGREGATES} FROM game_actions
    UNION ALL SELECT 'deep_penalties', {_SCORE_AGGREGATES} FROM game_actions WHERE score < -1000)
"""

TEAM_SCORE_STATISTICS = f"""
SELECT team, count(*) AS actions, {_SCORE_AGGREGATES},
    coalesce(bool_or(score < 0), false) AS any_negative, coalesce(bool_and(score > 0), true) AS all_positive
FROM game_actions GROUP BY team
"""

LATEST_ACTIONS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY event_time DESC, arrival_time DESC, delivery_id DESC) AS age
    FROM {_non_null_actions_sql("event_time")})
SELECT 'user' AS scope, user_name, team, score, event_time FROM ranked
QUALIFY age = min(age) OVER (PARTITION BY user_name)
UNION ALL SELECT 'all', NULL, max(team), max(score), max(event_time) FROM ranked WHERE age = 1
"""

HOURLY_SCORE_LISTS = f"""
SELECT user_name, {window_start("event_time", 60)} AS window_start, list(score ORDER BY score NULLS FIRST) AS scores,
    coalesce(sum(score), 0)::BIGINT AS total_score
FROM {_non_null_actions_sql("event_time")} GROUP BY ALL
"""

ACTION_METRICS = f"""
SELECT count(*) AS rows_seen, count(*) - count(team) AS rows_without_team, {_SCORE_AGGREGATES},
    last(score ORDER BY arrival_time, delivery_id) FILTER (score IS NOT NULL) AS last_score
FROM game_actions
"""

DELIVERY_DIFFERENCES = """
SELECT action_id, user_name, team, score, 1::BIGINT AS expected_count,
    count(*) FILTER (arrival_time < event_time + INTERVAL 120 MINUTE) AS actual_count
FROM game_actions GROUP BY action_id, user_name, team, score HAVING actual_count <> 1
"""

EXTREME_SCORES_PER_TEAM = f"""
SELECT team, side,
    (row_number() OVER (PARTITION BY team, side ORDER BY sign * score::BIGINT, sign * delivery_id))::INT AS place,
    delivery_id, user_name, score
FROM (SELECT *, unnest(['largest', 'smallest']) AS side, unnest([-1, 1]) AS sign FROM {_non_null_actions_sql("score")})
QUALIFY place <= 5
"""

POSITIONS_IN_TEAM = """
SELECT delivery_id, team, user_name,
    row_number() OVER (PARTITION BY team ORDER BY user_name NULLS FIRST, delivery_id) AS sort_position
FROM game_actions
"""

DELIVERY_BATCHES = """
SELECT team, place // 100 AS batch_index, count(*)::INT AS batch_size, list(delivery_id ORDER BY place) AS delivery_ids
FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY delivery_id) - 1 AS place FROM game_actions)
GROUP BY ALL
"""

ACTIONS_OF_SAMPLED_USERS = """
SELECT delivery_id, user_name, score, event_time
FROM (
    SELECT *, [unicode(c)::BIGINT FOR c IN regexp_extract_all(user_name, '(?s).')] AS points,
        flatten([if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + p % 1024]) FOR p IN points]) AS units,
        list_reduce(units, lambda h, unit: (31 * h + unit) % 4294967296, 0::BIGINT) AS unsigned_hash
    FROM game_actions)
WHERE least(unsigned_hash, 4294967296 - unsigned_hash) <= 214748364
"""

SCORE_BANDS = """
SELECT delivery_id, score, if(score IS NULL, 4, least(greatest(score, 0) // 5, 3)) AS output_index FROM game_actions
"""

SUSPICIOUS_ACTIONS = """
SELECT 'penalty' AS queue, delivery_id FROM game_actions WHERE score < 0
UNION ALL SELECT 'incomplete', delivery_id FROM game_actions WHERE user_name || team || score || event_time IS NULL
UNION ALL SELECT 'overdue', delivery_id FROM game_actions WHERE arrival_time >= event_time + INTERVAL 1 HOUR
UNION ALL SELECT 'from_the_future', delivery_id FROM game_actions WHERE arrival_time < event_time
"""

RESTAMPED_ACTIONS = f"""
SELECT delivery_id,
    CASE WHEN event_time IS NULL THEN 'null_time' WHEN event_time < arrival_time - INTERVAL 10 MINUTE THEN 'too_early'
        ELSE 'ok' END AS status,
    if(status = 'ok', event_time, NULL) AS new_time, {window_start("new_time", 60)} AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end
FROM game_actions
"""

ACTIONS_WITH_PROFILES = """
SELECT user_name, delivery_id, score, tier, updated_at FROM game_actions JOIN player_profiles USING (user_name)
"""

POSTS_AND_PROFILES = """
SELECT coalesce(author, p.user_name) AS user_name, coalesce(post_id, -1) AS post_id,
    if(p.user_name IS NULL, 'none', tier) AS tier
FROM chat_posts FULL JOIN player_profiles p ON author = p.user_name
"""

PLAYERS_WITHOUT_PROFILE = """
SELECT user_name, count(*) AS actions FROM game_actions ANTI JOIN player_profiles USING (user_name)
WHERE user_name IS NOT NULL GROUP BY user_name
"""

NAME_QUARTILES = f"""
SELECT team, quantile_index::INT AS quantile_index, names[quantile_index * (len(names) - 1) // 4 + 1] AS user_name
FROM (
    SELECT *, unnest(range(5)) AS quantile_index
    FROM (SELECT team, list(user_name ORDER BY user_name) AS names FROM {_non_null_actions_sql("user_name")} GROUP BY team))
"""

CHILDREN_OF_ACTIVE_PLAYERS = """
SELECT unnest(children) AS child, user_name, age FROM player_profiles
WHERE is_active AND age BETWEEN 25 AND 59 AND lifetime_points BETWEEN 1 AND 1000000
"""

ALL_ACTIVITY = """
SELECT 'action' AS origin, user_name, event_time AS occurred_at FROM game_actions
UNION ALL SELECT 'post', author, event_time FROM chat_posts
UNION ALL SELECT 'profile', user_name, updated_at FROM player_profiles
"""

TOTALS_IN_OFFSET_WINDOWS = " UNION ALL ".join(
    f"""
    SELECT '{shape}' AS shape, team, window_start, sum(score)::BIGINT AS total_score, min(event_time) AS earliest,
        max(event_time) AS latest, window_start + to_milliseconds({size} * 60000 - 1) AS end_of_window
    FROM {_periodic_windows_sql(_ACTIONS_WITH_SCORE, size, period, offset)} GROUP BY team, window_start"""
    for shape, size, period, offset in [
        ("fixed", 60, 60, 15),
        ("sliding", 30, 10, 2),
        ("gapped", 10, 60, 5),
    ]
)

SESSIONS = f"SELECT * FROM {sessions(_ACTIONS_WITH_USER, 5, _ACTIVITY_AGGREGATES)}"

_BOOSTED_SPANS_BODY = f"""
boosts AS (
    SELECT *, event_time + to_minutes(least(greatest(score, 1), 20)) AS over_at
    FROM kept WHERE team IS NOT NULL),
flagged AS (
    SELECT *, coalesce(event_time >= max(over_at) OVER earlier, true)::INT AS opens FROM boosts
    WINDOW earlier AS (PARTITION BY team ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT team, min(event_time) AS window_start, max(over_at) AS window_end, {_ACTIVITY_AGGREGATES}
FROM (SELECT *, sum(opens) OVER (PARTITION BY team ORDER BY event_time) AS span FROM flagged) GROUP BY team, span
"""

BOOSTED_SPANS = f"WITH kept AS {_ACTIONS_WITH_SCORE}, {_BOOSTED_SPANS_BODY}"

FINAL_BOOSTED_SPANS = f"""
WITH kept AS (SELECT * FROM {_ACTIONS_WITH_SCORE} WHERE arrival_time < event_time + INTERVAL 1 HOUR), {_BOOSTED_SPANS_BODY}
"""

TEAM_AND_GAME_SCORES = f"""
WITH teams AS (
    SELECT team, window_start, sum(score)::BIGINT AS team_score FROM {_periodic_windows_sql(_ACTIONS_WITH_SCORE, 10, 10)} GROUP BY ALL),
game AS (
    SELECT window_start AS side_start, sum(score)::BIGINT AS side_score FROM {_periodic_windows_sql(_ACTIONS_WITH_SCORE, 60, 15)} GROUP BY ALL)
SELECT * FROM teams
JOIN game ON side_start < window_start + INTERVAL 10 MINUTE AND side_start >= window_start - INTERVAL 50 MINUTE
QUALIFY side_start = min(side_start) OVER (PARTITION BY team, window_start)
"""

COMPLETE_ACTIONS = f"SELECT * EXCLUDE (arrival_time) FROM {_non_null_actions_sql('user_name', 'score', 'event_time')}"

FIRST_DELIVERIES = f"""
SELECT window_start, action_id, delivery_id, user_name, team, score FROM {_hourly_actions_sql(120)}
QUALIFY row_number() OVER (PARTITION BY window_start, action_id ORDER BY arrival_time, delivery_id) = 1
"""

EXACT_HOURLY_USERS = f"""
SELECT window_start, count(*) AS actions, count(DISTINCT user_name) AS distinct_users
FROM {_hourly_actions_sql(120, "user_name")} GROUP BY ALL
"""

EXACT_DISTINCT_COUNTS = """
SELECT if(grouping(team) = 1, 'all', 'team') AS scope, team,
    count(DISTINCT user_name) AS distinct_users, count(DISTINCT action_id) AS distinct_actions
FROM game_actions GROUP BY ROLLUP (team)
"""

DAILY_TEAM_ACTIVITY = f"""
SELECT team, day AT TIME ZONE 'America/Los_Angeles' AS window_start,
    (day + INTERVAL 1 DAY) AT TIME ZONE 'America/Los_Angeles' AS window_end, {_ACTIVITY_AGGREGATES}
FROM (
    SELECT *, (event_time AT TIME ZONE 'America/Los_Angeles')::DATE::TIMESTAMP AS day
    FROM {_non_null_actions_sql("team", "event_time")})
WHERE arrival_time < window_end + INTERVAL 2 HOUR GROUP BY team, day
"""

FINAL_SESSIONS = f"""
WITH kept AS (SELECT * FROM {_ACTIONS_WITH_USER} WHERE arrival_time < event_time + INTERVAL 65 MINUTE)
SELECT * FROM {sessions("kept", 5, _ACTIVITY_AGGREGATES)}
"""

IDLE_ALERTS = f"""
SELECT user_name, event_time AS last_seen, event_time + INTERVAL 30 MINUTE AS alert_time
FROM (SELECT DISTINCT user_name, event_time FROM {_ACTIONS_WITH_USER} WHERE arrival_time <= event_time + INTERVAL 10 MINUTE)
QUALIFY coalesce(lead(event_time) OVER (PARTITION BY user_name ORDER BY event_time) >= alert_time, true)
"""

RELEASED_ACTIONS = f"""
SELECT delivery_id, user_name, window_start, row_number() OVER in_order AS release_position,
    coalesce(sum(score) OVER in_order, 0)::BIGINT AS running_score
FROM {_hourly_actions_sql(120, "user_name")}
WINDOW in_order AS (PARTITION BY user_name, window_start ORDER BY event_time, delivery_id)
"""

TOTALS_BEFORE_WATERMARK = f"""
WITH delivered AS (SELECT *, {window_start("arrival_time", 1440)} AS step FROM {_ACTIONS_WITH_SCORE} WHERE team IS NOT NULL),
steps AS (
    SELECT step, max(max(event_time)) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 10 MINUTE AS watermark
    FROM delivered GROUP BY step)
SELECT team, window_start, {_ACTIVITY_AGGREGATES} FROM {_periodic_windows_sql("delivered", 60, 15)} JOIN steps USING (step)
WHERE watermark IS NULL OR window_start + INTERVAL 1 HOUR > watermark GROUP BY ALL
"""

ACTIONS_WITH_POSTS = f"""
WITH played AS (SELECT *, {window_start("event_time", 10)} AS window_start FROM game_actions),
posted AS (SELECT *, author AS user_name, {window_start("event_time", 10)} AS window_start FROM chat_posts)
SELECT user_name, window_start, delivery_id, post_id, score FROM played JOIN posted USING (user_name, window_start)
WHERE greatest(played.arrival_time, posted.arrival_time) < window_start + INTERVAL 70 MINUTE
"""

TEAM_CHANGES = f"""
SELECT delivery_id, user_name,
    lag(team) OVER (PARTITION BY user_name ORDER BY arrival_time, delivery_id) AS previous_team, team
FROM {_non_null_actions_sql("user_name", "team")} QUALIFY previous_team <> team
"""

SCORE_MILESTONES = f"""
SELECT delivery_id, team,
    (sum(score) OVER (PARTITION BY team ORDER BY arrival_time, delivery_id))::BIGINT AS total_score,
    floor(total_score / 500)::BIGINT AS level
FROM {_non_null_actions_sql("team", "score")} QUALIFY level > floor((total_score - score) / 500)
"""

TEAM_ROSTERS = f"""
SELECT delivery_id, team, window_start, user_name, is_new,
    count(*) FILTER (is_new) OVER (PARTITION BY team, window_start ORDER BY arrival_time, delivery_id) AS members,
    user_total
FROM (
    SELECT *, row_number() OVER own = 1 AS is_new, (sum(score) OVER own)::BIGINT AS user_total
    FROM {_hourly_actions_sql(120, "team", "user_name", "score")}
    WINDOW own AS (PARTITION BY team, window_start, user_name ORDER BY arrival_time, delivery_id))
"""

HOURLY_DELIVERY_BATCHES = f"""
SELECT team, window_start, (place // 10)::INT AS batch_index, count(*)::INT AS batch_size,
    list(delivery_id ORDER BY place) AS delivery_ids
FROM (
    SELECT *, row_number() OVER (PARTITION BY team, window_start ORDER BY arrival_time, delivery_id) - 1 AS place
    FROM {_hourly_actions_sql(120, "team")})
GROUP BY ALL
"""

PANES_BY_COUNT = f"""
SELECT user_name, window_start, ((actions - 1) // 5)::INT AS pane_index, actions, total_score
FROM (
    SELECT *, row_number() OVER own AS actions, (sum(score) OVER own)::BIGINT AS total_score,
        least(count(*) OVER (PARTITION BY user_name, window_start), 23) AS counted
    FROM {_hourly_actions_sql(0, "user_name", "score")}
    WINDOW own AS (PARTITION BY user_name, window_start ORDER BY arrival_time, delivery_id))
WHERE actions = counted OR (actions < counted AND actions % 5 = 0)
"""

PANES_BY_COUNT_AND_AGE = f"""
WITH RECURSIVE numbered AS (
    SELECT team, window_start, score, row_number() OVER (own ORDER BY arrival_time, delivery_id) AS place,
        1 + count(*) OVER (own ORDER BY epoch_us(arrival_time)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 119999999 FOLLOWING) AS after_old
    FROM {_hourly_actions_sql(0, "team", "score")} WINDOW own AS (PARTITION BY team, window_start)),
cuts AS (
    SELECT unnest(['any', 'all']) AS policy, team, window_start, place,
        unnest([least(place + 5, after_old), greatest(place + 5, after_old)]) AS next_place
    FROM numbered),
panes AS (
    SELECT *, 0 AS pane_index FROM cuts WHERE place = 1
    UNION ALL
    SELECT c.*, pane_index + 1 FROM panes p
    JOIN cuts c ON (c.policy, c.team, c.window_start, c.place) = (p.policy, p.team, p.window_start, p.next_place))
SELECT policy, team, window_start, pane_index, count(*) AS actions, sum(score)::BIGINT AS pane_score
FROM (SELECT * EXCLUDE (place), unnest(range(place, next_place)) AS place FROM panes)
JOIN numbered USING (team, window_start, place) GROUP BY ALL
"""

SEQUENCED_TRIGGER_PANES = f"""
WITH RECURSIVE arrivals AS {_hourly_actions_sql(0, "team", "score")},
early AS (
    SELECT team, window_start, 0 AS turn, min(arrival_time) + INTERVAL 1 MINUTE AS due FROM arrivals GROUP BY ALL
    UNION ALL
    SELECT team, window_start, turn + 1, if(turn = 0, waited,
        time_bucket(INTERVAL 15 MINUTE, waited - INTERVAL 1 MICROSECOND) + INTERVAL 15 MINUTE)
    FROM (
        SELECT team, window_start, turn, min(arrival_time) + INTERVAL 5 MINUTE AS waited
        FROM early JOIN arrivals USING (team, window_start) WHERE arrival_time >= due GROUP BY ALL)),
firings AS (
    SELECT team, window_start, due AS fired_at FROM early WHERE due < window_start + INTERVAL 1 HOUR
    UNION SELECT team, window_start, window_start + INTERVAL 1 HOUR FROM arrivals)
SELECT team, window_start,
    (row_number() OVER (PARTITION BY team, window_start ORDER BY fired_at) - 1)::INT AS pane_index,
    fired_at, sum(score)::BIGINT AS total_score
FROM firings JOIN arrivals USING (team, window_start) WHERE arrival_time < fired_at
GROUP BY team, window_start, fired_at
"""

EARLY_AND_LATE_PANES = f"""
WITH arrivals AS (SELECT *, team AS k FROM {_hourly_actions_sql(120, "team", "score")}),
in_time AS (SELECT * FROM arrivals WHERE arrival_time < window_start + INTERVAL 1 HOUR),
overdue AS (SELECT * FROM arrivals WHERE arrival_time >= window_start + INTERVAL 1 HOUR),
firings AS (
    SELECT k, window_start, 'EARLY' AS timing, due AS fired_at FROM {delayed_firings("in_time", 5)}
    WHERE due < window_start + INTERVAL 1 HOUR
    UNION SELECT k, window_start, 'ON_TIME', window_start + INTERVAL 1 HOUR FROM in_time
    UNION SELECT k, window_start, 'LATE', due FROM {delayed_firings("overdue", 10)}
    WHERE due < window_start + INTERVAL 3 HOUR
    UNION SELECT k, window_start, 'LATE', window_start + INTERVAL 3 HOUR FROM arrivals),
totals AS (
    SELECT k, window_start, timing, fired_at, sum(score)::BIGINT AS total_score
    FROM firings JOIN arrivals USING (k, window_start) WHERE arrival_time < fired_at GROUP BY ALL)
SELECT k AS team, window_start, (row_number() OVER panes - 1)::INT AS pane_index,
    (count(*) FILTER (timing <> 'EARLY') OVER panes - 1)::INT AS non_speculative_index, timing, fired_at,
    fired_at = window_start + INTERVAL 3 HOUR AS is_last,
    total_score - lag(total_score, 1, 0) OVER panes AS pane_score, total_score
FROM totals WINDOW panes AS (PARTITION BY k, window_start ORDER BY fired_at)
"""

TOTALS_WITH_UNIQUE_PROFILE = """
SELECT coalesce(t.user_name, p.user_name) AS user_name, coalesce(actions, 0) AS actions,
    coalesce(points, 0)::BIGINT AS total_score,
    CASE WHEN versions = 1 THEN 'one' WHEN versions > 1 THEN 'several' ELSE 'none' END AS profile_status,
    CASE WHEN versions = 1 THEN only_tier WHEN versions IS NULL THEN 'guest' END AS tier
FROM (SELECT user_name, count(*) AS actions, sum(score) AS points FROM game_actions GROUP BY ALL) t
FULL JOIN (SELECT user_name, count(*) AS versions, max(tier) AS only_tier FROM player_profiles GROUP BY ALL) p
    ON t.user_name IS NOT DISTINCT FROM p.user_name
"""

POSTS_WITH_WINDOW_SCORES = f"""
WITH side AS (
    SELECT {window_start("event_time", 5)} AS window_start, sum(score) AS points FROM game_actions
    WHERE arrival_time < window_start + INTERVAL 5 MINUTE GROUP BY ALL)
SELECT post_id, author, window_start, coalesce(points, 0)::BIGINT AS window_score
FROM (SELECT *, {window_start("event_time", 5)} AS window_start FROM chat_posts) LEFT JOIN side USING (window_start)
WHERE arrival_time < window_start + INTERVAL 65 MINUTE
"""

TEAM_HIGHLIGHTS = f"""
WITH counted AS (SELECT *, team AS k, window_start + INTERVAL 1 HOUR AS ends FROM {_hourly_actions_sql(120, "team", "score")}),
firings AS (
    SELECT k, window_start, 'EARLY' AS timing, due AS fired_at FROM {delayed_firings("counted", 5)}
    WHERE due < window_start + INTERVAL 1 HOUR
    UNION SELECT k, window_start, if(arrival_time < ends, 'ON_TIME', 'LATE'), greatest(arrival_time, ends)
    FROM counted),
covered AS (
    SELECT *, count(*) OVER (PARTITION BY k, window_start, timing, fired_at, score) AS uses
    FROM firings JOIN counted USING (k, window_start)
    WHERE arrival_time < fired_at OR (arrival_time = fired_at AND timing = 'LATE'))
SELECT team, window_start,
    (row_number() OVER (PARTITION BY team, window_start ORDER BY fired_at, timing DESC) - 1)::INT AS pane_index,
    timing, fired_at, list(delivery_id ORDER BY score DESC, delivery_id DESC)[:10] AS top_deliveries,
    first(score ORDER BY uses DESC, score) AS commonest_score, count(DISTINCT user_name) AS players
FROM covered GROUP BY team, window_start, timing, fired_at
"""
