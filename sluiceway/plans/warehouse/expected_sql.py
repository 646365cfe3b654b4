"""DuckDB SQL for the expected results of the table, entity and cell jobs."""

from sluiceway.plans.sql_fragments import (
    json_integer,
    json_type,
    json_objects,
    json_string,
    number,
)

_LINES = json_objects("profile_lines")
_INTEGER_PATTERN = "-?[0-9]+"
_QUALIFY_LATEST_PROFILE = "QUALIFY row_number() OVER (PARTITION BY customer_identifier ORDER BY p.updated_at DESC) = 1"
_CURRENT_PROFILES = f"""(
    SELECT customer_identifier AS key_name, * FROM player_profiles p WHERE customer_identifier <> '' {_QUALIFY_LATEST_PROFILE})"""
_SCALAR_COLUMNS_AS_TEXT = """joined_on::VARCHAR AS joined_on, (p.updated_at AT TIME ZONE 'UTC')::VARCHAR || ' UTC' AS updated_at,
    to_base64(avatar) AS avatar"""
_NESTED_COLUMNS_AS_TEXT = """
    CASE WHEN phone_number IS NOT NULL THEN '{' || concat_ws(',', '"area_code":"' || phone_number.area_code || '"',
        '"local_number":"' || phone_number.local_number || '"') || '}' END AS phone_number,
    to_json(children)::VARCHAR AS children"""
_ENTITY_KEY = "'main' AS namespace, 'profile' AS kind, customer_identifier AS key_name"


def _is_null_or_integer_sql(path: str) -> str:
    return f"({json_type(path)} = 'NULL' OR {json_integer(path, 'BIGINT', _INTEGER_PATTERN)} IS NOT NULL)"


ALL_PROFILES = "SELECT * FROM player_profiles"

VALID_PEOPLE = f"""
SELECT line_id, {json_string("full_name")} AS full_name, {json_string("tier")} AS tier,
    {json_integer("age", "BIGINT", _INTEGER_PATTERN)} AS age,
    CASE WHEN {json_type("phone_number")} = 'OBJECT' THEN struct_pack(
        area_code := {json_integer("phone_number.area_code", "BIGINT", _INTEGER_PATTERN)},
        local_number := {json_integer("phone_number.local_number", "BIGINT", _INTEGER_PATTERN)}) END AS phone_number,
    j ->> '$.children[*]' AS children
FROM {_LINES}
WHERE full_name IS NOT NULL AND {json_type("tier")} IN ('NULL', 'VARCHAR') AND {_is_null_or_integer_sql("age")}
    AND {json_type("phone_number")} IN ('NULL', 'OBJECT')
    AND {_is_null_or_integer_sql("phone_number.area_code")} AND {_is_null_or_integer_sql("phone_number.local_number")}
    AND {json_type("children")} IN ('NULL', 'ARRAY') AND list_has_all(['VARCHAR'], json_type(j, '$.children[*]'))
"""

REJECTED_LINES = f"""
SELECT line_id, line,
    CASE WHEN j IS NULL THEN 'malformed'
        WHEN {json_type("customer_identifier")} = 'NULL' THEN 'missing_required'
        WHEN NOT ({json_type("customer_identifier")} = 'VARCHAR' AND {json_type("is_active")} IN ('NULL', 'BOOLEAN')
            AND {_is_null_or_integer_sql("age")} AND {_is_null_or_integer_sql("lifetime_points")}) THEN 'wrong_type' END AS reason
FROM {_LINES} WHERE reason IS NOT NULL
"""

EVENT_COUNTS_BY_THRESHOLD = """
SELECT min_mentions, actiongeo_countrycode, count(*) AS event_count
FROM (SELECT *, unnest([5, 20]) AS min_mentions FROM news_events) WHERE num_mentions >= min_mentions GROUP BY ALL
"""

EVENTS_IN_SELECTED_MONTHS = """
SELECT coalesce(strftime(date_added AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS added_month,
    event_id, actiongeo_countrycode, num_mentions, date_added
FROM news_events WHERE added_month LIKE '2023-%' OR date_added IS NULL
"""

PROFILES_BY_TIER_TABLE = """
SELECT 'profiles_' || coalesce(lower(regexp_replace(tier, '[^A-Za-z0-9]', '_', 'g')), 'none') AS destination,
    customer_identifier, user_name, updated_at, if(destination = 'profiles_free', NULL, balance) AS balance
FROM player_profiles
"""

EXPORTED_MEMBERS = f"""
SELECT customer_identifier, lifetime_points::VARCHAR AS lifetime_points, balance, is_active, {_SCALAR_COLUMNS_AS_TEXT},
    children, phone_number.area_code::VARCHAR AS area_code
FROM player_profiles p
"""

TYPED_ENTITIES = f"""
SELECT {_ENTITY_KEY}, customer_identifier, user_name, full_name, tier, p.age::INT AS age,
    p.lifetime_points::INT AS lifetime_points, balance::FLOAT AS balance, is_active, {_SCALAR_COLUMNS_AS_TEXT},
    {_NESTED_COLUMNS_AS_TEXT}, notes
FROM player_profiles p
WHERE customer_identifier <> '' AND p.age IS NOT DISTINCT FROM TRY_CAST(p.age AS INT)
    AND p.lifetime_points IS NOT DISTINCT FROM TRY_CAST(p.lifetime_points AS INT)
{_QUALIFY_LATEST_PROFILE}
"""

TEXT_ENTITIES_WITH_NUMERIC_BALANCE = f"""
SELECT {_ENTITY_KEY}, customer_identifier, user_name, full_name, tier, age::VARCHAR AS age,
    lifetime_points::VARCHAR AS lifetime_points, balance, is_active::VARCHAR AS is_active, {_SCALAR_COLUMNS_AS_TEXT},
    {_NESTED_COLUMNS_AS_TEXT}, notes
FROM player_profiles p WHERE customer_identifier <> '' {_QUALIFY_LATEST_PROFILE}
"""

_JSON_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_JSON_PROPERTIES = {
    **{
        name: json_string(name)
        for name in ("customer_identifier", "user_name", "full_name", "tier")
    },
    **{
        name: f"if(json_type(j, '$.{name}') = 'NULL', 0, {json_integer(name, 'INT', '[+-]?[0-9]+')})"
        for name in ("age", "lifetime_points")
    },
    "balance": f"""if(json_type(j, '$.balance') = 'NULL', 0, {number("(j ->> 'balance')", _JSON_NUMBER_PATTERN, "FLOAT")})""",
    "is_active": """CASE WHEN json_type(j, '$.is_active') IN ('NULL', 'BOOLEAN', 'VARCHAR')
        THEN coalesce(lower(j ->> 'is_active') = 'true', false) END""",
    **{name: json_string(name) for name in ("joined_on", "updated_at", "avatar")},
    **{name: f"(j ->> '{name}')" for name in ("phone_number", "children")},
    "notes": json_string("notes"),
}

ENTITIES_FROM_JSON = f"""
SELECT {_ENTITY_KEY}, {", ".join(_JSON_PROPERTIES)}
FROM (SELECT line_id, j, {", ".join(f"{value} AS {name}" for name, value in _JSON_PROPERTIES.items())} FROM {_LINES})
WHERE customer_identifier <> ''
    AND len(json_keys(j)) = {" + ".join(f"({name} IS NOT NULL)::INT" for name in _JSON_PROPERTIES)}
QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_identifier)
"""

MERGED_ENTITIES = f"""
WITH changes AS (
    SELECT {json_string("customer_identifier")} AS key_name, {json_string("user_name")} AS user_name,
        {json_string("full_name")} AS full_name, {json_string("tier")} AS tier
    FROM {_LINES} WHERE key_name <> '' QUALIFY line_id = max(line_id) OVER (PARTITION BY key_name))
SELECT *, if(key_name IN (SELECT key_name FROM {_CURRENT_PROFILES}), 'replaced', 'inserted') AS outcome FROM changes
UNION ALL
SELECT key_name, user_name, full_name, tier, 'kept' FROM {_CURRENT_PROFILES} ANTI JOIN changes USING (key_name)
"""

REMAINING_ENTITIES = f"""
SELECT key_name, user_name, is_active, updated_at FROM {_CURRENT_PROFILES}
ANTI JOIN (
    SELECT {json_string("customer_identifier")} AS key_name FROM {_LINES} WHERE (j -> 'is_active')::VARCHAR = 'false'
) USING (key_name)
WHERE is_active IS DISTINCT FROM false
"""

LIVE_CELLS = """
WITH valid AS (
    SELECT * FROM cell_mutations
    QUALIFY bool_and(CASE mutation
        WHEN 'set_cell' THEN column_family || qualifier IS NOT NULL AND cell_time IS NOT NULL AND cell_value IS NOT NULL
        WHEN 'delete_column' THEN column_family || qualifier IS NOT NULL
        WHEN 'delete_family' THEN column_family IS NOT NULL
        ELSE mutation = 'delete_row' END) OVER (PARTITION BY group_id))
SELECT row_key, column_family, qualifier, cell_time, cell_value FROM valid w
WHERE mutation = 'set_cell' AND NOT EXISTS (
    SELECT 1 FROM valid later
    WHERE later.row_key = w.row_key AND later.mutation_id > w.mutation_id
        AND (later.mutation = 'delete_row' OR later.column_family = w.column_family
            AND (later.mutation = 'delete_family' OR later.qualifier = w.qualifier
                AND (later.mutation = 'delete_column' OR later.cell_time = w.cell_time))))
"""

LATEST_CELLS = f"""
SELECT row_key, column_family, qualifier, count(*) AS versions, max(c.cell_time) AS cell_time,
    arg_max(cell_value, c.cell_time) AS cell_value
FROM ({LIVE_CELLS}) c GROUP BY ALL
"""

LATEST_STATS_IN_RANGE = f"""
SELECT row_key, qualifier, cell_time, cell_value FROM ({LATEST_CELLS})
WHERE row_key >= 'dune#' AND row_key < 'marsh#' AND column_family = 'stats'
"""
