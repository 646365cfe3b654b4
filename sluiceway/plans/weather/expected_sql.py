"""DuckDB SQL queries that define the expected results of the weather reports."""

from sluiceway.plans.sql_fragments import number

_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
_DAILY_READINGS = f"""(
    SELECT {number("obs_year", "[0-9]{1,9}", "INT")} AS year, {number("obs_month", "[0-9]{1,9}", "INT")} AS month,
        {number("obs_day", "[0-9]{1,9}", "INT")} AS day, {number("w.mean_temp", _DECIMAL, "DOUBLE")} AS mean_temp,
        tornado
    FROM weather_days w)"""

TORNADOES_PER_MONTH = f"""
SELECT month, count(*) AS tornado_count FROM {_DAILY_READINGS} WHERE tornado AND month IS NOT NULL GROUP BY month
"""

MAX_TEMP_PER_MONTH = f"""
SELECT month, max(mean_temp) AS max_mean_temp FROM {_DAILY_READINGS} WHERE month + mean_temp IS NOT NULL GROUP BY month
"""

COLD_JULY_DAYS = f"""
SELECT year, month, day, mean_temp FROM {_DAILY_READINGS} WHERE mean_temp + year + month + day IS NOT NULL
QUALIFY month = 7 AND mean_temp::DECIMAL(18, 6) * count(*) OVER () < sum(mean_temp::DECIMAL(18, 6)) OVER ()
"""

WIND_DEVIATION_FROM_GLOBAL_MEAN = """
SELECT station_number, count(*) AS readings, count(*) FILTER (mean_wind_speed > overall) AS readings_above,
    sqrt(avg((mean_wind_speed - overall) ** 2)) AS spread, max(mean_wind_speed) AS strongest
FROM (SELECT *, favg(mean_wind_speed) OVER () AS overall FROM weather_days WHERE isfinite(mean_wind_speed))
GROUP BY station_number
"""
