"""Reference SQL (DuckDB dialect) for the load guard, date mark and daily-run replays."""

from stationflow.operators.daily_sql import _mean

_UTC_TS = "timezone('UTC', loaded_at)"

# First daily run (04:00 UTC, from 2025-05-02) that sees each reading, and the fact's mark before it.
MARKED_CTE = f"""
r AS (SELECT *, greatest(DATE '2025-05-02',
        CASE WHEN {_UTC_TS} - INTERVAL 4 HOUR = CAST(CAST({_UTC_TS} - INTERVAL 4 HOUR AS DATE) AS TIMESTAMP)
             THEN CAST({_UTC_TS} - INTERVAL 4 HOUR AS DATE)
             ELSE CAST({_UTC_TS} - INTERVAL 4 HOUR AS DATE) + 1 END) AS run_date
      FROM raw_weather),
pr AS (SELECT run_date, max(input_date) AS run_max FROM r GROUP BY run_date),
mk AS (SELECT run_date, max(run_max) OVER (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS mark FROM pr),
m AS (SELECT r.*, mk.mark, mk.mark IS NULL OR r.input_date > mk.mark AS entered FROM r JOIN mk USING (run_date))"""

# Readings after the mark 2025-06-01.
FILTER_AFTER_HIGH_WATER_SQL = """
SELECT input_date, province_code, city_code, obs_time, air_temperature_c, source_file, loaded_at
FROM raw_weather WHERE input_date > DATE '2025-06-01'
"""

# Guard decision for the run ending 2025-06-13.
LOAD_GUARD_SQL = """
SELECT DATE '2025-06-12' AS business_date, max(input_date) AS max_date,
  max(input_date) IS NULL OR DATE '2025-06-12' > max(input_date) AS should_load,
  'weather-20250612.csv' AS file_name
FROM raw_weather
"""

# Business date forms per interval end (UTC load dates).
BUSINESS_DATE_SQL = f"""
SELECT interval_end, interval_end - 1 AS business_date, strftime(interval_end - 1, '%Y%m%d') AS file_date,
  strftime(interval_end - 1, '%Y/%m/%d') AS request_date, strftime(interval_end - 1, '%Y-%m-%d') AS iso_date
FROM (SELECT DISTINCT CAST({_UTC_TS} AS DATE) AS interval_end FROM raw_weather)
"""

_ALL = ["input_date", "province_code", "city_code", "obs_time", "pressure_local_hpa", "pressure_sea_hpa",
        "precipitation_mm", "air_temperature_c", "humidity_pct", "wind_speed_avg_ms", "wind_direction_avg",
        "wind_speed_max_ms", "wind_direction_max", "daylight_min", "source_file", "loaded_at"]
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _ALL)

# Ids in key order, starting after 0.
ASSIGN_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER}) AS id, input_date, province_code, city_code, obs_time,
  source_file, loaded_at
FROM raw_weather
"""

# The 10-minute fact after every daily run, ids in run then row order.
FCT_WEATHER_INCREMENTAL_SQL = f"""
WITH {MARKED_CTE}
SELECT {", ".join(_ALL)}
FROM m WHERE entered
"""

# Rows that arrived after their date was passed, per date.
LATE_READINGS_SQL = f"""
WITH {MARKED_CTE}
SELECT input_date, count(*) AS late_rows, count(DISTINCT city_code) AS late_stations,
  CAST(max(CAST({_UTC_TS} AS DATE) - input_date) AS INTEGER) AS max_delay_days
FROM m WHERE NOT entered GROUP BY input_date
"""

# NULL codes in the readings.
CHECK_NOT_NULL_SQL = """
SELECT 'province_code' AS column_name, count(*) FILTER (WHERE province_code IS NULL) AS failures,
  CASE WHEN count(*) FILTER (WHERE province_code IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM raw_weather
UNION ALL
SELECT 'city_code', count(*) FILTER (WHERE city_code IS NULL),
  CASE WHEN count(*) FILTER (WHERE city_code IS NULL) = 0 THEN 'pass' ELSE 'fail' END
FROM raw_weather
"""

# Freshness at 2025-06-12 00:00 UTC.
SOURCE_FRESHNESS_SQL = """
WITH l AS (SELECT max(input_date) AS latest_date FROM raw_weather),
a AS (SELECT latest_date,
        CAST(epoch(TIMESTAMP '2025-06-12 00:00:00') - epoch(CAST(latest_date AS TIMESTAMP)) AS BIGINT)
          AS age_seconds FROM l)
SELECT latest_date, age_seconds,
  CASE WHEN latest_date IS NULL OR age_seconds > 259200 THEN 'error'
       WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

_ACTUAL = f"""actual AS (
  SELECT input_date, province_code, city_code, {_mean('air_temperature_c')} AS actual FROM raw_weather
  WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL
  GROUP BY ALL)"""
