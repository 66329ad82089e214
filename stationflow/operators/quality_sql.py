"""Reference SQL (DuckDB dialect) for the data tests and profiles."""

from stationflow.operators.daily_sql import MEASURE_NAMES, _mean

_VALUES = ["pressure_local_hpa", "pressure_sea_hpa", "precipitation_mm", "air_temperature_c", "humidity_pct",
           "wind_speed_avg_ms", "wind_direction_avg", "wind_speed_max_ms", "wind_direction_max", "daylight_min",
           "source_file"]

# Measure texts by column and class.
UNPARSABLE_VALUES_SQL = "SELECT column_name, class, count(*) AS rows FROM (" + " UNION ALL ".join(
    f"""SELECT '{m}' AS column_name, CASE WHEN {m} IS NULL THEN 'null'
      WHEN regexp_full_match({m}, '-?[0-9]+(\\.[0-9]+)?') THEN 'number'
      WHEN regexp_full_match({m}, '-?[0-9]+(\\.[0-9]+)? \\)') THEN 'quasi'
      WHEN regexp_full_match({m}, '-?[0-9]+(\\.[0-9]+)? \\]') THEN 'incomplete'
      ELSE {m} END AS class FROM raw_weather""" for m in MEASURE_NAMES) + ") GROUP BY ALL"

# Slots and repeats per station-day.
STATION_DAY_COMPLETENESS_SQL = f"""
WITH k AS (SELECT * FROM raw_weather
           WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL),
d AS (SELECT input_date, province_code, city_code, count(*) AS n
      FROM (SELECT DISTINCT input_date, province_code, city_code, obs_time, {", ".join(_VALUES)} FROM k)
      GROUP BY ALL)
SELECT input_date, province_code, city_code, count(*) AS rows, count(DISTINCT obs_time) AS slots,
  144 - count(DISTINCT obs_time) AS missing_slots, count(*) - any_value(d.n) AS repeated_rows
FROM k JOIN d USING (input_date, province_code, city_code) GROUP BY ALL
"""

_KEY4 = "input_date, province_code, city_code, obs_time"

# Reading keys loaded more than once.
REPEATED_READINGS_SQL = f"""
SELECT {_KEY4}, count(*) AS copies, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at,
  count(DISTINCT ({", ".join(_VALUES[:-1])})) > 1 AS differing
FROM raw_weather GROUP BY {_KEY4} HAVING count(*) > 1
"""

# Reading pairs unknown to every station scrape.
ORPHAN_READINGS_SQL = """
SELECT w.province_code, w.city_code, count(*) AS rows, min(input_date) AS first_date, max(input_date) AS last_date
FROM raw_weather w
WHERE NOT EXISTS (SELECT 1 FROM raw_city c WHERE c.city_code = w.city_code AND c.province_code = w.province_code)
GROUP BY ALL
"""

_OBS = """obs AS (
  SELECT url, fetched_at, http_status, page_id, html,
    regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
    regexp_extract(url, '[?&]prec_no=([^&#]*)', 1) AS prec_no,
    regexp_extract(url, '[?&]block_no=([^&#]*)', 1) AS block_no,
    regexp_extract(url, '[?&]year=([^&#]*)', 1) AS y,
    regexp_extract(url, '[?&]month=([^&#]*)', 1) AS mo,
    regexp_extract(url, '[?&]day=([^&#]*)', 1) AS d
  FROM raw_pages)"""

# Days missing inside each station's span, with the latest page status.
MISSING_STATION_DAYS_SQL = f"""
WITH {_OBS},
sd AS (SELECT DISTINCT province_code, city_code, input_date FROM raw_weather
       WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL),
span AS (SELECT province_code, city_code, min(input_date) AS a, max(input_date) AS b FROM sd GROUP BY ALL),
every AS (SELECT province_code, city_code, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS input_date
          FROM span),
pg AS (SELECT prec_no AS province_code, block_no AS city_code,
         make_date(CAST(y AS INT), CAST(mo AS INT), CAST(d AS INT)) AS input_date,
         last(http_status ORDER BY fetched_at, page_id) AS page_status
       FROM obs WHERE path LIKE '%10min_s1.php' AND y <> '' AND mo <> '' AND d <> '' GROUP BY ALL)
SELECT e.province_code, e.city_code, e.input_date, pg.page_status
FROM every e LEFT JOIN pg USING (province_code, city_code, input_date)
WHERE NOT EXISTS (SELECT 1 FROM sd WHERE sd.province_code = e.province_code AND sd.city_code = e.city_code
                  AND sd.input_date = e.input_date)
"""

# Daily province means with names.
PROVINCE_DAILY_MEANS_SQL = f"""
WITH st AS (
  SELECT input_date, province_code, city_code, {_mean('air_temperature_c')} AS t, {_mean('humidity_pct')} AS h
  FROM raw_weather WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL
  GROUP BY ALL),
jp AS (SELECT province_code, min(province_name) AS province_name FROM raw_province
       WHERE scraped_on = (SELECT max(scraped_on) FROM raw_province) GROUP BY ALL),
en AS (SELECT province_code, min(province_name) AS province_en FROM province_names GROUP BY ALL)
SELECT st.input_date, st.province_code, jp.province_name, en.province_en, count(t) AS stations,
  avg(t) AS air_temperature_c, avg(h) AS humidity_pct
FROM st LEFT JOIN jp USING (province_code) LEFT JOIN en USING (province_code)
GROUP BY st.input_date, st.province_code, jp.province_name, en.province_en
"""

_WHOLE = r"CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?') THEN CAST({0} AS DECIMAL(34,12)) END"


def _slot(measure: str, value: str | None = None) -> str:
    value = value or _WHOLE.format(measure)
    return f"""(SELECT DISTINCT ON (input_date, province_code, city_code, obs_time) input_date, province_code, city_code, obs_time, x
    FROM (SELECT *, {value} AS x FROM k) WHERE x IS NOT NULL
    ORDER BY input_date, province_code, city_code, obs_time, loaded_at DESC, x DESC)"""


# Extremes with their times, and totals, per station-day.
DAILY_EXTREMES_SQL = f"""
WITH k AS (SELECT * FROM raw_weather WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL),
d AS (SELECT input_date, province_code, city_code, count(DISTINCT obs_time) AS readings FROM k GROUP BY ALL),
t AS (SELECT input_date, province_code, city_code, CAST(max(x) AS DOUBLE) AS hi, arg_min(obs_time, struct_pack(a := -x, b := obs_time)) AS hi_time,
        CAST(min(x) AS DOUBLE) AS lo, arg_min(obs_time, struct_pack(a := x, b := obs_time)) AS lo_time
      FROM {_slot('air_temperature_c')} GROUP BY ALL),
g AS (SELECT input_date, province_code, city_code, CAST(max(x) AS DOUBLE) AS gust, arg_min(obs_time, struct_pack(a := -x, b := obs_time)) AS gust_time
      FROM {_slot('wind_speed_max_ms')} GROUP BY ALL),
p AS (SELECT input_date, province_code, city_code, CAST(sum(x) AS DOUBLE) AS rain
      FROM {_slot('precipitation_mm', "CASE WHEN precipitation_mm = '--' THEN 0 ELSE " + _WHOLE.format('precipitation_mm') + " END")} GROUP BY ALL),
s AS (SELECT input_date, province_code, city_code, CAST(sum(x) AS DOUBLE) AS sun FROM {_slot('daylight_min')} GROUP BY ALL)
SELECT d.*, hi, hi_time, lo, lo_time, gust, gust_time, rain, sun FROM d
LEFT JOIN t USING (input_date, province_code, city_code) LEFT JOIN g USING (input_date, province_code, city_code)
LEFT JOIN p USING (input_date, province_code, city_code) LEFT JOIN s USING (input_date, province_code, city_code)
"""
