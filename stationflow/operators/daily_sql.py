"""Reference SQL (DuckDB dialect) for the daily roll-ups, used to test the Spark plans.

Exact means are computed in integer millionths: ``S`` is the sum of the values
times 10**6 and ``n`` their count; the mean rounded half away from zero to two
decimals is ``sign(S) * ((2|S| + 10**4 n) // (2 * 10**4 n)) / 100``.
"""

PLAIN = r"regexp_full_match({c}, '-?[0-9]+(\.[0-9]+)?')"


def _units(c: str) -> str:
    return f"CASE WHEN {PLAIN.format(c=c)} THEN CAST(CAST({c} AS DECIMAL(24,6)) * 1000000 AS HUGEINT) END"


def _mean(c: str) -> str:
    s, n = f"sum({_units(c)})", f"count({_units(c)})"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + 10000 * {n}) // (20000 * {n})) AS DOUBLE) / 100 END")


MEASURE_NAMES = ["pressure_local_hpa", "pressure_sea_hpa", "precipitation_mm", "air_temperature_c",
                 "humidity_pct", "wind_speed_avg_ms", "wind_speed_max_ms", "daylight_min"]

MEANS = ", ".join(f"{_mean(m)} AS {m}" for m in MEASURE_NAMES)

# Eight exact daily means per station-day, NULL keys forming their own groups.
DAILY_AVERAGES_SQL = f"""
SELECT input_date, province_code, city_code, {MEANS}
FROM raw_weather GROUP BY input_date, province_code, city_code
"""

# Per direction column: the winning (province, label) per date and station code.
WINNERS_CTE = """
counts AS (
  SELECT 'avg' AS kind, input_date, city_code, province_code, wind_direction_avg AS label, count(*) AS c
  FROM raw_weather WHERE city_code IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'max', input_date, city_code, province_code, wind_direction_max, count(*)
  FROM raw_weather WHERE city_code IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, input_date, city_code
        ORDER BY c DESC, label ASC NULLS LAST, province_code ASC NULLS LAST) AS r FROM counts
), win AS (
  SELECT a.input_date, a.city_code, a.province_code, a.label AS label_avg, m.label AS label_max
  FROM ranked a JOIN ranked m ON a.kind = 'avg' AND m.kind = 'max' AND a.r = 1 AND m.r = 1
   AND a.input_date = m.input_date AND a.city_code = m.city_code AND a.province_code = m.province_code
)"""

# Prevailing directions in English per station-day.
WIND_DAILY_SQL = f"""
WITH {WINNERS_CTE}
SELECT w.input_date, w.province_code, w.city_code,
       da.direction_en AS wind_direction_avg, dm.direction_en AS wind_direction_max
FROM win w
LEFT JOIN wind_directions da ON da.direction_ja = w.label_avg
LEFT JOIN wind_directions dm ON dm.direction_ja = w.label_max
"""

# The daily station fact: means joined to prevailing directions.
WEATHER_DAILY_SQL = f"""
WITH {WINNERS_CTE},
means AS (
  SELECT input_date, province_code, city_code, {MEANS}
  FROM raw_weather
  WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL
  GROUP BY input_date, province_code, city_code
)
SELECT m.*, da.direction_en AS wind_direction_avg, dm.direction_en AS wind_direction_max
FROM means m JOIN win w USING (input_date, province_code, city_code)
LEFT JOIN wind_directions da ON da.direction_ja = w.label_avg
LEFT JOIN wind_directions dm ON dm.direction_ja = w.label_max
"""

# Every reading as stored.
STAGE_SOURCE_SQL = "SELECT * FROM raw_weather"

# Each reading with its eight measures as doubles (plain decimals only).
TRY_CAST_METRICS_SQL = "SELECT input_date, province_code, city_code, obs_time, " + ", ".join(
    f"CASE WHEN {PLAIN.format(c=m)} THEN CAST({m} AS DOUBLE) END AS {m}" for m in MEASURE_NAMES) + \
    " FROM raw_weather"

# Unrounded and rounded daily mean temperature per station-day.
ROUND_METRICS_SQL = f"""
SELECT input_date, province_code, city_code,
  CAST(sum({_units('air_temperature_c')}) AS DOUBLE) / 1000000 / nullif(count({_units('air_temperature_c')}), 0)
    AS raw_mean,
  {_mean('air_temperature_c')} AS rounded
FROM raw_weather GROUP BY input_date, province_code, city_code
"""

# Readings per kind, station-day and label.
DIRECTION_COUNTS_SQL = """
SELECT 'avg' AS kind, input_date, province_code, city_code, wind_direction_avg AS label, count(*) AS count_row
FROM raw_weather GROUP BY ALL
UNION ALL
SELECT 'max', input_date, province_code, city_code, wind_direction_max, count(*) FROM raw_weather GROUP BY ALL
"""

# Mean-wind counts numbered within date and station code.
RANK_DIRECTIONS_SQL = """
WITH c AS (SELECT input_date, province_code, city_code, wind_direction_avg AS label, count(*) AS count_row
           FROM raw_weather GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY input_date, city_code
          ORDER BY count_row DESC, label ASC NULLS LAST, province_code ASC NULLS LAST) AS INTEGER) AS sort_row
FROM c
"""

# Top-1 mean-wind label per date and station code.
DOMINANT_DIRECTION_SQL = f"""
SELECT input_date, city_code, province_code, label, count_row
FROM ({RANK_DIRECTIONS_SQL}) WHERE sort_row = 1
"""

# Distinct mean-wind labels with English names and counts.
TRANSLATE_DIRECTION_SQL = """
SELECT r.label, d.direction_en, r.rows
FROM (SELECT wind_direction_avg AS label, count(*) AS rows FROM raw_weather GROUP BY ALL) r
LEFT JOIN wind_directions d ON d.direction_ja = r.label
"""

# Direction frequencies per station, calm counted as 'Calm'.
WIND_ROSE_SQL = """
WITH lk AS (SELECT direction_ja, direction_en FROM wind_directions UNION ALL SELECT '静穏', 'Calm'),
s AS (SELECT 'avg' AS kind, province_code, city_code, wind_direction_avg AS label FROM raw_weather
      UNION ALL SELECT 'max', province_code, city_code, wind_direction_max FROM raw_weather),
c AS (SELECT kind, province_code, city_code, direction_en, count(*) AS rows
      FROM s JOIN lk ON lk.direction_ja = s.label
      WHERE province_code IS NOT NULL AND city_code IS NOT NULL GROUP BY ALL)
SELECT *, rows / sum(rows) OVER (PARTITION BY kind, province_code, city_code) AS share FROM c
"""
