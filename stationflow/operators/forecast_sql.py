"""Reference SQL (DuckDB dialect) for the forecast reports and the product merge."""

from stationflow.operators.daily_sql import WEATHER_DAILY_SQL, _mean

_ACTUAL = f"""actual AS (
  SELECT input_date, province_code, city_code, {_mean('air_temperature_c')} AS actual FROM raw_weather
  WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL GROUP BY ALL)"""

# Latest forecast per station and day.
LATEST_FORECASTS_SQL = """
SELECT province_code, city_code, input_date, run_date, model_version, air_temperature_c FROM (
  SELECT *, row_number() OVER (PARTITION BY province_code, city_code, input_date
     ORDER BY run_date DESC, created_at DESC, air_temperature_c DESC, model_version DESC) AS r
  FROM temperature_forecasts WHERE air_temperature_c IS NOT NULL) WHERE r = 1
"""

_LATEST_PER_RUN = """f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_date, province_code, city_code, input_date
     ORDER BY created_at DESC, air_temperature_c DESC, model_version DESC) AS r
  FROM temperature_forecasts WHERE air_temperature_c IS NOT NULL) WHERE r = 1)"""

# Forecast error per model version and lead time.
FORECAST_ACCURACY_SQL = f"""
WITH {_ACTUAL}, {_LATEST_PER_RUN}
SELECT model_version, CAST(f.input_date - f.run_date AS INTEGER) AS lead_days, count(*) AS pairs,
  avg(abs(f.air_temperature_c - a.actual)) AS mae, avg(f.air_temperature_c - a.actual) AS bias
FROM f JOIN actual a USING (province_code, city_code, input_date)
WHERE a.actual IS NOT NULL
GROUP BY ALL
"""

# Actual and predicted days per station.
PRODUCT_COVERAGE_SQL = """
SELECT province_code, city_code, count(*) FILTER (WHERE kind = 'actual') AS actual_days,
  count(*) FILTER (WHERE kind = 'predicted') AS predicted_days,
  max(input_date) FILTER (WHERE kind = 'actual') AS last_actual,
  max(input_date) FILTER (WHERE kind = 'predicted') AS last_predicted
FROM published_product GROUP BY ALL
"""

# Product after merging the run of 2025-06-11.
MERGE_DATA_PRODUCT_SQL = f"""
WITH {_ACTUAL}, {_LATEST_PER_RUN},
u AS (
  SELECT province_code, city_code, input_date, actual AS air_temperature_c, 'actual' AS kind, 1 AS p FROM actual
  WHERE actual IS NOT NULL AND input_date BETWEEN DATE '2025-06-02' AND DATE '2025-06-11'
  UNION ALL
  SELECT province_code, city_code, input_date, air_temperature_c, kind,
    CASE WHEN kind = 'actual' THEN 2 ELSE 4 END FROM published_product
  UNION ALL
  SELECT province_code, city_code, input_date, air_temperature_c, 'predicted', 3 FROM f
  WHERE run_date = DATE '2025-06-11')
SELECT province_code, city_code, input_date, air_temperature_c, kind FROM (
  SELECT *, row_number() OVER (PARTITION BY province_code, city_code, input_date
                               ORDER BY p, air_temperature_c, kind) AS r FROM u) WHERE r = 1
"""

# The daily fact's ten days up to 2025-06-11.
PREPARE_TRAINING_DATA_SQL = f"""
SELECT * FROM ({WEATHER_DAILY_SQL}) WHERE input_date BETWEEN DATE '2025-06-02' AND DATE '2025-06-11'
"""

# Forecasts of the latest run with the range that past errors of their model and lead time leave them.
FORECAST_RANGES_SQL = f"""
WITH {_ACTUAL}, {_LATEST_PER_RUN}, r AS (SELECT max(run_date) AS as_of FROM temperature_forecasts),
l AS (SELECT *, CAST(input_date - run_date AS INTEGER) AS lead_days FROM f),
e AS (SELECT model_version, lead_days, count(*) AS n, percentile_disc(0.1) WITHIN GROUP (ORDER BY actual - air_temperature_c) AS lo,
        percentile_disc(0.9) WITHIN GROUP (ORDER BY actual - air_temperature_c) AS hi
      FROM l JOIN actual USING (province_code, city_code, input_date), r
      WHERE run_date < as_of AND input_date <= as_of AND actual IS NOT NULL GROUP BY ALL)
SELECT province_code, city_code, input_date, l.model_version, l.lead_days, air_temperature_c, round(air_temperature_c + lo, 2),
  round(air_temperature_c + hi, 2), coalesce(n, 0)
FROM l JOIN r ON run_date = as_of LEFT JOIN e ON e.model_version = l.model_version AND e.lead_days = l.lead_days
"""
