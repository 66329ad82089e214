"""Reference SQL (DuckDB dialect) for the page extractors and request planning."""

_PATH = r"regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1)"


def _param(url: str, name: str) -> str:
    return f"regexp_extract({url}, '[?&]{name}=([^&#]*)', 1)"


_AREAS = f"""areas AS (
  SELECT p.page_id, p.url AS page_url, p.http_status, p.html, p.url,
    replace(regexp_extract(tag, '(?is)\\balt\\s*=\\s*"([^"]*)"', 1), '&amp;', '&') AS alt,
    regexp_extract(p.url, '^([^?#]*/)', 1)
      || replace(regexp_extract(tag, '(?is)\\bhref\\s*=\\s*"([^"]*)"', 1), '&amp;', '&') AS href_url
  FROM raw_pages p, unnest(regexp_extract_all(p.html, '(?is)<area\\b[^>]*>')) AS t(tag)
  WHERE p.http_status = 200)"""

# Provinces from the index page (no query in its URL).
EXTRACT_PROVINCES_SQL = f"""
WITH {_AREAS}
SELECT DISTINCT {_param('href_url', 'prec_no')} AS province_code, alt AS province_name, href_url AS url
FROM areas WHERE {_PATH} LIKE '%index.php' AND url NOT LIKE '%?%' AND {_param('href_url', 'prec_no')} <> ''
"""

# Stations from the station list pages of the latest province scrape.
EXTRACT_CITIES_SQL = f"""
WITH {_AREAS}
SELECT DISTINCT {_param('href_url', 'block_no')} AS city_code, alt AS city_name,
  {_param('href_url', 'prec_no')} AS province_code, href_url AS url
FROM areas
WHERE {_PATH} LIKE '%index.php' AND {_param('url', 'prec_no')} IN
      (SELECT province_code FROM raw_province WHERE scraped_on = (SELECT max(scraped_on) FROM raw_province))
  AND {_param('href_url', 'block_no')} <> ''
"""

_COLS = ["obs_time", "pressure_local_hpa", "pressure_sea_hpa", "precipitation_mm", "air_temperature_c",
         "humidity_pct", "wind_speed_avg_ms", "wind_direction_avg", "wind_speed_max_ms", "wind_direction_max",
         "daylight_min"]

_OBS_PAGES = f"""obs AS (
  SELECT url, first(html ORDER BY fetched_at, page_id) AS html,
    TRY_CAST(make_date(TRY_CAST(any_value({_param('url', 'year')}) AS INT),
                       TRY_CAST(any_value({_param('url', 'month')}) AS INT),
                       TRY_CAST(any_value({_param('url', 'day')}) AS INT)) AS DATE) AS input_date,
    any_value({_param('url', 'prec_no')}) AS province_code, any_value({_param('url', 'block_no')}) AS city_code
  FROM raw_pages
  WHERE http_status = 200 AND {_PATH} LIKE '%10min_s1.php'
    AND {_param('url', 'prec_no')} <> '' AND {_param('url', 'block_no')} <> '' AND {_param('url', 'year')} <> ''
    AND {_param('url', 'month')} <> '' AND {_param('url', 'day')} <> ''
  GROUP BY url)"""

def _rows(source: str) -> str:
    return f"""cells AS (
  SELECT input_date, province_code, city_code,
         regexp_extract_all(tr, '(?s)<td\\b[^>]*>(.*?)</td>', 1) AS td
  FROM {source}, unnest(regexp_extract_all(html, '(?s)<tr\\b[^>]*>(.*?)</tr>', 1)) AS t(tr))"""


_SELECT_ROWS = "SELECT input_date, province_code, city_code, " + ", ".join(
    f"nullif(td[{i + 1}], '') AS {c}" for i, c in enumerate(_COLS)) + " FROM cells WHERE len(td) = 11"

# 10-minute rows from station-day pages.
EXTRACT_OBSERVATIONS_SQL = f"WITH {_OBS_PAGES}, {_rows('obs')} {_SELECT_ROWS}"

# Rows the repair job loads: pages of station-days from 2025-05-01 to 2025-06-11 that have no readings.
BACKFILL_DAYS_SQL = f"""WITH {_OBS_PAGES},
todo AS (SELECT * FROM obs o WHERE o.input_date BETWEEN DATE '2025-05-01' AND DATE '2025-06-11'
         AND NOT EXISTS (SELECT 1 FROM raw_weather w WHERE w.input_date = o.input_date
                         AND w.province_code = o.province_code AND w.city_code = o.city_code)),
{_rows('todo')} {_SELECT_ROWS}"""

# Pages that yield no rows, with the reason.
EXTRACT_FAILURES_SQL = f"""
WITH k AS (
  SELECT page_id, url, http_status, html,
    CASE WHEN {_PATH} LIKE '%10min_s1.php' THEN 'observations'
         WHEN {_PATH} LIKE '%index.php' AND {_param('url', 'prec_no')} <> '' THEN 'stations'
         ELSE 'provinces' END AS kind
  FROM raw_pages),
y AS (
  SELECT *,
    CASE kind
      WHEN 'observations' THEN len(list_filter(regexp_extract_all(html, '(?s)<tr\\b[^>]*>(.*?)</tr>', 1),
                                   lambda x: len(regexp_extract_all(x, '(?s)<td\\b[^>]*>(.*?)</td>', 1)) = 11)) > 0
      WHEN 'stations' THEN len(list_filter(regexp_extract_all(html, '(?is)<area\\b[^>]*>'),
             lambda x: regexp_extract(replace(regexp_extract(x, '(?is)\\bhref\\s*=\\s*"([^"]*)"', 1), '&amp;', '&'),
                                 '[?&]prec_no=([^&#]*)', 1) <> ''
              AND regexp_extract(replace(regexp_extract(x, '(?is)\\bhref\\s*=\\s*"([^"]*)"', 1), '&amp;', '&'),
                                 '[?&]block_no=([^&#]*)', 1) <> '')) > 0
      ELSE len(list_filter(regexp_extract_all(html, '(?is)<area\\b[^>]*>'),
             lambda x: regexp_extract(replace(regexp_extract(x, '(?is)\\bhref\\s*=\\s*"([^"]*)"', 1), '&amp;', '&'),
                                 '[?&]prec_no=([^&#]*)', 1) <> '')) > 0
    END AS yields,
    strpos(reverse(html), 'rt<') AS o, strpos(reverse(html), '>rt/<') AS c
  FROM k)
SELECT page_id, url, kind, http_status,
  CASE WHEN http_status <> 200 THEN 'status'
       WHEN html IS NULL OR NOT coalesce(yields, false) THEN 'empty'
       WHEN kind = 'observations' AND o > 0 AND (c = 0 OR o < c) THEN 'partial' END AS reason
FROM y
WHERE http_status <> 200 OR html IS NULL OR NOT coalesce(yields, false)
   OR (kind = 'observations' AND o > 0 AND (c = 0 OR o < c))
"""

# Page URLs per current station and date from 2025-06-12 to 2025-06-14.
PLAN_REQUESTS_SQL = """
WITH s AS (SELECT DISTINCT city_code, province_code FROM raw_city
           WHERE scraped_on = (SELECT max(scraped_on) FROM raw_city)
             AND city_code IS NOT NULL AND city_code NOT IN ('N/A', '00', '47639')),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-06-12', DATE '2025-06-14', INTERVAL 1 DAY)) AS DATE) AS input_date)
SELECT city_code, province_code, input_date,
  'https://obs-archive.example.jp/stats/view/10min_s1.php?prec_no=' || province_code || '&block_no=' || city_code
  || '&year=' || year(input_date) || '&month=' || month(input_date) || '&day=' || day(input_date) || '&view='
  AS url
FROM s, d
"""
