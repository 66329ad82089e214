"""Reference SQL (DuckDB dialect) for the dimensions and the station history, used to test the Spark plans."""

from stationflow.operators.daily_sql import _mean

_SENTINEL = "city_code IS NOT NULL AND city_code NOT IN ('N/A', '00', '47639')"

# Station rows without placeholder codes.
FILTER_SENTINEL_CITIES_SQL = f"SELECT * FROM raw_city WHERE {_SENTINEL}"

# Whole-row distinct station rows.
DISTINCT_CITIES_SQL = "SELECT DISTINCT * FROM raw_city"

# Latest province scrape with English names.
DIM_PROVINCE_SQL = """
SELECT p.province_code, p.province_name, n.province_name AS province_en, p.url
FROM raw_province p LEFT JOIN province_names n ON n.province_code = p.province_code
WHERE p.scraped_on = (SELECT max(scraped_on) FROM raw_province)
"""

# Latest station scrape, cleaned, with English names.
DIM_CITY_SQL = f"""
WITH c AS (SELECT DISTINCT city_code, city_name, province_code, url FROM raw_city
           WHERE scraped_on = (SELECT max(scraped_on) FROM raw_city) AND {_SENTINEL})
SELECT c.city_code, c.city_name, n.city_name AS city_en, c.province_code, c.url
FROM c LEFT JOIN city_names n ON n.city_code = c.city_code
"""

# Current codes without names, and unused seed codes.
UNMATCHED_NAMES_SQL = f"""
WITH cp AS (SELECT DISTINCT province_code AS code FROM raw_province
            WHERE scraped_on = (SELECT max(scraped_on) FROM raw_province)),
cc AS (SELECT DISTINCT city_code AS code FROM raw_city
       WHERE scraped_on = (SELECT max(scraped_on) FROM raw_city) AND {_SENTINEL}),
sp AS (SELECT DISTINCT province_code AS code FROM province_names),
sc AS (SELECT DISTINCT city_code AS code FROM city_names)
SELECT 'province' AS entity, code, 'no_name' AS problem FROM cp WHERE code NOT IN (SELECT code FROM sp)
UNION ALL SELECT 'province', code, 'unused' FROM sp WHERE code NOT IN (SELECT code FROM cp)
UNION ALL SELECT 'city', code, 'no_name' FROM cc WHERE code NOT IN (SELECT code FROM sc)
UNION ALL SELECT 'city', code, 'unused' FROM sc WHERE code NOT IN (SELECT code FROM cc)
"""


def _history_ctes(table: str, key: str, tracked: list[str], where: str = "TRUE") -> str:
    """CTEs ``e`` (entries), ``h`` (key x scrape grid without conflicting entries, with ``is_start``)."""
    cols = ", ".join(tracked)
    mins = ", ".join(f"min({c}) AS {c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    return f"""
src AS (SELECT DISTINCT scraped_on, {key}, {cols} FROM {table} WHERE {where}),
runs AS (SELECT DISTINCT scraped_on FROM {table}),
e AS (SELECT scraped_on, {key}, count(*) AS n, {mins} FROM src GROUP BY scraped_on, {key}),
grid AS (SELECT k.{key}, r.scraped_on, e.n, {", ".join("e." + c for c in tracked)}
         FROM (SELECT DISTINCT {key} FROM e) k CROSS JOIN runs r
         LEFT JOIN e ON e.{key} = k.{key} AND e.scraped_on = r.scraped_on),
f AS (SELECT * FROM grid WHERE n IS NULL OR n = 1),
g AS (SELECT *, lag(n) OVER w AS pn, {lags} FROM f WINDOW w AS (PARTITION BY {key} ORDER BY scraped_on)),
h AS (SELECT *, n = 1 AND (pn IS NULL OR {differs}) AS is_start FROM g),
v AS (SELECT s.{key}, {", ".join("s." + c for c in tracked)}, s.scraped_on AS from_run,
        (SELECT min(b.scraped_on) FROM h b WHERE b.{key} = s.{key} AND b.scraped_on > s.scraped_on
           AND (b.n IS NULL OR b.is_start)) AS to_run
      FROM h s WHERE s.is_start)"""


def _utc(d: str) -> str:
    return f"(CAST({d} AS TIMESTAMP) AT TIME ZONE 'UTC')"


def _history_select(key: str, columns: list[str], en_table: str, en_name: str, en_col: str) -> str:
    """History rows; ``columns`` lists the tracked columns and ``en_col`` in output order."""
    picked = ", ".join("n.en AS " + en_col if c == en_col else "v." + c for c in columns)
    return f"""
SELECT row_number() OVER (ORDER BY v.{key}, v.from_run) AS id, v.{key}, {picked},
  md5(v.{key} || '|' || strftime(v.from_run, '%Y-%m-%d') || ' 00:00:00') AS scd_id,
  {_utc("v.from_run")} AS updated_at, {_utc("v.from_run")} AS valid_from, {_utc("v.to_run")} AS valid_to
FROM v LEFT JOIN (SELECT {key}, min({en_name}) AS en FROM {en_table} GROUP BY {key}) n ON n.{key} = v.{key}"""


_CITY = ["city_name", "province_code", "url"]
_PROV = ["province_name", "url"]

# Type-2 history of stations, replayed over every scrape.
SCD_CITY_SQL = ("WITH " + _history_ctes("raw_city", "city_code", _CITY, _SENTINEL)
                + _history_select("city_code", ["city_name", "city_en", "province_code", "url"],
                                  "city_names", "city_name", "city_en"))

# Type-2 history of provinces, replayed over every scrape.
SCD_PROVINCE_SQL = ("WITH " + _history_ctes("raw_province", "province_code", _PROV)
                    + _history_select("province_code", ["province_name", "province_en", "url"],
                                      "province_names", "province_name", "province_en"))

# Open station versions after the last scrape.
CURRENT_STATIONS_SQL = f"""
SELECT city_code, city_name, city_en, province_code, url, valid_from FROM ({SCD_CITY_SQL}) WHERE valid_to IS NULL
"""

# Closings of provinces that left the list.
SCD_CLOSE_DELETED_SQL = "WITH " + _history_ctes("raw_province", "province_code", _PROV) + f"""
SELECT province_code, {_utc("scraped_on")} AS closed_at FROM (
  SELECT *, lag(n) OVER (PARTITION BY province_code ORDER BY scraped_on) AS prev_n FROM f)
WHERE n IS NULL AND prev_n = 1
"""

# Per scrape and province: opened, changed, closed or unchanged stations.
STATION_CHANGES_PER_RUN_SQL = "WITH " + _history_ctes("raw_city", "city_code", _CITY, _SENTINEL) + """,
o AS (
  SELECT scraped_on, province_code,
         CASE WHEN pn IS NULL THEN 'opened' WHEN is_start THEN 'changed' ELSE 'unchanged' END AS outcome
  FROM h WHERE n = 1
  UNION ALL
  SELECT scraped_on, p_province_code, 'closed' FROM h WHERE n IS NULL AND pn = 1
)
SELECT scraped_on, province_code, outcome, count(*) AS stations FROM o GROUP BY ALL
"""

# Station-day temperatures with the station version valid on that day.
DAILY_WITH_STATION_VERSION_SQL = "WITH " + _history_ctes("raw_city", "city_code", _CITY, _SENTINEL) + f""",
t AS (SELECT input_date, province_code, city_code, {_mean('air_temperature_c')} AS air_temperature_c
      FROM raw_weather WHERE input_date IS NOT NULL AND province_code IS NOT NULL AND city_code IS NOT NULL
      GROUP BY ALL)
SELECT t.input_date, t.province_code, t.city_code, t.air_temperature_c, v.city_name, v.from_run AS version_from
FROM t LEFT JOIN v ON v.city_code = t.city_code AND v.from_run <= t.input_date
  AND (v.to_run IS NULL OR t.input_date < v.to_run)
"""

# The raw station table after the last full refresh: the latest scrape as it is.
RELOAD_TABLE_SQL = "SELECT * FROM raw_city WHERE scraped_on = (SELECT max(scraped_on) FROM raw_city)"

# The latest station scrape read back from its dated CSV file (empty text reads back as NULL).
EXPORT_DATED_CSV_SQL = """
SELECT nullif(city_code, '') AS city_code, nullif(city_name, '') AS city_name,
  nullif(province_code, '') AS province_code, nullif(url, '') AS url
FROM raw_city WHERE scraped_on = (SELECT max(scraped_on) FROM raw_city)
"""

# The province dimension, read from the materialised table.
MATERIALIZE_TABLE_SQL = DIM_PROVINCE_SQL

# Stations in use after the waiting scrapes, with the page to fetch for 2025-06-16.
STATION_LIST_RUN_SQL = ("WITH every_scrape AS (SELECT * FROM raw_city UNION ALL BY NAME SELECT * FROM pending_city_scrapes), "
                        + _history_ctes("every_scrape", "city_code", _CITY, _SENTINEL)) + """
SELECT city_code, city_name, province_code, from_run AS in_use_since,
  'https://obs-archive.example.jp/stats/view/10min_s1.php?prec_no=' || province_code || '&block_no=' || city_code
  || '&year=2025&month=6&day=16&view=' AS request_url
FROM v WHERE to_run IS NULL
"""
