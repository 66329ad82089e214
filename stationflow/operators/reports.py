"""Reports over the readings, the station history and the fetched pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.measures import KEYS, WIDE, exact_value, wide_value
from stationflow.operators import daily, incremental
from stationflow.operators.dimensions import english_names, filter_sentinel_cities, latest_scrape
from stationflow.operators.history import as_of_versions, replay_history
from stationflow.sources.pages import PAGE_STATES, page_rank, page_station_days

# What the site shows for an interval without rain.
NO_RAIN = "--"


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull()
                     & F.col("city_code").isNotNull())


def province_daily_means(raw: DataFrame, provinces: DataFrame, province_names: DataFrame) -> DataFrame:
    """Per province and day: stations with a temperature and the plain means of station daily means."""
    st = daily.daily_averages(_keyed(raw), ["air_temperature_c", "humidity_pct"])
    per = st.groupBy("input_date", "province_code").agg(
        F.count("air_temperature_c").alias("stations"),
        F.avg("air_temperature_c").alias("air_temperature_c"),
        F.avg("humidity_pct").alias("humidity_pct"))
    en = english_names(province_names, "province_code", "province_name", "province_en")
    jp = (latest_scrape(provinces).groupBy("province_code")
          .agg(F.min("province_name").alias("province_name")))
    return (per.join(jp, "province_code", "left").join(en, "province_code", "left")
            .select("input_date", "province_code", "province_name", "province_en", "stations",
                    "air_temperature_c", "humidity_pct"))


def station_days(raw: DataFrame) -> DataFrame:
    """Distinct reported station-days (keys not NULL), aggregated map-side before the shuffle."""
    return _keyed(raw).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows"))


def missing_station_days(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Days without readings between each station's first and last reported day, with the page status."""
    days = station_days(raw)
    span = days.groupBy("province_code", "city_code").agg(
        F.min("input_date").alias("first"), F.max("input_date").alias("last"))
    every = span.select("province_code", "city_code",
                        F.explode(F.sequence("first", "last")).alias("input_date"))
    missing = every.join(days.select(*KEYS), KEYS, "left_anti")
    fetched = (page_station_days(pages)
               .groupBy(*KEYS).agg(F.max(F.struct("fetched_at", "page_id", "http_status")).alias("p"))
               .select(*KEYS, F.col("p.http_status").alias("page_status")))
    return missing.join(fetched, KEYS, "left").select("province_code", "city_code", "input_date", "page_status")


def backfill_report(raw: DataFrame, pages: DataFrame, faulty: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Station-days in ``[start, end]`` to fetch again: missing or reported faulty, and without a usable page.

    ``page_state`` is the state of the best page fetched so far, or 'none'.
    """
    in_range = F.col("input_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    missing = missing_station_days(raw, pages).where(in_range).select(*KEYS)
    reported = faulty.where(in_range).select(*KEYS).distinct().join(missing, KEYS, "left_anti")
    planned = missing.withColumn("cause", F.lit("missing")).unionByName(reported.withColumn("cause", F.lit("faulty")))
    fetched = page_station_days(pages, page_rank().alias("rank")).groupBy(*KEYS).agg(
        F.max("rank").alias("rank"), F.max("fetched_at").alias("last_fetched_at"))
    state = F.coalesce(F.array(*map(F.lit, PAGE_STATES))[F.col("rank")], F.lit("none"))
    return (planned.join(fetched, KEYS, "left").withColumn("page_state", state).where("page_state != 'usable'")
            .select("province_code", "city_code", "input_date", "cause", "page_state", "last_fetched_at"))


def city_rejects(scrapes: DataFrame) -> DataFrame:
    """Station codes with rows that disagree within a scrape, and whether the history keeps an open version of them."""
    rows = filter_sentinel_cities(scrapes).select("scraped_on", "city_code", "city_name", "province_code", "url").distinct()
    # Texts in a struct, in which NULL is a value like any other.
    differs = lambda c: ~F.min(F.struct(c)).eqNullSafe(F.max(F.struct(c)))
    codes = rows.groupBy("scraped_on", "city_code").agg(
        F.count(F.lit(1)).alias("variants"), differs("city_name").alias("name_differs"),
        differs("province_code").alias("province_differs"), differs("url").alias("url_differs"))
    # One row per scrape: the order of the scrapes.
    runs = scrapes.select("scraped_on").distinct().withColumn("run", F.row_number().over(Window.orderBy("scraped_on")))
    of_code = Window.partitionBy("city_code").orderBy("run")
    unbroken = Window.partitionBy("city_code", "since").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return (codes.join(runs, "scraped_on").withColumn("since", F.col("run") - F.row_number().over(of_code))
            .withColumn("in_use", F.coalesce(F.max(F.col("variants") == 1).over(unbroken), F.lit(False)))
            .where("variants > 1").drop("run", "since")
            .select("scraped_on", "city_code", "variants", "name_differs", "province_differs", "url_differs", "in_use"))


def daily_with_station_version(raw: DataFrame, cities_clean: DataFrame, all_runs: DataFrame | None = None) -> DataFrame:
    """Each station-day temperature with the station version valid on that day (as-of join)."""
    temps = daily.daily_averages(_keyed(raw), ["air_temperature_c"])
    versions = replay_history(cities_clean, "city_code", ["city_name", "province_code", "url"], all_runs=all_runs)
    v = versions.select("city_code", "city_name", "from_run", "to_run")
    out = as_of_versions(temps, v, "city_code", "input_date", ["city_name"])
    return out.select(*KEYS, "air_temperature_c", "city_name", F.col("from_run").alias("version_from"))


def daily_fact_drift(raw: DataFrame, directions: DataFrame) -> DataFrame:
    """Per date, how the incremental daily fact differs from a full roll-up of all readings.

    Daily appends take only dates after the fact's latest date, so readings that
    arrive late never reach it.  This report counts, per date, the station-days
    of the full roll-up (``full_rows``), those of the fact (``fact_rows``),
    those missing from the fact (``missing``), those present in both with a
    different value (``changed``, NULL-safe) and those only in the fact
    (``extra``): the dates worth a backfill.
    """
    full = daily.weather_daily(raw, directions)
    fact = incremental.fct_daily_replay(raw, directions).drop("append_run")
    values = [c for c in full.columns if c not in KEYS]
    f = full.select(*KEYS, F.struct(*values).alias("fv"))
    g = fact.select(*KEYS, F.struct(*values).alias("gv"))
    j = f.join(g, KEYS, "full_outer")
    in_f, in_g = F.col("fv").isNotNull(), F.col("gv").isNotNull()
    return j.groupBy("input_date").agg(
        F.count_if(in_f).alias("full_rows"), F.count_if(in_g).alias("fact_rows"),
        F.count_if(in_f & ~in_g).alias("missing"),
        F.count_if(in_f & in_g & ~F.col("fv").eqNullSafe(F.col("gv"))).alias("changed"),
        F.count_if(~in_f & in_g).alias("extra"))


def daily_extremes(raw: DataFrame) -> DataFrame:
    """Highest and lowest temperature and strongest gust per station-day, with their first times, and totals of rain and sunshine.

    Each time of day counts once per measure: with the number loaded last, of equally late ones the largest.  The mark for
    no rain is 0; other marks are no numbers.
    """
    value = lambda c: F.coalesce(exact_value(c).cast(WIDE), wide_value(c))
    measures = {"air_temperature_c": value("air_temperature_c"), "wind_speed_max_ms": value("wind_speed_max_ms"),
                "precipitation_mm": F.when(F.col("precipitation_mm") == NO_RAIN, F.lit(0).cast(WIDE)).otherwise(value("precipitation_mm")),
                "daylight_min": value("daylight_min")}
    # The aggregates need sorted rows.  Sorted after the shuffle, they take little memory at once, and their short texts are shuffled only.
    rows = _keyed(raw).select(*KEYS, "obs_time", "loaded_at", *measures).repartition(*KEYS)
    slots = rows.select(*KEYS, "obs_time", "loaded_at", *[v.alias(m) for m, v in measures.items()]).groupBy(*KEYS, "obs_time").agg(
        *[F.max(F.when(F.col(m).isNotNull(), F.struct("loaded_at", m)))[m].alias(m) for m in measures])

    def extreme(measure: str, sign: int, name: str) -> list[Column]:
        first = F.min(F.when(F.col(measure).isNotNull(), F.struct((F.col(measure) * sign).alias("order"), "obs_time", measure)))
        return [first[measure].cast("double").alias(name), first["obs_time"].alias(f"{name.rsplit('_', 1)[0]}_time")]

    total = lambda m: F.sum(m).cast("double").alias(m)
    return slots.groupBy(*KEYS).agg(
        F.count("obs_time").alias("readings"), *extreme("air_temperature_c", -1, "max_temperature_c"),
        *extreme("air_temperature_c", 1, "min_temperature_c"), *extreme("wind_speed_max_ms", -1, "max_gust_ms"),
        total("precipitation_mm"), total("daylight_min"))
