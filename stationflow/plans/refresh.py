"""Dimension refresh jobs: land each scrape, replace the raw table, build the dimension, keep history.

Per scrape (oldest first, run time = scrape date 00:00 UTC):

1. write the scrape as ``<entity>/<entity>-YYYYMMDD.csv`` (header, quoted fields);
2. load that file and replace the raw table with it, new version written
   before the old one stops being current; an empty scrape is refused;
3. clean the scrape (stations: placeholder codes and identical rows removed) and
   reject keys whose rows disagree to a side table;
4. publish the dimension as a temporary view;
5. apply the scrape to the type-2 history and write the history as a new version.

Applied scrapes are listed in a small table, so a later call on the same folder
takes only new ones.  The number of runs is the number of scrapes, a schedule-sized loop; every
step inside a run is a distributed job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.dates import utc_date
from stationflow.operators import dimensions, history
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.pages import request_url


def scrape_dates(scrapes: DataFrame, column: str = "scraped_on") -> list[dt.date]:
    """The scrape dates, oldest first (one value per scheduled scrape)."""
    return [r[0] for r in scrapes.select(column).distinct().orderBy(column).collect()]


def export_latest_scrape(spark: SparkSession, scrapes: DataFrame, entity: str) -> DataFrame:
    """Write the latest scrape as a dated CSV file and read it back with the same header."""
    latest = dimensions.latest_scrape(scrapes)
    day = latest.select(F.max("scraped_on")).first()[0]
    body = latest.drop("scraped_on")
    path = storage.export_dated_csv(body, scratch_dir(spark, f"export-{entity}"), entity, day)
    return storage.read_csv(spark, path, body.schema)


def reload_each_scrape(spark: SparkSession, scrapes: DataFrame) -> DataFrame:
    """Replace a raw table with each scrape in turn; return the table after the last replacement."""
    root = f"{scratch_dir(spark, 'reload')}/raw"
    current = None
    for day in scrape_dates(scrapes):
        current = storage.reload_table(scrapes.where(F.col("scraped_on") == F.lit(day)), root)
    return current


def materialize_both(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view and as a table overwritten twice; return the table."""
    storage.materialize(df, "view", name=name)
    root = f"{scratch_dir(spark, 'materialize')}/{name}"
    storage.materialize(df, "table", root=root)
    return storage.materialize(df, "table", root=root)


def _land_and_load(spark: SparkSession, scrape: DataFrame, work: str, entity: str, day: dt.date) -> DataFrame:
    body = scrape.drop("scraped_on")
    if body.limit(1).count() == 0:
        raise storage.EmptySource(f"{entity} scrape of {day} is empty")
    path = storage.export_dated_csv(body, f"{work}/landing", entity, day)
    loaded = storage.read_csv(spark, path, body.schema)
    return storage.reload_table(loaded, f"{work}/raw_{entity}")


def refresh_dimension(spark: SparkSession, scrapes: DataFrame, entity: str, key: str, tracked: list[str],
                      english: DataFrame, english_col: str, clean=None,
                      work: str | None = None, up_to: dt.date | None = None) -> dict[str, str]:
    """Run the refresh job for every new scrape (up to a date, if given) and return the paths of the tables it keeps."""
    work = work or scratch_dir(spark, f"{entity}-refresh")
    paths = {"history": f"{work}/history_{entity}", "rejects": f"{work}/rejects_{entity}",
             "raw": f"{work}/raw_{entity}", "landing": f"{work}/landing", "runs": f"{work}/runs_{entity}"}
    if up_to is not None:
        scrapes = scrapes.where(F.col("scraped_on") <= F.lit(up_to).cast("date"))
    if storage.exists(spark, paths["runs"]):
        done = spark.read.parquet(paths["runs"]).agg(F.max("scraped_on")).first()[0]
        scrapes = scrapes.where(F.col("scraped_on") > F.lit(done).cast("date"))
    for day in scrape_dates(scrapes):
        scrape = scrapes.where(F.col("scraped_on") == F.lit(day))
        _land_and_load(spark, scrape, work, entity, day)
        # The scrape itself, since empty text reads back from CSV as NULL.
        source = scrape.select(key, *tracked)
        if clean is not None:
            source = clean(source)
        source = source.distinct()
        counts = source.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        conflicts = counts.where(F.col("n") > 1).select(key)
        rejects = source.join(conflicts, key, "left_semi").withColumn("scraped_on", F.lit(day).cast("date"))
        storage.replace_partitions(rejects, paths["rejects"], "scraped_on")
        source = source.join(conflicts, key, "left_anti").join(english, key, "left")
        storage.materialize(source, "view", name=f"dim_{entity}")
        stored = storage.read_current(spark, paths["history"])
        new = history.apply_scrape(stored, source, day, key, tracked, [english_col], skip_keys=conflicts)
        storage.write_version(new, paths["history"], allow_empty=True)
        spark.createDataFrame([(day,)], "scraped_on date").write.mode("append").parquet(paths["runs"])
    return paths


def write_rejects(spark: SparkSession, rejects: DataFrame, path: str | None = None) -> DataFrame:
    """Write rejected codes to a side table partitioned by scrape and read it back."""
    path = path or f"{scratch_dir(spark, 'rejects')}/city_rejects"
    storage.replace_partitions(rejects, path, "scraped_on")
    return storage.read_partitioned(spark, path, rejects.schema)


def province_refresh(spark: SparkSession, provinces: DataFrame, names: DataFrame,
                     work: str | None = None, up_to: dt.date | None = None) -> DataFrame:
    """Province list job over every scrape; returns the province history."""
    en = dimensions.english_names(names, "province_code", "province_name", "province_en")
    paths = refresh_dimension(spark, provinces, "province", "province_code", ["province_name", "url"],
                              en, "province_en", work=work, up_to=up_to)
    return storage.read_current(spark, paths["history"]).select(
        "id", "province_code", "province_name", "province_en", "url", *history.HISTORY_COLUMNS)


def city_refresh(spark: SparkSession, cities: DataFrame, names: DataFrame,
                 work: str | None = None, up_to: dt.date | None = None) -> DataFrame:
    """Station list job over every scrape; returns the station history."""
    en = dimensions.english_names(names, "city_code", "city_name", "city_en")
    paths = refresh_dimension(spark, cities, "city", "city_code", ["city_name", "province_code", "url"],
                              en, "city_en", clean=dimensions.filter_sentinel_cities, work=work, up_to=up_to)
    return storage.read_current(spark, paths["history"]).select(
        "id", "city_code", "city_name", "city_en", "province_code", "url", *history.HISTORY_COLUMNS)


def station_list_run(spark: SparkSession, cities: DataFrame, names: DataFrame, day: dt.date, work: str | None = None) -> DataFrame:
    """Take the waiting scrapes into the kept station history; the stations in use, with the page to fetch for ``day``."""
    stations = city_refresh(spark, cities, names, work).where("valid_to is null")
    return stations.select("city_code", "city_name", "province_code", utc_date("valid_from").alias("in_use_since"),
                           request_url(F.lit(day).cast("date")).alias("request_url"))
