"""Daily runs on tables kept between runs: readings, both facts, forecast and product.

Every step can be repeated, and the ledger notes which ones are done.  A run that was stopped is simply run again: it
goes on where the stopped one was.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.measures import KEYS, MEASURES
from stationflow.operators import quality
from stationflow.plans import facts, ingest, prediction, refresh
from stationflow.plans.kept import KeptReadings
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.tables import READING_COLUMNS, Tables

log = logging.getLogger(__name__)


def load_day(kept: KeptReadings, lines: DataFrame, day: dt.date, stations: DataFrame | None = None) -> bool:
    """Load the readings of ``day`` unless that is done; False if the readings had passed the day before."""
    if kept.ledger.has("load", day):
        return True
    return ingest.weather_day_ingest(kept, lines, day, stations)["loaded"] is not None


def extend_weather_fact(kept: KeptReadings, run: object) -> int:
    """Append the new readings to the 10-minute fact and test them for missing codes; the number of rows.

    The fact starts with the readings loaded before the first run.
    """
    path = f"{kept.work}/fct_weather"
    before = facts.fact_state(kept.spark, path, kept.ledger)
    n = facts.append_weather_run(kept.spark, kept.table(), path, ledger=kept.ledger, run=run)
    if n:
        new = new_rows(kept, "fct_weather", before[1])
        tests = quality.enforce(quality.check_not_null(new), warn_only=True).collect()
        storage.replace_partitions(kept.spark.createDataFrame([(str(run), *r) for r in tests], "run string, column_name string, failures long, status string"),
                                   f"{kept.work}/fact_tests", "run")
        log.info("%s new rows of the 10-minute fact: %s", n, [(r["column_name"], r["failures"], r["status"]) for r in tests])
    return n


def new_rows(kept: KeptReadings, fact: str, after: int) -> DataFrame:
    """Rows of a fact with an id above ``after``; row groups of older rows are skipped."""
    return kept.spark.read.parquet(f"{kept.work}/{fact}").where(F.col("id") > after)


def daily_run(spark: SparkSession, tables: Tables, day: dt.date, work: str | None = None) -> DataFrame:
    """Run every job for business date ``day``; each stage reads what the previous one wrote.

    The run takes the scrapes up to the morning after ``day`` and loads the readings of the stations then in use.
    Called again with the same ``work`` folder it extends the tables there, and a repeated day changes nothing.
    Returns the product version the run publishes.
    """
    kept = KeptReadings(spark, work or scratch_dir(spark, "daily-run"), tables.raw_weather)
    if kept.ledger.has("product", day):
        return storage.read_current(spark, f"{kept.work}/data_product")
    morning = day + dt.timedelta(days=1)
    refresh.province_refresh(spark, tables.raw_province, tables.province_names, work=kept.work, up_to=morning)
    history = refresh.city_refresh(spark, tables.raw_city, tables.city_names, work=kept.work, up_to=morning)
    load_day(kept, tables.landing_lines, day, history.where("valid_to is null").select("province_code", "city_code").distinct())
    return publish_day(kept, tables, day)


def publish_day(kept: KeptReadings, tables: Tables, day: dt.date) -> DataFrame:
    """Bring both facts up to date, forecast the days after ``day`` and publish the product."""
    extend_weather_fact(kept, day)
    product = prediction.prediction_run(kept.spark, kept.table(), tables.wind_directions, tables.published_product, day,
                                        kept.work, kept.ledger)
    if kept.ledger.has("load", day):  # files of the day may still come otherwise
        kept.ledger.finish("product", day)
    return product


def catch_up_run(spark: SparkSession, tables: Tables, days: list[dt.date], work: str | None = None) -> DataFrame:
    """Load, roll up, forecast and publish each waiting business date in turn; the daily rows appended.

    A date that is published is skipped, and so is one that the readings had passed before these runs.
    """
    kept = KeptReadings(spark, work or scratch_dir(spark, "catch-up"), tables.raw_weather)
    path, directions = f"{kept.work}/fct_weather_daily", tables.wind_directions
    if kept.ledger.last("fct_weather_daily") is None:
        facts.append_daily_run(spark, kept.table(), directions, path, ledger=kept.ledger, run="initial")
    start = facts.fact_state(spark, path, kept.ledger)[1]
    for day in sorted(days):
        if not kept.ledger.has("product", day) and load_day(kept, tables.landing_lines, day):
            publish_day(kept, tables, day)
    schema = prediction.daily_fact_schema(tables.raw_weather, directions)
    fact = storage.read_partitioned(spark, path, schema)
    fact = spark.createDataFrame([], schema) if fact is None else fact
    return fact.where(F.col("id") > start).select(*KEYS, *MEASURES)


def weather_fact_run(spark: SparkSession, raw: DataFrame, lines: DataFrame, days: list[dt.date], work: str | None = None) -> DataFrame:
    """Load each waiting business date and append it to the 10-minute fact; the rows appended, with their ids.

    Both tables start with the readings of ``raw``.  Results of the test for missing codes are kept in ``<work>/fact_tests``.
    """
    kept = KeptReadings(spark, work or scratch_dir(spark, "weather-fact"), raw)
    if kept.ledger.last("fct_weather") is None:
        extend_weather_fact(kept, "initial")
    start = facts.fact_state(spark, f"{kept.work}/fct_weather", kept.ledger)[1]
    for day in sorted(days):
        if not kept.ledger.has("fct_weather", day) and load_day(kept, lines, day):
            extend_weather_fact(kept, day)
    if not storage.has_rows(spark, f"{kept.work}/fct_weather"):
        return spark.createDataFrame([], raw.schema).select(F.lit(0).cast("long").alias("id"), *READING_COLUMNS, "source_file")
    return new_rows(kept, "fct_weather", start).select("id", *READING_COLUMNS, "source_file")
