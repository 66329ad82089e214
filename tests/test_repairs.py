"""Landing of fetched pages, repairs, catch-up runs and the reports beside them."""

import datetime as dt
import os

from pyspark.sql import functions as F

import stationflow.jobs as jobs
from stationflow.functions.measures import KEYS
from stationflow.operators import daily, forecast, reports
from stationflow.plans import ingest, prediction
from stationflow.plans.daily import catch_up_run
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.tables import READING_COLUMNS, Tables
from tests.conftest import data_root, rows_of

DAY = dt.date(2025, 6, 1)


def test_readings_pass_unchanged_through_one_file_per_date(spark, tables_dir):
    t, work = Tables(spark, tables_dir), scratch_dir(spark, "scrape-test")
    got = ingest.scrape_ingest(spark, t.raw_pages, work)
    assert rows_of(got.select(*READING_COLUMNS)) == rows_of(jobs.extract_observations(spark, tables_dir))
    for r in got.select("input_date", "source_file").distinct().collect():
        assert r["source_file"] == f"weather/weather-{r['input_date']:%Y%m%d}.csv"
        assert os.path.isfile(f"{work}/landing/{r['source_file']}")


def test_odd_texts_survive_daily_files(spark):
    # Texts made up for this test.
    texts = ["a,b", 'say "x"', "two\nlines", "carriage\rreturn", " spaces ", "007", "東京", None, "back\\slash"]
    df = spark.createDataFrame([(DAY, x) for x in texts], "input_date date, v string")
    folder = storage.export_daily_csv(df, scratch_dir(spark, "texts-test"), "weather")
    assert [f for f in os.listdir(folder) if not f.startswith(".")] == [f"weather-{DAY:%Y%m%d}.csv"]
    assert rows_of(storage.read_csv(spark, folder, df.schema, lineSep="\n")) == rows_of(df)


def test_faulty_days_are_replaced_by_usable_pages(spark, tables_dir):
    t, work = Tables(spark, tables_dir), scratch_dir(spark, "repair-test")
    out = ingest.repair_faulty_days(spark, t.raw_weather, t.faulty_days, t.refetched_pages, t.wind_directions, work)
    reported = {tuple(r) for r in t.faulty_days.select(*KEYS).collect()}
    repaired = {tuple(r) for r in out.where("repaired").select(*KEYS).distinct().collect()}
    unrepaired = {tuple(r) for r in spark.read.parquet(f"{work}/unrepaired").select(*KEYS).collect()}
    assert repaired and repaired | unrepaired == reported and not repaired & unrepaired
    old = t.raw_weather.join(t.faulty_days.select(*KEYS).distinct(), KEYS, "left_semi").select(*READING_COLUMNS)
    assert rows_of(out.where("not repaired").drop("repaired")) == [r for r in rows_of(old) if r[:3] not in repaired]
    again = ingest.repair_faulty_days(spark, spark.read.parquet(f"{work}/raw_weather"), t.faulty_days, t.refetched_pages,
                                      t.wind_directions, scratch_dir(spark, "repair-again"))
    assert rows_of(again) == rows_of(out)


def test_backfill_report_lists_only_days_without_a_usable_page(spark, tables_dir):
    rows = jobs.backfill_report(spark, tables_dir).collect()
    repaired = {tuple(r) for r in jobs.repair_faulty_days(spark, tables_dir).where("repaired").select(*KEYS).distinct().collect()}
    faulty = {tuple(r) for r in Tables(spark, tables_dir).faulty_days.select(*KEYS).collect()}
    listed = {(r["input_date"], r["province_code"], r["city_code"]): r for r in rows}
    assert len(listed) == len(rows) and not repaired & set(listed)
    assert all(k in faulty for k, r in listed.items() if r["cause"] == "faulty")
    assert all((r["page_state"] == "none") == (r["last_fetched_at"] is None) for r in rows)


def test_rejected_codes_and_whether_they_are_in_use(spark):
    # Scrapes made up for this test: a code that is first clean, then differs twice, is away, and comes back differing.
    d = [dt.date(2025, 1, k) for k in range(1, 6)]
    rows = [(d[0], "1", "a", "44", "u"), (d[1], "1", "a", "44", "u"), (d[1], "1", "a ", "44", "u"), (d[2], "1", None, "44", "u"),
            (d[2], "1", "a", "45", "u"), (d[3], "2", "b", "44", "u"), (d[3], "2", "b", "44", "u"), (d[4], "1", "a", "44", "u"),
            (d[4], "1", "a", "44", "v"), (d[4], "N/A", "x", "1", "u"), (d[4], "N/A", "y", "1", "u")]
    df = spark.createDataFrame(rows, "scraped_on date, city_code string, city_name string, province_code string, url string")
    assert rows_of(reports.city_rejects(df)) == sorted([
        (d[1], "1", 2, True, False, False, True), (d[2], "1", 2, True, True, False, True),
        (d[4], "1", 2, False, False, True, False)], key=repr)


def test_changes_of_the_product(spark):
    schema = "province_code string, city_code string, input_date date, kind string, air_temperature_c double"
    old = [("1", "a", DAY, "actual", 1.0), ("1", "b", DAY, "predicted", 2.0), ("1", "c", DAY, "actual", None),
           ("1", "d", DAY, "predicted", 4.0)]
    new = [("1", "a", DAY, "actual", 1.0), ("1", "b", DAY, "actual", 2.0), ("1", "c", DAY, "actual", None),
           ("1", "d", DAY, "predicted", 5.0), ("1", "e", DAY, "predicted", 6.0)]
    got = forecast.product_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert rows_of(got) == [("1", "b", DAY, "measured", "actual", 2.0, 2.0), ("1", "d", DAY, "revised", "predicted", 4.0, 5.0),
                            ("1", "e", DAY, "added", "predicted", None, 6.0)]


def test_catching_up_appends_each_date_once(spark):
    t, work = Tables(spark, os.path.join(data_root(), "sf0.01")), scratch_dir(spark, "catch-up-test")
    days = [dt.date(2025, 6, 12)]
    got = catch_up_run(spark, t, days, work)
    landed = spark.read.parquet(f"{work}/raw_weather")
    assert rows_of(got) == rows_of(daily.weather_daily(landed, t.wind_directions).select(*got.columns)) != []
    assert catch_up_run(spark, t, days, work).count() == 0


def test_forest_sizes_are_compared_on_later_days(spark, small_dir):
    raw, split = Tables(spark, small_dir).raw_weather, dt.date(2025, 5, 31)
    rows = prediction.tune_forecast(spark, raw, split, [2, 3], [2]).collect()
    assert [(r["trees"], r["max_depth"]) for r in rows] == [(2, 2), (3, 2)] and sum(r["chosen"] for r in rows) == 1
    pairs = forecast.training_rows(forecast.daily_means(raw))
    assert rows[0]["train_rows"] == pairs.where(F.date_add("input_date", F.col("h")) <= F.lit(split)).count()
    assert rows[0]["test_rows"] == pairs.where(F.col("input_date") > F.lit(split)).count()
