"""Jobs that run day after day extend the same tables."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stationflow.__main__ import main
from stationflow.operators import daily
from stationflow.plans import refresh
from stationflow.plans.daily import daily_run
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.tables import Tables, read_table
from stationflow.streaming.readings import DailyRollupStream
from tests.conftest import data_root, rows_of


@pytest.fixture(scope="module")
def medium_dir():
    return os.path.join(data_root(), "sf0.01")


def test_daily_runs_from_the_command_line_extend_the_same_tables(spark, medium_dir):
    root = scratch_dir(spark, "daily-test")
    seen = []
    for n, day in enumerate(["2025-06-12", "2025-06-13", "2025-06-13"]):
        out = f"{root}/out-{n}"
        assert main(["daily_run", medium_dir, "--set", f"day={day}", "--set", f"root={root}", "--output", out], spark=spark) == 0
        seen.append([rows_of(spark.read.parquet(p)) for p in (
            out, f"{root}/raw_weather", f"{root}/fct_weather_daily")] + [rows_of(storage.read_current(spark, f"{root}/history_city"))])
    assert seen[1] == seen[2]
    for before, after in zip(seen[0][1:3], seen[1][1:3], strict=True):
        assert set(before) < set(after)
    dates = {r[0] for r in spark.read.parquet(f"{root}/raw_weather").select("input_date").distinct().collect()}
    assert dates == {dt.date(2025, 6, 12), dt.date(2025, 6, 13)}  # earlier readings are not copied


def test_a_station_missing_from_the_list_is_not_loaded(spark, medium_dir):
    t = Tables(spark, medium_dir)
    day, root = dt.date(2025, 6, 12), scratch_dir(spark, "unlisted-test")
    listed = (t.raw_city.where(F.col("scraped_on") <= day).orderBy(F.desc("scraped_on"), "city_code")
              .where("city_code not in ('N/A', '00', '47639')").first())
    names = ("raw_province", "province_names", "city_names", "landing_lines", "raw_weather", "wind_directions", "published_product")
    less = SimpleNamespace(**{n: getattr(t, n) for n in names}, raw_city=t.raw_city.where(F.col("city_code") == listed["city_code"]))
    daily_run(spark, less, day, root)
    if os.path.isdir(f"{root}/raw_weather"):
        assert {r[0] for r in spark.read.parquet(f"{root}/raw_weather").select("city_code").collect()} <= {listed["city_code"]}
    assert spark.read.parquet(f"{root}/unlisted_stations").count() > 0


def test_station_refresh_keeps_exact_text_and_takes_a_list_without_stations(spark):
    # Scrapes made up for this test: only placeholder codes, then a name with a line break that becomes empty and then NULL.
    names = ["a\nb", "", None]
    rows = [("N/A", "x", "44", "u", dt.date(2025, 1, 1))] + [
        ("47001", name, "44", "u", dt.date(2025, 1, 2 + i)) for i, name in enumerate(names)]
    cities = spark.createDataFrame(rows, "city_code string, city_name string, province_code string, url string, scraped_on date")
    english = spark.createDataFrame([], "city_code string, city_name string")
    root = scratch_dir(spark, "refresh-test")
    history = refresh.city_refresh(spark, cities, english, root).orderBy("valid_from").collect()
    assert [r["city_name"] for r in history] == names
    assert os.path.isfile(f"{root}/landing/city/city-20250102.csv")
    assert refresh.city_refresh(spark, cities, english, root).count() == 3


def test_a_late_row_can_empty_a_streamed_date(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_weather")
    row = raw.where("city_code is not null and province_code is not null and wind_direction_max is not null").limit(1)
    day = row.select(*[F.lit("44").alias(c) if c == "province_code" else F.col(c) for c in raw.columns])
    # Two readings of the same station from another province, made up: they win the mean-wind direction but not that of gusts.
    late = [day.withColumn("province_code", F.lit("10")).withColumn("wind_direction_avg", F.lit(label)) for label in ("x", "x")]
    stream = DailyRollupStream(spark, read_table(spark, small_dir, "wind_directions"), scratch_dir(spark, "empty-date-test"))
    stream.handle(day, 0)
    assert stream.result().count() == 1
    both = late[0].unionByName(late[1]).withColumn("wind_direction_max", F.concat(F.lit("\uffee"), F.monotonically_increasing_id().cast("string")))
    stream.handle(both, 1)
    want = daily.weather_daily(day.unionByName(both), read_table(spark, small_dir, "wind_directions"))
    assert rows_of(stream.result()) == rows_of(want.select(*stream.result().columns))
    assert want.count() == 0
