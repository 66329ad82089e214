"""Jobs that keep tables go on where a stopped run was, and repairs reach the tables that daily runs extend."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stationflow.functions.measures import KEYS
from stationflow.operators import daily, forecast
from stationflow.plans import facts, ingest, kept, prediction, refresh
from stationflow.plans.daily import catch_up_run, weather_fact_run
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.ledger import Ledger
from stationflow.sources.tables import READING_COLUMNS, SCHEMAS, Tables
from tests.conftest import data_root, rows_of

DAYS = [dt.date(2025, 6, 12), dt.date(2025, 6, 13)]


class Stopped(Exception):
    pass


def next_day(means, as_of, **_):
    return means.where(F.col("input_date") == as_of).select(
        "province_code", "city_code", F.lit(as_of + dt.timedelta(days=1)).alias("input_date"), "air_temperature_c")


@pytest.fixture
def quick_forecast(monkeypatch):
    """The same temperature for the next day instead of a forest, which these tests don't need."""
    monkeypatch.setattr(forecast, "forecast", next_day)


def kept_tables(spark, work):
    read = lambda name: rows_of(spark.read.parquet(f"{work}/{name}").drop("id", "loaded_at"))
    return [read("raw_weather"), read("fct_weather"), read("fct_weather_daily"), rows_of(storage.read_current(spark, f"{work}/data_product"))]


@pytest.fixture(scope="module")
def waiting(spark):
    """The last two days of readings, and the first lines of the files that wait to be loaded."""
    t, folder = Tables(spark, os.path.join(data_root(), "sf0.01")), scratch_dir(spark, "waiting")
    t.raw_weather.where("input_date >= '2025-06-10' and province_code is not null").write.parquet(f"{folder}/raw_weather.parquet")
    t.landing_lines.where("line_no <= 200").write.parquet(f"{folder}/landing_lines.parquet")
    t.published_product.where("input_date >= '2025-06-10'").write.parquet(f"{folder}/published_product.parquet")
    t.wind_directions.write.parquet(f"{folder}/wind_directions.parquet")
    return Tables(spark, folder)


@pytest.fixture(scope="module")
def finished(spark, waiting):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecast, "forecast", next_day)
        work = scratch_dir(spark, "whole-run")
        catch_up_run(spark, waiting, DAYS[:1], work)
    return kept_tables(spark, work)


# Where a run is stopped: at which call, and whether the step is done by then.
STOPS = [(storage, "store_dates", 1, False), (kept.KeptReadings, "load", 0, True), (facts, "_append", 1, True),
         (storage, "reload_table", 2, False), (prediction, "prediction_run", 0, True)]


@pytest.mark.parametrize(("place", "name", "nth", "done"), STOPS, ids=[stop[1] for stop in STOPS])
def test_a_stopped_catch_up_is_finished_by_the_next(spark, waiting, monkeypatch, quick_forecast, finished, place, name, nth, done):
    work, calls, step = scratch_dir(spark, "stopped-run"), [], getattr(place, name)

    def stops(*args, **more):
        calls.append(name)
        result = step(*args, **more) if done or len(calls) <= nth else None
        if len(calls) > nth:
            raise Stopped
        return result

    with monkeypatch.context() as patch:
        patch.setattr(place, name, stops)
        with pytest.raises(Stopped):
            catch_up_run(spark, waiting, DAYS[:1], work)
    catch_up_run(spark, waiting, DAYS[:1], work)
    assert kept_tables(spark, work) == finished


def test_each_day_is_loaded_once_and_old_readings_are_not_read_again(spark, waiting, monkeypatch):
    t, work = waiting, scratch_dir(spark, "fact-run")
    whole = weather_fact_run(spark, t.raw_weather, t.landing_lines, DAYS, scratch_dir(spark, "fact-run-whole"))
    first = weather_fact_run(spark, t.raw_weather, t.landing_lines, DAYS[:1], work)
    second = weather_fact_run(spark, t.raw_weather, t.landing_lines, DAYS[1:], work)
    again = weather_fact_run(spark, t.raw_weather, t.landing_lines, DAYS, work)
    assert again.isEmpty() and not first.isEmpty() and not second.isEmpty()
    assert {r[0] for r in first.select("input_date").distinct().collect()} == {DAYS[0]}
    assert rows_of(first.unionByName(second).drop("id")) == rows_of(whole.drop("id"))
    fact = spark.read.parquet(f"{work}/fct_weather")
    assert fact.count() == t.raw_weather.count() + whole.count() == fact.select("id").distinct().count()
    tests = {(r["run"], r["column_name"]): r["failures"] for r in spark.read.parquet(f"{work}/fact_tests").collect()}
    assert tests[("2025-06-12", "city_code")] == first.where("city_code is null").count()
    # The guard and the date marks come from the ledger: a later day only reads what is new.
    tables = kept.KeptReadings(spark, work, t.raw_weather)
    monkeypatch.setattr(kept.KeptReadings, "table", lambda self: pytest.fail("the readings were read"))
    assert tables.latest_date() == DAYS[1]
    assert facts.fact_state(spark, f"{work}/fct_weather", tables.ledger)[0] == DAYS[1]


def test_an_append_with_other_columns_is_refused(spark, waiting):
    tables = kept.KeptReadings(spark, scratch_dir(spark, "refused"), waiting.raw_weather)
    with pytest.raises(Exception, match="schema change refused"):
        tables.load(tables.base.withColumn("humidity_pct", F.lit(1)), "a")


def page(spark, page_id, station, day, temperatures, fetched=dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), status=200):
    """A station-day page made up for a test."""
    cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in [f"00:{i + 1}0", "1000.0", "1010.0", "--", t, "50", "1.0", "北", "2.0", "北", ""])
                    + "</tr>" for i, t in enumerate(temperatures))
    url = (f"https://obs.example.org/stats/view/10min_s1.php?prec_no={station[0]}&block_no={station[1]}"
           f"&year={day.year}&month={day.month}&day={day.day}&view=")
    return page_id, url, fetched, status, f"<table>{cells}</table>"


def test_repairs_reach_the_tables_of_daily_runs(spark, waiting, quick_forecast):
    t, work = waiting, scratch_dir(spark, "repaired-run")
    catch_up_run(spark, t, DAYS[:1], work)
    loaded = storage.read_partitioned(spark, f"{work}/raw_weather", SCHEMAS["raw_weather"])
    station = tuple(loaded.where("province_code is not null and city_code is not null").select("province_code", "city_code").first())
    old = t.raw_weather.where("province_code is not null and city_code is not null").select(F.max("input_date")).first()[0]
    pages = spark.createDataFrame([
        page(spark, 1, station, DAYS[0], ["1.004", "1.006"]), page(spark, 2, station, DAYS[0], ["9.0"], fetched=dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)),
        page(spark, 3, ("11", "new"), old, ["5.0"]), page(spark, 4, ("11", "gone"), old, [], status=404)], SCHEMAS["raw_pages"])
    faulty = spark.createDataFrame([(1, *station, DAYS[0], None, None), (2, "11", "gone", old, None, None)], SCHEMAS["faulty_days"])
    for turn in range(2):
        got = {(r["city_code"], r["input_date"]): r for r in ingest.repair_run(
            spark, t.raw_weather, pages, faulty, t.wind_directions, t.published_product, work).collect()}
        assert set(got) == {(station[1], DAYS[0]), ("new", old)}
        assert got[("new", old)]["new_temperature_c"] == 5.0 and got[("new", old)]["kind"] == "actual"
        assert got[("new", old)]["old_temperature_c"] == (5.0 if turn else None)
        assert got[(station[1], DAYS[0])]["new_temperature_c"] == 1.01
        raw = kept.KeptReadings(spark, work, t.raw_weather).table()
        assert raw.count() == t.raw_weather.count() + loaded_count(t, station, work, spark) + 3
        fact = spark.read.parquet(f"{work}/fct_weather")
        assert rows_of(fact.select(*READING_COLUMNS)) == rows_of(raw.select(*READING_COLUMNS))
        assert fact.select("id").distinct().count() == fact.count()
        on_day = F.col("input_date").isin(DAYS[0], old)
        want = daily.weather_daily(raw.where(on_day), t.wind_directions)
        assert rows_of(spark.read.parquet(f"{work}/fct_weather_daily").where(on_day).select(*want.columns)) == rows_of(want)
        assert [tuple(r) for r in spark.read.parquet(f"{work}/unrepaired").select(*KEYS).collect()] == [(old, "11", "gone")]
    assert catch_up_run(spark, t, DAYS, work).select("input_date").distinct().count() == 1  # the next day still follows


def loaded_count(t, station, work, spark):
    """Readings that the first day's files hold for other stations."""
    lines = kept.KeptReadings(spark, scratch_dir(spark, "count"), t.raw_weather)
    loaded = ingest.weather_day_ingest(lines, t.landing_lines, DAYS[0])["loaded"]
    return loaded.where(~(F.struct("province_code", "city_code").eqNullSafe(F.struct(F.lit(station[0]), F.lit(station[1]))))).count()


def test_two_scrapes_share_a_folder(spark):
    work, day, next_day = scratch_dir(spark, "two-scrapes"), dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    first = spark.createDataFrame([page(spark, 1, ("11", "a"), day, ["1.0", "2.0"])], SCHEMAS["raw_pages"])
    second = first.union(spark.createDataFrame([page(spark, 2, ("11", "b"), day, ["3.0"]), page(spark, 3, ("11", "a"), next_day, ["4.0"])],
                                               SCHEMAS["raw_pages"]))
    temperatures = lambda df: sorted(r["air_temperature_c"] for r in df.collect())
    assert temperatures(ingest.scrape_ingest(spark, first, work)) == ["1.0", "2.0"]
    assert temperatures(ingest.scrape_ingest(spark, second, work)) == ["3.0", "4.0"]
    assert ingest.scrape_ingest(spark, second, work).isEmpty()
    assert temperatures(spark.read.parquet(f"{work}/raw_weather")) == ["1.0", "2.0", "3.0", "4.0"]
    file = storage.dated_csv_path(f"{work}/landing", "weather", day)
    assert temperatures(spark.read.csv(file, header=True)) == ["1.0", "2.0", "3.0"]


def test_pages_without_rows_are_reported(spark):
    day = dt.date(2025, 7, 1)
    pages = spark.createDataFrame([page(spark, 1, ("11", "a"), day, ["1.0"]), page(spark, 2, ("11", "b"), day, []),
                                   page(spark, 3, ("11", "c"), day, ["1.0"], status=503),
                                   (4, "https://obs.example.org/index.php?prec_no=11", None, 200, "<area alt='x'>")], SCHEMAS["raw_pages"])
    work = scratch_dir(spark, "reported")
    assert ingest.extract_observations(spark, pages, work).count() == 1
    report = lambda name: {(r["page_id"], r["reason"]) for r in spark.read.parquet(f"{work}/{name}").collect()}
    assert report("page_failures") == {(2, "empty"), (3, "status")}
    provinces = spark.createDataFrame([(day, "11", "x", "u")], SCHEMAS["raw_province"])
    assert ingest.extract_cities(spark, pages, provinces, work).isEmpty()
    assert report("list_failures") == {(4, "empty")}


def test_a_ledger_tells_runs_in_order(spark):
    ledger = Ledger(spark, f"{scratch_dir(spark, 'ledger')}/steps")
    assert ledger.last("load") is None and not ledger.has("load", DAYS[0])
    for i, run in enumerate([*DAYS, "again-and-again"]):
        ledger.finish("load", run, n=i, day=DAYS[0])
    assert ledger.last("load") == {"run": "again-and-again", "n": 2, "day": "2025-06-12"}
    assert ledger.has("load", DAYS[1]) and ledger.has("load", "again-and-again") and not ledger.has("load", "again")
    assert [r["n"] for r in ledger.every("load")] == [0, 1, 2]
