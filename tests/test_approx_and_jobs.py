"""Approximate reports against exact answers, and properties of the forecast jobs on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

import stationflow.jobs as jobs
from stationflow.functions.measures import number
from stationflow.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_station_count_within_five_percent(spark, mid_dir):
    raw = read_table(spark, mid_dir, "raw_weather").where(F.col("province_code").isNotNull())
    exact = {(r[0], r[1]): (r[2], r[3]) for r in raw.groupBy("input_date", "province_code").agg(
        F.countDistinct("city_code"), F.count(F.lit(1))).collect()}
    got = {(r["input_date"], r["province_code"]): (r["stations"], r["readings"])
           for r in jobs.approx_station_count(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for k, (stations, readings) in got.items():
        e_st, e_rows = exact[k]
        assert readings == e_rows
        assert stations == e_st if e_st <= 1 else abs(stations - e_st) <= 0.05 * e_st


def test_quantiles_within_one_percent_of_rank(spark, mid_dir):
    raw = read_table(spark, mid_dir, "raw_weather")
    vals = (raw.where(F.col("province_code").isNotNull())
            .select("input_date", "province_code", number("air_temperature_c").alias("t"))
            .where(F.col("t").isNotNull()))
    groups = {}
    for r in vals.toLocalIterator():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    out = jobs.approx_temperature_quantiles(spark, mid_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        v = sorted(groups[(r["input_date"], r["province_code"])])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i for i, x in enumerate(v, start=1) if x == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1.0, 0.01 * n)


def test_wind_share_is_close_where_provinces_are_large(spark, mid_dir):
    raw = read_table(spark, mid_dir, "raw_weather")
    comp = read_table(spark, mid_dir, "wind_directions")
    named = raw.where(F.col("province_code").isNotNull()).join(
        comp, raw["wind_direction_avg"] == comp["direction_ja"])
    exact = named.groupBy("province_code", "direction_en").count()
    totals = {r[0]: r[1] for r in named.groupBy("province_code").count().collect()}
    exact = {(r[0], r[1]): r[2] / totals[r[0]] for r in exact.collect()}
    got = {(r["province_code"], r["direction_en"]): r["share"] for r in jobs.approx_wind_share(spark, mid_dir).collect()}
    assert set(got) <= set(exact)
    for k, share in got.items():
        assert 0.0 <= share <= 1.0
        if totals[k[0]] >= 10_000:
            assert abs(share - exact[k]) <= 0.02


def test_prediction_run_properties(spark, tables_dir):
    out = jobs.prediction_run(spark, tables_dir)
    rows = out.collect()
    keys = [(r["province_code"], r["city_code"], r["input_date"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r["kind"] for r in rows} <= {"actual", "predicted"}
    again = jobs.prediction_run(spark, tables_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_forecast_temperature_properties(spark, tables_dir):
    rows = jobs.forecast_temperature(spark, tables_dir).collect()
    per_station = {}
    for r in rows:
        per_station.setdefault((r["province_code"], r["city_code"]), set()).add(r["input_date"])
    assert all(len(d) == 3 for d in per_station.values())
    temps = [r["air_temperature_c"] for r in rows if r["air_temperature_c"] is not None]
    assert temps and all(-60 < t < 60 for t in temps)


def test_prediction_run_publishes_every_measured_day(spark, small_dir):
    product = {(r.province_code, r.city_code, r.input_date): (r.air_temperature_c, r.kind)
               for r in jobs.prediction_run(spark, small_dir).collect()}
    facts = [r for r in jobs.weather_daily(spark, small_dir).collect()
             if None not in (r.province_code, r.city_code, r.input_date, r.air_temperature_c)]
    assert facts
    assert all(product[r.province_code, r.city_code, r.input_date] == (r.air_temperature_c, "actual") for r in facts)
