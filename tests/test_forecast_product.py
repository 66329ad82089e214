"""Forecast properties and the product merge."""

import datetime as dt

from stationflow.operators import forecast
from stationflow.functions.measures import MEASURES

AS_OF = dt.date(2024, 8, 8)


def means_frame(spark, temps_by_station):
    rows = []
    for (p, c), temps in temps_by_station.items():
        for i, t in enumerate(temps):
            d = AS_OF - dt.timedelta(days=len(temps) - 1 - i)
            vals = {m: None for m in MEASURES}
            vals.update(air_temperature_c=t, humidity_pct=60.0 + i, pressure_sea_hpa=1010.0 - i)
            rows.append((d, p, c, *[vals[m] for m in MEASURES]))
    schema = "input_date date, province_code string, city_code string, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(rows, schema)


def test_three_rows_per_station_within_label_range(spark):
    temps = {("44", "1"): [20.0 + (i % 4) for i in range(10)], ("45", "2"): [5.0 + i * 0.5 for i in range(10)],
             ("46", "3"): [30.0]}
    win = means_frame(spark, temps)
    out = forecast.forecast(win, AS_OF).collect()
    by_station = {}
    for r in out:
        by_station.setdefault((r["province_code"], r["city_code"]), []).append(r)
    assert {k: len(v) for k, v in by_station.items()} == {("44", "1"): 3, ("45", "2"): 3, ("46", "3"): 3}
    labels = [t for k, ts in temps.items() if len(ts) > 1 for t in ts[1:]]
    for r in out:
        assert min(labels) <= r["air_temperature_c"] <= max(labels)
        assert r["input_date"] in {AS_OF + dt.timedelta(days=h) for h in (1, 2, 3)}


def test_constant_series_gives_the_constant(spark):
    win = means_frame(spark, {("44", "1"): [17.25] * 10, ("44", "2"): [17.25] * 10})
    assert {r["air_temperature_c"] for r in forecast.forecast(win, AS_OF).collect()} == {17.25}


def test_training_rows_join_on_dates_not_positions(spark):
    temps = {("44", "1"): [10.0, 11.0, 12.0]}
    win = means_frame(spark, temps).where("input_date <> date'2024-08-07'")
    rows = {(r["input_date"], r["h"], r["label"]) for r in forecast.training_rows(win).collect()}
    assert rows == {(AS_OF - dt.timedelta(days=2), 2, 12.0)}


def product(spark, rows):
    return spark.createDataFrame(rows, "province_code string, city_code string, input_date date, "
                                       "air_temperature_c double, kind string")


def d(n):
    return dt.date(2024, 8, n)


def test_merge_priorities_and_rerun(spark):
    stored = product(spark, [("44", "1", d(6), 26.0, "actual"), ("44", "1", d(7), 27.0, "actual"),
                             ("44", "1", d(8), 25.0, "predicted"), ("44", "1", d(9), 25.0, "predicted")])
    actuals = product(spark, [("44", "1", d(8), 28.0, "actual"), ("44", "1", d(5), None, "actual")]).drop("kind")
    forecasts = product(spark, [("44", "1", d(7), 20.0, "p"), ("44", "1", d(9), 29.0, "p"),
                                ("44", "1", d(10), 30.0, "p")]).drop("kind")
    merged = forecast.merge_data_product(stored, actuals, forecasts)
    got = {(r["input_date"].day, r["air_temperature_c"], r["kind"]) for r in merged.collect()}
    assert got == {(6, 26.0, "actual"), (7, 27.0, "actual"), (8, 28.0, "actual"), (9, 29.0, "predicted"),
                   (10, 30.0, "predicted")}
    again = forecast.merge_data_product(merged, actuals, forecasts)
    assert {(r["input_date"].day, r["air_temperature_c"], r["kind"]) for r in again.collect()} == got


def test_a_cold_station_without_labels_stays_in_the_label_range_or_in_its_own(spark):
    win = means_frame(spark, {("44", "1"): [20.0 + (i % 4) for i in range(10)], ("45", "2"): [-10.0]})
    cold = lambda **kw: [r["air_temperature_c"] for r in forecast.forecast(win, AS_OF, **kw).where("city_code = '2'").collect()]
    assert all(20 <= t <= 23 for t in cold())
    assert all(-15 <= t <= -5 for t in cold(own_range_last=True))
    same = means_frame(spark, {("44", "1"): [20.0] * 10, ("45", "2"): [-10.0]})
    assert {r["air_temperature_c"] for r in forecast.forecast(same, AS_OF).collect()} == {20.0}
