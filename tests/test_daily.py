"""Daily roll-up on small hand-built station-days."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from stationflow.functions.measures import number
from stationflow.operators import daily, quality
from stationflow.operators.daily import round_metrics
from stationflow.sources.tables import SCHEMAS

D = dt.date(2024, 8, 8)


def reading(spark_rows, **kw):
    """A reading made up for a test; keyword arguments override the defaults."""
    base = {c: None for c in SCHEMAS["raw_weather"].fieldNames()}
    base.update(input_date=D, province_code="44", city_code="47662", obs_time="00:10",
                source_file="weather/weather-20240808.csv", loaded_at=dt.datetime(2024, 8, 9, 1))
    base.update(kw)
    spark_rows.append(tuple(base[c] for c in SCHEMAS["raw_weather"].fieldNames()))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["raw_weather"])


def directions(spark):
    # The 16 compass points, clockwise from north (English name, Japanese label).
    names = ["North", "North-Northeast", "Northeast", "East-Northeast", "East", "East-Southeast", "Southeast",
             "South-Southeast", "South", "South-Southwest", "Southwest", "West-Southwest", "West",
             "West-Northwest", "Northwest", "North-Northwest"]
    labels = ["北", "北北東", "北東", "東北東", "東", "東南東", "南東", "南南東", "南", "南南西", "南西", "西南西",
              "西", "西北西", "北西", "北北西"]
    return spark.createDataFrame([(i + 1, n, j, f"{i * 22.5}°") for i, (n, j) in enumerate(zip(names, labels))],
                                 SCHEMAS["wind_directions"])


def test_station_day_example(spark):
    rows = []
    reading(rows, obs_time="00:10", air_temperature_c="27.1", precipitation_mm="--",
            wind_direction_avg="東", wind_direction_max="南")
    reading(rows, obs_time="00:20", air_temperature_c="27.2", precipitation_mm="0.5",
            wind_direction_avg="東", wind_direction_max="南")
    reading(rows, obs_time="00:30", air_temperature_c="///", precipitation_mm="0.0",
            wind_direction_avg="北", wind_direction_max="北")
    reading(rows, obs_time="00:40", air_temperature_c="27.4 )", precipitation_mm="--",
            wind_direction_avg="静穏", wind_direction_max="北")
    out = daily.weather_daily(frame(spark, rows), directions(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["air_temperature_c"] == 27.15
    assert r["precipitation_mm"] == 0.25
    assert r["daylight_min"] is None
    assert r["wind_direction_avg"] == "East"
    assert r["wind_direction_max"] == "North"


def test_rounding_half_away_from_zero(spark):
    rows = []
    for v in ["1.00", "1.01"]:
        reading(rows, air_temperature_c=v)
    for v in ["-1.00", "-1.01"]:
        reading(rows, city_code="2", air_temperature_c=v)
    for v in ["1.005"]:
        reading(rows, city_code="3", air_temperature_c=v)
    for v in ["-1.005"]:
        reading(rows, city_code="4", air_temperature_c=v)
    got = {r["city_code"]: r["air_temperature_c"] for r in daily.daily_averages(frame(spark, rows)).collect()}
    assert got == {"47662": 1.01, "2": -1.01, "3": 1.01, "4": -1.01}


def test_unparsable_marks_are_null(spark):
    rows = []
    for v in ["12.3 )", "12.3 ]", "///", "×", "--", "", " 1.0", "1.", ".5", "1e3"]:
        reading(rows, humidity_pct=v)
    reading(rows, humidity_pct="-0.5")
    got = [r["humidity_pct"] for r in daily.try_cast_metrics(frame(spark, rows)).collect()]
    assert sorted(x for x in got if x is not None) == [-0.5]


def test_null_key_gives_no_row_and_calm_winner_is_null(spark):
    rows = []
    reading(rows, city_code=None, air_temperature_c="10.0", wind_direction_avg="北", wind_direction_max="北")
    reading(rows, obs_time="00:10", wind_direction_avg="静穏", wind_direction_max=None)
    reading(rows, obs_time="00:20", wind_direction_avg="静穏", wind_direction_max=None)
    reading(rows, obs_time="00:30", wind_direction_avg="北", wind_direction_max="北")
    out = daily.weather_daily(frame(spark, rows), directions(spark)).collect()
    assert [(r["city_code"], r["wind_direction_avg"], r["wind_direction_max"]) for r in out] == [
        ("47662", None, None)]


def test_station_under_two_provinces_keeps_only_the_winning_province(spark):
    rows = []
    for t in ["00:10", "00:20"]:
        reading(rows, obs_time=t, province_code="44", wind_direction_avg="北", wind_direction_max="北")
    reading(rows, obs_time="00:30", province_code="45", wind_direction_avg="南", wind_direction_max="南")
    out = daily.weather_daily(frame(spark, rows), directions(spark)).collect()
    assert [(r["province_code"], r["wind_direction_avg"]) for r in out] == [("44", "North")]
    ranks = {(r["province_code"], r["label"]): r["sort_row"] for r in daily.rank_directions(frame(spark, rows)).collect()}
    assert ranks == {("44", "北"): 1, ("45", "南"): 2}


def test_numbers_keep_all_digits_and_only_whole_texts_count(spark):
    rows = [("0.12345678",), ("12345678901234567890",), ("12.3\n",), ("1.",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(number("t")).collect()]
    assert got == [0.12345678, 12345678901234567890.0, None, None]


def test_raw_mean_has_full_precision(spark):
    raw = spark.createDataFrame([("1",), ("1",), ("2",)], "air_temperature_c string").selectExpr(
        "date'2025-06-01' input_date", "'1' province_code", "'2' city_code", "air_temperature_c")
    assert round_metrics(raw).first()["raw_mean"] == 4 / 3


def test_means_are_exact_for_long_numbers(spark):
    groups = [["1.0049999"], ["1.005"], ["1.00500001", "1.0049999"], ["1.0050001", "1.0049999"], ["-1.004999999999"],
              ["-1.0050000001", "-1.0049999999"], ["1234567890123456789"], ["1234567890123456789", "-1234567890123456788.5"],
              ["0.000001", "-0.0000019"], ["0.0049999999", "0.0050000001"], ["0.0049999999"], ["0.0000001"] * 3, ["27.1", "27.2", "x"]]
    rows = []
    for i, values in enumerate(groups):
        for v in values:
            reading(rows, city_code=str(i), air_temperature_c=v)
    got = {int(r["city_code"]): r["air_temperature_c"] for r in daily.daily_averages(frame(spark, rows)).collect()}
    for i, values in enumerate(groups):
        numbers = [Decimal(v) for v in values if v != "x"]
        with localcontext(prec=60):
            exact = (sum(numbers) / len(numbers)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert got[i] == float(exact), values
    rounded = {int(r["city_code"]): r["rounded"] for r in round_metrics(frame(spark, rows)).collect()}
    assert rounded == got


def test_numbers_that_no_exact_sum_holds_are_reported(spark):
    rows = []
    for value in ["1" * 23, "0." + "1" * 13, "1.5", "x", None]:
        reading(rows, humidity_pct=value)
    report = {r["column_name"]: (r["rows"], r["left_out"]) for r in quality.numbers_out_of_range(frame(spark, rows)).collect()}
    assert report == {"humidity_pct": (2, 1)}
