"""Load guard, date mark, freshness, data tests, schema checks and ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.operators import incremental, quality
from stationflow.operators.ids import assign_ids
from stationflow.sources.tables import SCHEMAS


def dates_frame(spark, days):
    return spark.createDataFrame([(d,) for d in days], "input_date date")


def test_business_date_and_guard(spark):
    raw = dates_frame(spark, [dt.date(2024, 8, 4)])
    g = incremental.load_guard(raw, dt.date(2024, 8, 9)).first()
    assert g["business_date"] == dt.date(2024, 8, 8) and g["should_load"] is True
    assert g["file_name"] == "weather-20240808.csv"
    raw = dates_frame(spark, [dt.date(2024, 8, 8)])
    assert incremental.load_guard(raw, dt.date(2024, 8, 9)).first()["should_load"] is False
    empty = spark.createDataFrame([], "input_date date")
    g = incremental.load_guard(empty, dt.date(2024, 8, 9)).first()
    assert g["max_date"] is None and g["should_load"] is True


def test_high_water_mark(spark):
    src = dates_frame(spark, [dt.date(2024, 8, 3), dt.date(2024, 8, 4), dt.date(2024, 8, 8)])
    kept = incremental.filter_after_high_water(src, dt.date(2024, 8, 4)).collect()
    assert [r[0] for r in kept] == [dt.date(2024, 8, 8)]
    assert incremental.filter_after_high_water(src, None).count() == 3
    empty_target = spark.createDataFrame([], "input_date date")
    assert incremental.after_mark(src, empty_target).count() == 3


@pytest.mark.parametrize("as_of,status", [
    (dt.datetime(2024, 8, 9, 0, 0, 0), "pass"),
    (dt.datetime(2024, 8, 9, 0, 0, 1), "warn"),
    (dt.datetime(2024, 8, 11, 0, 0, 0), "warn"),
    (dt.datetime(2024, 8, 11, 0, 0, 1), "error"),
])
def test_freshness_boundaries(spark, as_of, status):
    raw = dates_frame(spark, [dt.date(2024, 8, 8)])
    at = as_of.replace(tzinfo=dt.timezone.utc)
    assert incremental.source_freshness(raw, at).first()["status"] == status


def test_freshness_of_empty_table_is_error(spark):
    empty = spark.createDataFrame([], "input_date date")
    r = incremental.source_freshness(empty, dt.datetime(2024, 8, 9, tzinfo=dt.timezone.utc)).first()
    assert r["latest_date"] is None and r["status"] == "error"


def test_not_null_check_counts_and_fails(spark):
    df = spark.createDataFrame([("1", None), (None, None), ("", "x")], "province_code string, city_code string")
    res = {r["column_name"]: (r["failures"], r["status"]) for r in quality.check_not_null(df).collect()}
    assert res == {"province_code": (1, "fail"), "city_code": (2, "fail")}
    with pytest.raises(quality.DataTestFailure):
        quality.enforce(quality.check_not_null(df))
    quality.enforce(quality.check_not_null(df), warn_only=True)


def test_schema_differences(spark):
    exp = SCHEMAS["raw_weather"]
    base = spark.createDataFrame([], exp).drop("daylight_min")
    batch = base.select(*[F.col(c).cast("int").alias("HUMIDITY_PCT") if c == "humidity_pct" else F.col(c)
                          for c in base.columns], F.lit("x").alias("obs_note"))
    diffs = {(r["column_name"], r["change"], r["expected_type"], r["actual_type"])
             for r in quality.check_schema(spark, exp, batch.schema).collect()}
    assert diffs == {("humidity_pct", "retyped", "string", "int"), ("daylight_min", "removed", "string", None),
                     ("obs_note", "added", None, "string")}
    assert quality.check_schema(spark, exp, exp).count() == 0
    with pytest.raises(quality.SchemaChanged):
        quality.require_same_schema(exp, batch)


def test_ids_are_ordered_dense_and_survive_a_huge_group_of_copies(spark):
    copies = [(1, "a")] * 5000
    others = [(i, "b") for i in range(100)] + [(None, "z")]
    df = spark.createDataFrame(copies + others, "k int, v string")
    out = assign_ids(df, ["k", "v"], start=10).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(11, 11 + len(out)))
    by_id = sorted(out, key=lambda r: r["id"])
    keys = [((r["k"] is not None), r["k"] or 0, r["v"]) for r in by_id]
    assert keys == sorted(keys)


@pytest.mark.parametrize("report", [quality.repeated_readings, quality.station_day_completeness])
def test_reports_on_repeats_shuffle_keys_and_digests_only_once(spark, report):
    raw = spark.range(1).select(*[F.expr("cast(if(id = 0, null, id) as string)").cast(f.dataType).alias(f.name)
                                  for f in SCHEMAS["raw_weather"]])
    plan = report(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
