"""Invariants: exact rounding against Python decimals, no dependence on partitioning, no Python UDFs."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import stationflow.jobs as jobs
from stationflow.operators import daily, incremental
from stationflow.session import scratch_dir
from stationflow.sources.tables import SCHEMAS, read_table
from tests.conftest import rows_of

decimals = st.decimals(min_value=Decimal("-999.999"), max_value=Decimal("999.999"), places=3,
                       allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(decimals, min_size=1, max_size=12), min_size=1, max_size=40))
def test_exact_mean_matches_python_decimals(spark, groups):
    cols = SCHEMAS["raw_weather"].fieldNames()
    rows = []
    for g, values in enumerate(groups):
        for v in values:
            rec = dict.fromkeys(cols)
            rec.update(input_date=dt.date(2025, 5, 1), province_code="11", city_code=str(g), obs_time="00:10",
                       air_temperature_c=str(v), loaded_at=dt.datetime(2025, 5, 2))
            rows.append(tuple(rec[c] for c in cols))
    df = spark.createDataFrame(rows, SCHEMAS["raw_weather"])
    got = {r["city_code"]: r["air_temperature_c"] for r in daily.daily_averages(df, ["air_temperature_c"]).collect()}
    for g, values in enumerate(groups):
        mean = sum(values) / Decimal(len(values))
        expected = float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[str(g)] == expected


PARTITION_FREE = ["weather_daily", "scd_city", "station_day_completeness", "late_readings", "dominant_direction",
                  "merge_data_product", "extract_observations", "load_csv"]


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: rows_of(getattr(jobs, n)(spark, small_dir)) for n in PARTITION_FREE}
        assert results["1"] == results["7"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


PLANNED = ["weather_daily", "daily_averages", "wind_daily", "scd_city", "scd_province", "late_readings",
           "repeated_readings", "station_day_completeness", "extract_observations", "extract_failures",
           "missing_station_days", "province_daily_means", "approx_temperature_quantiles", "latest_forecasts",
           "forecast_accuracy", "unmatched_names", "daily_with_station_version", "plan_requests"]


def test_no_python_udf_in_plans(spark, small_dir):
    for name in PLANNED:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


TIME_SENSITIVE = ["business_date", "late_readings", "scd_city", "source_freshness", "fct_weather_incremental"]


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = {n: rows_of(getattr(jobs, n)(spark, small_dir)) for n in TIME_SENSITIVE}
        assert results["UTC"] == results["Asia/Tokyo"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_seed_lookups_broadcast_and_the_date_mark_prunes_partitions(spark, small_dir):
    plan = jobs.weather_daily(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    root = scratch_dir(spark, "prune-test")
    raw = read_table(spark, small_dir, "raw_weather")
    raw.write.partitionBy("input_date").parquet(f"{root}/raw")
    raw.where(F.col("input_date") < "2025-05-20").write.partitionBy("input_date").parquet(f"{root}/fact")
    source, target = spark.read.parquet(f"{root}/raw"), spark.read.parquet(f"{root}/fact")
    newer = incremental.after_mark(source, target)
    scan = newer._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\n]*input_date#\d+ > Subquery", scan)
    assert newer.where(F.col("input_date") < "2025-05-20").count() == 0


def test_job_tables_live_under_the_session_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    first, second = scratch_dir(spark, "layout-test"), scratch_dir(spark, "layout-test")
    assert first.startswith(root.rstrip("/") + "/stationflow/") and first != second
