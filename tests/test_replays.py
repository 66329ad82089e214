"""One-pass replays equal day-by-day runs; streaming equals batch, across a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stationflow.functions.dates import utc_date
from stationflow.operators import daily, incremental
from stationflow.operators.reports import daily_fact_drift
from stationflow.plans import ingest
from stationflow.plans.facts import append_daily_run, append_weather_run
from stationflow.session import scratch_dir
from stationflow.sources.tables import read_table
from stationflow.streaming.core import file_stream
from stationflow.streaming.readings import DailyRollupStream, DedupStream
from tests.conftest import rows_of

RUN = dt.time(4, 0)


def run_instants(raw):
    last = raw.select(F.max("loaded_at")).first()[0]
    day = incremental.FIRST_RUN
    while True:
        at = dt.datetime.combine(day, RUN, tzinfo=dt.timezone.utc)
        yield day, at
        if at >= last.astimezone(dt.timezone.utc) if last.tzinfo else at.replace(tzinfo=None) >= last:
            return
        day += dt.timedelta(days=1)


def test_daily_fact_replay_equals_daily_runs(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_weather")
    directions = read_table(spark, tables_dir, "wind_directions")
    path = f"{scratch_dir(spark, 'daily-runs')}/fct"
    for _, at in run_instants(raw):
        visible = raw.where(F.col("loaded_at") <= F.lit(at))
        append_daily_run(spark, visible, directions, path)
    day_by_day = spark.read.parquet(path).drop("id")
    replay = incremental.fct_daily_replay(raw, directions).drop("append_run")
    cols = replay.columns
    assert rows_of(day_by_day.select(*cols)) == rows_of(replay)


def test_ten_minute_fact_replay_equals_daily_runs(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_weather")
    path = f"{scratch_dir(spark, 'weather-runs')}/fct"
    last = None
    for _, at in run_instants(raw):
        append_weather_run(spark, raw, path, at)
        last = at
    assert append_weather_run(spark, raw, path, last) == 0
    fact = spark.read.parquet(path)
    ids = [r[0] for r in fact.select("id").collect()]
    assert len(set(ids)) == len(ids) > 0 < min(ids)
    replay = incremental.fct_weather_replay(raw).drop("run_date", "mark")
    assert rows_of(fact.select(*raw.columns)) == rows_of(replay.select(*raw.columns))


def stage(spark, raw, root):
    days = [r[0] for r in raw.select(utc_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    folders = []
    for i, d in enumerate(days):
        path = f"{root}/g{i:04d}"
        raw.where(utc_date("loaded_at") == F.lit(d)).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def arrive(folders, inbox):
    os.makedirs(inbox, exist_ok=True)
    for i, folder in enumerate(folders):
        for f in sorted(os.listdir(folder)):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, f"{i:04d}-{f}")):
                os.link(os.path.join(folder, f), os.path.join(inbox, f"{i:04d}-{f}"))
                os.utime(os.path.join(inbox, f"{i:04d}-{f}"), (1_700_000_000 + i,) * 2)


def test_streams_equal_batch_across_a_restart(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_weather")
    directions = read_table(spark, small_dir, "wind_directions")
    work = scratch_dir(spark, "stream-test")
    folders = stage(spark, raw, f"{work}/staged")
    rollup = DailyRollupStream(spark, directions, f"{work}/rollup")
    dedup = DedupStream(spark, f"{work}/dedup")
    for part in (folders[: len(folders) // 2], folders):
        arrive(part, f"{work}/inbox")
        rollup.run(file_stream(spark, f"{work}/inbox", raw.schema, max_files=3))
        dedup.run(file_stream(spark, f"{work}/inbox", raw.schema, max_files=2))
    assert rows_of(rollup.result()) == rows_of(daily.weather_daily(raw, directions))
    key = ["input_date", "province_code", "city_code", "obs_time"]
    assert dedup.result().count() == raw.select(*key).distinct().count()


def test_fact_drift_accounts_for_every_station_day(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_weather")
    directions = read_table(spark, small_dir, "wind_directions")
    rows = daily_fact_drift(raw, directions).collect()
    full = daily.weather_daily(raw, directions).count()
    fact = incremental.fct_daily_replay(raw, directions).count()
    assert sum(r["full_rows"] for r in rows) == full
    assert sum(r["fact_rows"] for r in rows) == fact
    for r in rows:
        assert r["full_rows"] - r["missing"] == r["fact_rows"] - r["extra"]


def test_stream_keeps_running_and_picks_up_new_files(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_weather")
    work = scratch_dir(spark, "stream-start-test")
    folders = stage(spark, raw, f"{work}/staged")
    job = DedupStream(spark, f"{work}/dedup")
    arrive(folders[:1], f"{work}/inbox")
    q = job.start(file_stream(spark, f"{work}/inbox", raw.schema, max_files=2), every="1 second")
    try:
        q.processAllAvailable()
        first = job.result().count()
        arrive(folders, f"{work}/inbox")
        q.processAllAvailable()
    finally:
        q.stop()
    key = ["input_date", "province_code", "city_code", "obs_time"]
    assert 0 < first <= job.result().count() == raw.select(*key).distinct().count()


def test_backfill_replaces_affected_days_and_rebuilds_facts(spark, tables_dir):
    raw = read_table(spark, tables_dir, "raw_weather")
    pages_df = read_table(spark, tables_dir, "raw_pages")
    directions = read_table(spark, tables_dir, "wind_directions")
    work = scratch_dir(spark, "backfill-test")
    path = f"{work}/raw_weather"
    ingest.init_raw_table(spark, raw, path)
    start, end = dt.date(2025, 5, 1), dt.date(2025, 6, 11)
    out = ingest.backfill(spark, path, pages_df, directions, start, end, work)
    loaded = out["rows"]
    dates = [r[0] for r in loaded.select("input_date").distinct().collect()]
    repaired = spark.read.parquet(path)
    assert repaired.count() == raw.count() + loaded.count()
    if dates:
        fact = spark.read.parquet(f"{work}/fct_weather_daily")
        expected = daily.weather_daily(repaired.where(F.col("input_date").isin(dates)), directions)
        assert rows_of(fact.select(*expected.columns)) == rows_of(expected)
    again = ingest.backfill_rows(spark.read.parquet(path), pages_df, start, end)
    assert again.count() == 0
