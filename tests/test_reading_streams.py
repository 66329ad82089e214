"""What the streams over arriving readings read, and what they pass on."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow.sources.tables import SCHEMAS
from stationflow.streaming.readings import DedupStream, FreshnessStream, LateQuarantineStream, of_station_days_in

DAY = dt.date(2024, 5, 1)


def readings(spark, rows):
    """Readings made up for the test from (date, station, time, hour of loading)."""
    found = [{"input_date": d, "province_code": "1", "city_code": c, "obs_time": t, "source_file": "f",
              "loaded_at": dt.datetime(2024, 5, 3, h)} for d, c, t, h in rows]
    schema = SCHEMAS["raw_weather"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in found], schema)


@pytest.mark.parametrize(("job", "times"), [(FreshnessStream, 1), (LateQuarantineStream, 3)])
def test_a_batch_is_not_read_again_for_its_loads(spark, tmp_path, job, times):
    evaluated = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def counted(value):
        evaluated.add(1)
        return value

    batch = readings(spark, [(DAY + dt.timedelta(k % 3), "a", f"{k:02d}:00", k % 4) for k in range(20)])
    job(spark, str(tmp_path)).handle(batch.withColumn("input_date", counted("input_date")), 0)
    # Quarantined and accepted rows are filtered by the date and then written with it, which may call the function twice.
    assert evaluated.value <= 20 * (2 * times - 1)


def test_only_station_days_of_the_batch_are_compared(spark):
    batch = readings(spark, [(DAY, "a", "00:10", 1), (DAY, None, "00:10", 1)])
    history = readings(spark, [(DAY, "a", "00:20", 0), (DAY, None, "00:30", 0), (DAY, "b", "00:10", 0),
                               (DAY + dt.timedelta(1), "a", "00:10", 0)])
    assert {(r.city_code, r.obs_time) for r in of_station_days_in(batch, history).collect()} == {("a", "00:20"), (None, "00:30")}


def test_later_copies_are_dropped_within_and_across_batches(spark, tmp_path):
    job = DedupStream(spark, str(tmp_path))
    job.handle(readings(spark, [(DAY, "a", "00:10", 2), (DAY, "a", "00:10", 1), (DAY, None, "00:10", 1)]), 0)
    job.handle(readings(spark, [(DAY, "a", "00:10", 3), (DAY, None, "00:10", 3), (DAY, "a", "00:20", 3)]), 1)
    got = {(r.city_code, r.obs_time, r.loaded_at.hour) for r in job.result().collect()}
    assert got == {("a", "00:10", 1), (None, "00:10", 1), ("a", "00:20", 3)}
    assert job.result().count() == 3
