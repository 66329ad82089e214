"""The command-line entry point runs a job and writes its result."""

from stationflow.__main__ import available, main
from stationflow.session import scratch_dir


def test_cli_writes_a_job_result(spark, small_dir):
    assert "weather_daily" in available() and "daily_run" in available()
    out = f"{scratch_dir(spark, 'cli-test')}/weather_daily"
    assert main(["weather_daily", small_dir, "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
