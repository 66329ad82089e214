"""Landing files that arrive in a stream, with lines made up here."""

import datetime as dt

from stationflow.sources.tables import SCHEMAS
from stationflow.streaming.landing import LandingIngestStream


def test_a_delivery_in_two_batches_is_loaded_whole_and_once(spark, tmp_path):
    first, again = dt.datetime(2024, 1, 2, 3), dt.datetime(2024, 1, 3, 3)
    lines = [(n, "header" if n == 1 else f"2024-01-01,11,11001,{n:02d}:00" + "," * 10) for n in range(1, 9)]
    batch = lambda at, part: spark.createDataFrame([("a.csv", at, *x) for x in part], SCHEMAS["landing_lines"])
    job = LandingIngestStream(spark, str(tmp_path))
    for k, part in enumerate((batch(first, lines[:4]), batch(first, lines[4:]), batch(again, lines))):
        job.handle(part, k)
    assert sorted(r.obs_time for r in job.result().collect()) == [f"{n:02d}:00" for n in range(2, 9)]
