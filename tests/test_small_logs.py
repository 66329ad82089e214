"""Logs of streaming batches, single files and schema checks work on what is stored."""

import datetime as dt

from pyspark.sql import functions as F

from stationflow.operators.quality import check_append
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.streaming import core
from tests.conftest import rows_of


def test_a_batch_reads_one_snapshot_and_the_logs_since(spark, monkeypatch):
    monkeypatch.setattr(core, "SNAPSHOT_EVERY", 3)
    path = f"{scratch_dir(spark, 'small-log')}/log"
    schema = spark.createDataFrame([], "n long, name string").schema
    for batch in range(8):
        seen = core.read_small_log(spark, path, schema, batch)
        assert sorted(r["n"] for r in seen.collect()) == list(range(batch))
        files = {f.split("/log/")[1].split("/")[0] for f in seen.inputFiles()}
        assert files <= {f"snapshot={batch // 3 * 3}", f"from={batch // 3 * 3}"}
        for _ in range(2):  # a batch may be run again
            core.write_small_log(spark.createDataFrame([(batch, "x")], schema), path, batch)
            core.read_small_log(spark, path, schema, batch)


def test_an_append_is_compared_with_the_files_of_the_table(spark):
    path = f"{scratch_dir(spark, 'schema')}/table"
    batch = spark.createDataFrame([(1, "a", dt.date(2025, 6, 1))], "n int, Name string, day date")
    batch.withColumn("n", F.lit("1")).drop("day").withColumn("gone", F.lit(1.5)).write.parquet(path)
    assert rows_of(check_append(path, batch)) == sorted([("n", "retyped", "string", "int"), ("day", "added", None, "date"),
                                                         ("gone", "removed", "double", None)], key=repr)


def test_a_seed_file_starts_with_a_byte_order_mark(spark):
    path = f"{scratch_dir(spark, 'seed')}/names.csv"
    names = spark.createDataFrame([("North, East", "11"), ('a "b"', "12")], "name string, code string")
    storage.write_single_csv(names, path, byte_order_mark=True)
    with open(path.removeprefix("file:"), "rb") as file:
        assert file.read().startswith("\ufeffname,code\n".encode())
    assert rows_of(storage.load_seed(spark, path, names.schema)) == rows_of(names)
