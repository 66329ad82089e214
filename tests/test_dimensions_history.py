"""Station cleaning and type-2 history rules on hand-built scrapes."""

import datetime as dt
import os

import stationflow.jobs as jobs
from stationflow.operators import dimensions
from stationflow.plans import refresh
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.tables import SCHEMAS, read_table

T1, T2, T3, T4 = (dt.date(2024, 8, d) for d in (1, 2, 3, 4))
TRACKED = ["province_name", "url"]


def test_sentinels_and_repeats(spark):
    codes = ["47675", "47675", "0047", "N/A", "00", "47639", None, " 00", "000", "n/a"]
    df = spark.createDataFrame([(T1, c, "x", "44", "u") for c in codes], SCHEMAS["raw_city"])
    cleaned = dimensions.distinct_cities(dimensions.filter_sentinel_cities(df))
    assert sorted(r["city_code"] for r in cleaned.collect()) == [" 00", "000", "0047", "47675", "n/a"]


def scrapes(spark):
    # Four province scrapes made up for this test.
    rows = [
        (T1, "A", "a", "u"), (T1, "B", "b", "u"), (T1, "C", None, "u"),
        (T2, "A", "a2", "u"), (T2, "B", "b", "u"), (T2, "C", None, "u"),
        (T3, "A", "a2", "u"), (T3, "C", "c", "u"),
        (T4, "A", "a2", "u"), (T4, "B", "b", "u"), (T4, "C", "c", "u"),
    ]
    return spark.createDataFrame(rows, "scraped_on date, province_code string, province_name string, url string")


EXPECTED = {("A", T1, T2), ("A", T2, None), ("B", T1, T3), ("B", T4, None), ("C", T1, T3), ("C", T3, None)}


def test_refresh_jobs_equal_one_pass_history(spark, tables_dir):
    for job, query in ((jobs.city_refresh, jobs.scd_city), (jobs.province_refresh, jobs.scd_province)):
        a = sorted(map(tuple, job(spark, tables_dir).drop("id").collect()), key=repr)
        b = sorted(map(tuple, query(spark, tables_dir).drop("id").collect()), key=repr)
        assert a == b


def test_province_refresh_lands_dated_files_and_history_versions(spark, small_dir):
    provinces = read_table(spark, small_dir, "raw_province")
    work = scratch_dir(spark, "refresh-test")
    refresh.province_refresh(spark, provinces, read_table(spark, small_dir, "province_names"), work=work)
    days = refresh.scrape_dates(provinces)
    folder = os.path.join(work.removeprefix("file:"), "landing", "province")
    landed = sorted(name for name in os.listdir(folder) if not name.startswith("."))  # the file system adds hidden checksum files
    assert landed == [f"province-{d:%Y%m%d}.csv" for d in days]
    assert storage.committed_versions(spark, f"{work}/history_province") == list(range(1, len(days) + 1))
