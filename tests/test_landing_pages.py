"""Landing CSV lines, dated CSV round trips and page extraction."""

import csv
import datetime as dt
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import stationflow.jobs as jobs

from stationflow.operators.quality import SchemaChanged
from stationflow.plans.facts import write_fact
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.landing import first_deliveries, parse_lines
from stationflow.sources.tables import READING_COLUMNS, SCHEMAS, read_table

HEADER = ",".join(READING_COLUMNS)
T0 = dt.datetime(2025, 6, 13, 1, 0)


def lines_frame(spark, file_name, lines, arrived=T0):
    return spark.createDataFrame([(file_name, arrived, i + 1, line) for i, line in enumerate(lines)],
                                 SCHEMAS["landing_lines"])


def test_parse_lines_handles_marks_quotes_and_bad_lines(spark):
    # Landing lines made up for this test, including deliberately malformed ones.
    good = "2025-06-12,53,63013,00:10,970.1,1008.1,--,4.7,82,1.4,東北東,1.8,東北東,"
    lines = ["\ufeff" + HEADER + "\r", good + "\r", '2025-06-12,53,"0047","00:20",970.1,"1,008.1",--,4.7,82,1.4,'
             '"北 )",1.8,"say ""hi""",5', "2025-06-12,53,63013", good + ",extra", "", "\r"]
    ok, bad = parse_lines(lines_frame(spark, "weather/2025-06-12/weather-20250612-000.csv", lines))
    rows = sorted(ok.collect(), key=lambda r: r["obs_time"])
    assert len(rows) == 2
    assert rows[0]["daylight_min"] is None and rows[0]["input_date"] == dt.date(2025, 6, 12)
    assert rows[1]["city_code"] == "0047" and rows[1]["pressure_sea_hpa"] == "1,008.1"
    assert rows[1]["wind_direction_max"] == 'say "hi"' and rows[1]["wind_direction_avg"] == "北 )"
    assert sorted(r["line_no"] for r in bad.collect()) == [4, 5]


def test_parse_lines_matches_python_csv_on_the_landing_table(spark, tables_dir):
    lines = read_table(spark, tables_dir, "landing_lines")
    ok, bad = parse_lines(lines)
    expected = []
    for r in lines.toLocalIterator():
        if r["line_no"] == 1:
            continue
        text = r["line"].lstrip("\ufeff")
        text = text[:-1] if text.endswith("\r") else text
        if text.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) == 14:
            expected.append((r["file_name"], tuple(f if f != "" else None for f in fields[1:])))
    got = [(r["file_name"], tuple(r[c] for c in READING_COLUMNS[1:])) for r in ok.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_first_delivery_only(spark):
    a = lines_frame(spark, "f.csv", [HEADER, "x"], T0)
    b = lines_frame(spark, "f.csv", [HEADER, "x"], T0 + dt.timedelta(hours=2))
    kept = first_deliveries(a.unionByName(b)).collect()
    assert {r["arrived_at"] for r in kept} == {T0}


def test_dated_csv_round_trip(spark):
    # Station rows made up for this test.
    rows = [("0047", "東京, 中央", "44", "https://x/?a=1&b=2"), ("47662", 'say "hi" ', "44", "u"),
            ("47663", None, "44", "u")]
    schema = "city_code string, city_name string, province_code string, url string"
    df = spark.createDataFrame(rows, schema)
    path = storage.export_dated_csv(df, scratch_dir(spark, "csv-test"), "city", dt.date(2024, 8, 8))
    assert path.endswith("city/city-20240808.csv")
    back = storage.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_seed_with_byte_order_mark(spark):
    # A seed file made up for this test.
    root = scratch_dir(spark, "seed-test")
    path = os.path.join(root.removeprefix("file:"), "names.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('province_name,province_code\n"Sekuro, North",11\nKuronaga,13\n')
    df = storage.load_seed(spark, path, SCHEMAS["province_names"])
    assert df.columns == ["province_name", "province_code"]
    assert sorted(tuple(r) for r in df.collect()) == [("Kuronaga", "13"), ("Sekuro, North", "11")]


def rendered_pages(spark):
    # Pages made up for this test: an index, a station list, a full and a cut-off station-day page,
    # and two failed fetches.
    cells = ["00:10", "1009.7", "1019.8", "3.0", "18.0", "78", "14.9", "北北東", "15.4", "北北東", ""]
    row = "<tr class=\"r\">" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    head = "<tr class=\"hd\">" + "<th>h</th>" * 11 + "</tr>"
    obs = f"<html><table>{head}\n{row}\n{row.replace('00:10', '00:20')}\n</table></html>"
    cut = f"<html><table>{head}\n{row}\n{row.replace('00:10', '00:30')[:-3]}"
    index = ('<map><area shape="rect" alt="北白" href="index.php?prec_no=16&amp;block_no=&amp;view=">'
             '<area alt="x" href="other.php"></map>')
    stations = ('<map><area alt="瀬島" href="index.php?prec_no=16&amp;block_no=31337&amp;view=">'
                '<area alt="瀬島" href="index.php?prec_no=16&amp;block_no=31337&amp;view=">'
                '<area alt="北白" href="index.php?prec_no=16&amp;block_no=&amp;view="></map>')
    base = "https://obs.example.org/stats/view/"
    rows = [
        (1, base + "index.php", T0, 200, index),
        (2, base + "index.php?prec_no=16&page=1", T0, 200, stations),
        (3, base + "10min_s1.php?prec_no=16&block_no=31337&year=2025&month=5&day=3&view=", T0, 200, obs),
        (4, base + "10min_s1.php?prec_no=16&block_no=31337&year=2025&month=5&day=4&view=", T0, 200, cut),
        (5, base + "10min_s1.php?prec_no=16&block_no=31337&year=2025&month=5&day=5&view=", T0, 503, None),
        (6, base + "10min_s1.php?prec_no=16&block_no=31337&year=2025&month=5&day=6&view=", T0, 404,
         "<html><p>not found</p></html>"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["raw_pages"])


def test_appended_partitions_are_kept(spark):
    root = scratch_dir(spark, "append-test")
    path = f"{root}/raw"
    a = spark.createDataFrame([(dt.date(2025, 5, 1), "x")], "input_date date, v string")
    storage.append_partitioned(a, path)
    storage.append_partitioned(a.withColumn("v", F.lit("y")), path)
    back = spark.read.parquet(path).collect()
    assert sorted(r["v"] for r in back) == ["x", "y"]


def python_parse(rows):
    """Brute-force reading of landing lines with the csv module."""
    out = []
    for r in rows:
        if r["line_no"] == 1:
            continue
        text = r["line"].lstrip("\ufeff")
        text = text[:-1] if text.endswith("\r") else text
        if text.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(text)))
        if len(fields) == 14:
            out.append((r["file_name"], tuple(f if f != "" else None for f in fields[1:])))
    return sorted(out, key=repr)


def test_weather_day_ingest_loads_first_deliveries_of_the_day(spark, tables_dir):
    day = dt.date(2025, 6, 12)
    lines = read_table(spark, tables_dir, "landing_lines").collect()
    raw_max = read_table(spark, tables_dir, "raw_weather").select(F.max("input_date")).first()[0]
    firsts = {}
    for r in lines:
        if day.strftime("%Y%m%d") in r["file_name"]:
            firsts[r["file_name"]] = min(firsts.get(r["file_name"], r["arrived_at"]), r["arrived_at"])
    chosen = [r for r in lines if firsts.get(r["file_name"]) == r["arrived_at"]]
    expected = python_parse(chosen) if (raw_max is None or raw_max < day) else []
    got = jobs.weather_day_ingest(spark, tables_dir, day).collect()
    assert sorted(((r["file_name"], tuple(r[c] for c in READING_COLUMNS[1:])) for r in got), key=repr) == expected


def test_empty_first_and_last_fields_are_kept(spark):
    # Landing lines made up for this test; the last one has a quote inside an unquoted field.
    lines = [HEADER, ",53,63013,00:10,970.1,1008.1,--,4.7,82,1.4,x,1.8,y,", "2025-06-12" + "," * 13,
             'a"b' + "," * 13]
    ok, bad = parse_lines(lines_frame(spark, "f.csv", lines))
    rows = ok.collect()
    assert len(rows) == 3
    assert {r["province_code"] for r in rows} == {"53", None}
    assert all(r["daylight_min"] is None for r in rows)
    assert bad.count() == 0


def test_long_quoted_fields_and_stray_quotes_are_kept_and_wrong_counts_are_not(spark):
    # Landing lines made up for this test.
    long = "x" * 200_000
    lines = [HEADER, f'2025-06-12,"{long}"' + "," * 12, '2025-06-12,5"x' + "," * 12, "2025-06-12" + "," * 12,
             "2025-06-12" + "," * 14, '2025-06-12,"open' + "," * 12]
    ok, bad = parse_lines(lines_frame(spark, "f.csv", lines))
    assert sorted(r["province_code"] for r in ok.collect()) == ['5"x', long]
    assert sorted((r["line_no"], r["reason"]) for r in bad.collect()) == [
        (4, "13 fields"), (5, "15 fields"), (6, "not 14 fields")]


def test_an_append_with_other_columns_is_refused_and_the_table_still_reads(spark):
    path = f"{scratch_dir(spark, 'schema-test')}/fact"
    fact = spark.sql("select 1L id, date'2025-06-01' input_date, 'a' v")
    write_fact(spark, fact, "fact", path)
    for other in (fact.drop("v"), fact.withColumn("w", F.lit(1)), fact.withColumn("v", F.lit(1))):
        with pytest.raises(SchemaChanged):
            write_fact(spark, other, "fact", path)
    assert write_fact(spark, fact, "fact", path).count() == 2


field_text = st.text(alphabet=st.sampled_from(list('a,"1 .北')), max_size=6)


def csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(field_text, min_size=14, max_size=14), min_size=1, max_size=30))
def test_parse_lines_round_trips_csv_written_lines(spark, records):
    # Random field texts made up for this test, written by the csv module and parsed back.
    lines = [HEADER] + [csv_line(["2025-06-12", *r[1:]]) for r in records]
    ok, bad = parse_lines(lines_frame(spark, "f.csv", lines))
    assert bad.count() == 0
    got = sorted((tuple(r[c] for c in READING_COLUMNS[1:]) for r in ok.collect()), key=repr)
    assert got == sorted((tuple(f if f != "" else None for f in r[1:]) for r in records), key=repr)


def test_weather_day_ingest_skips_a_day_already_loaded(spark, tables_dir):
    assert jobs.weather_day_ingest(spark, tables_dir, dt.date(2025, 5, 15)).count() == 0


def test_reload_refuses_an_empty_source_and_keeps_the_current_version(spark):
    root = f"{scratch_dir(spark, 'reload-test')}/raw_city"
    first = spark.createDataFrame([("47662", "x")], "city_code string, city_name string")
    storage.reload_table(first, root)
    with pytest.raises(storage.EmptySource):
        storage.reload_table(first.limit(0), root)
    second = spark.createDataFrame([("47663", "y")], "city_code string, city_name string")
    assert [tuple(r) for r in storage.reload_table(second, root).collect()] == [("47663", "y")]
    assert storage.committed_versions(spark, root) == [1, 2]
