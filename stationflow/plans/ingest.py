"""Reading ingest jobs: landing files and fetched pages to the raw table, and repairs of missing and faulty days.

The tables they extend are those of :class:`stationflow.plans.kept.KeptReadings`.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.measures import KEYS
from stationflow.operators import daily, forecast, incremental, quality, reports
from stationflow.operators.dimensions import latest_scrape
from stationflow.plans import facts
from stationflow.plans.kept import RAW_SCHEMA, KeptReadings, on_dates
from stationflow.session import cut_lineage, scratch_dir
from stationflow.sources import storage
from stationflow.sources.landing import files_for_date, first_deliveries, parse_lines
from stationflow.sources.pages import (PAGE_STATES, failed_station_days, failed_station_lists, first_fetches, observation_rows,
                                       page_station_days, parsed_station_days, parsed_station_lists, station_rows)
from stationflow.sources.tables import READING_COLUMNS

# Source of readings that a repair took from fetched pages.
FROM_PAGES = "refetched/pages"

log = logging.getLogger(__name__)


def as_raw_rows(accepted: DataFrame) -> DataFrame:
    """Parsed landing rows in raw table form: ``source_file`` = file name, ``loaded_at`` = arrival."""
    return accepted.select(*READING_COLUMNS, F.col("file_name").alias("source_file"),
                           F.col("arrived_at").alias("loaded_at"))


def quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected lines (file, arrival, line number, text, reason) to the quarantine table."""
    rejected.write.mode("append").parquet(path)


def load_deliveries(spark: SparkSession, lines: DataFrame, work: str | None = None) -> DataFrame:
    """Parse every delivery (repeats included); rejected lines go to ``<work>/quarantine``."""
    work = work or scratch_dir(spark, "load-csv")
    accepted, rejected = parse_lines(lines)
    quarantine(rejected, f"{work}/quarantine")
    return accepted


def init_raw_table(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Initial load of a date-partitioned raw table from existing readings."""
    storage.append_partitioned(raw.select(*RAW_SCHEMA.fieldNames()), path)


def append_deliveries(spark: SparkSession, raw: DataFrame, lines: DataFrame, work: str | None = None) -> DataFrame:
    """Append every landing delivery to a raw table that stands on ``raw``; rows per date and source file after it."""
    work = work or scratch_dir(spark, "append-raw")
    path = f"{work}/raw_weather"
    accepted = load_deliveries(spark, lines, work)
    storage.append_partitioned(as_raw_rows(accepted), path, expected=RAW_SCHEMA)
    table = KeptReadings(spark, work, raw).table()
    return table.groupBy("input_date", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def weather_day_ingest(kept: KeptReadings, lines: DataFrame, day: dt.date, stations: DataFrame | None = None) -> dict:
    """Daily readings job for business date ``day``.

    With ``stations`` (``province_code``, ``city_code``), only their readings load; the others go to
    ``<work>/unlisted_stations``, and lines that can't be read to ``<work>/quarantine``.  Run again after it was stopped,
    the job loads the day's files once.  Returns the guard decision, the loaded rows (None when the guard skips), the
    not-null check of these rows and the freshness report.
    """
    spark, work = kept.spark, kept.work
    known = spark.createDataFrame([(kept.latest_date(),)], "input_date date")
    guard = incremental.load_guard(known, day + dt.timedelta(days=1)).first()
    log.info("load guard: business date %s, latest loaded %s, load=%s",
             guard["business_date"], guard["max_date"], guard["should_load"])
    out = {"guard": guard, "loaded": None}
    if not guard["should_load"]:
        return out
    accepted, rejected = parse_lines(first_deliveries(files_for_date(lines, day)))
    of_day = F.lit(day).cast("date").alias("business_date")
    storage.replace_partitions(rejected.select("*", of_day), f"{work}/quarantine", "business_date")
    if stations is not None:
        codes = ["province_code", "city_code"]
        accepted = cut_lineage(accepted)
        storage.replace_partitions(accepted.join(stations, codes, "left_anti").select("*", of_day), f"{work}/unlisted_stations",
                                   "business_date")
        accepted = accepted.join(stations, codes, "left_semi")
    out["loaded"] = kept.load(as_raw_rows(accepted), day)
    out["not_null"] = quality.enforce(quality.check_not_null(out["loaded"]), warn_only=True).collect()
    as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    out["freshness"] = incremental.source_freshness(spark.createDataFrame([(kept.latest_date(),)], "input_date date"), as_of).first()
    log.info("not-null check: %s", [(r["column_name"], r["failures"], r["status"]) for r in out["not_null"]])
    log.info("freshness: latest %s, age %ss, %s", *out["freshness"])
    return out


def ingest_day(spark: SparkSession, raw: DataFrame, lines: DataFrame, day: dt.date,
               work: str | None = None) -> DataFrame:
    """Run the daily readings job on a raw table that stands on ``raw``; return the loaded rows."""
    loaded = weather_day_ingest(KeptReadings(spark, work or scratch_dir(spark, "weather-ingest"), raw), lines, day)["loaded"]
    loaded = spark.createDataFrame([], RAW_SCHEMA) if loaded is None else loaded
    return loaded.select(*READING_COLUMNS, F.col("source_file").alias("file_name"))


def backfill_rows(raw: DataFrame, pages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Readings of the fetched station-day pages in ``[start, end]`` whose station-day has no raw row."""
    in_range = first_fetches(pages).where(F.col("input_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    missing = in_range.join(reports.station_days(raw).select(*KEYS), KEYS, "left_anti")
    return observation_rows(parsed_station_days(pages), missing.select("page_id"))


def rebuild_dates(kept: KeptReadings, new: DataFrame, directions: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """Put ``new`` in the place of all readings of its station-days, and correct both facts on the dates concerned.

    These are the dates in ``new`` and those in ``dates``.  Returns their readings afterwards.  The facts under the kept
    tables' folder get these dates anew; other dates stay as they are.
    """
    spark, work = kept.spark, kept.work
    # Repairs concern some calendar days; as literals they prune the scans.
    dates = sorted({*(dates or []), *(r[0] for r in new.select("input_date").distinct().collect())})
    others = kept.table().where(on_dates(dates)).join(new.select(*KEYS).distinct(), KEYS, "left_anti")
    rebuilt = kept.rebuild(others.unionByName(new), dates)
    if dates:
        run = f"rebuilt {dates[0]} to {dates[-1]}"
        facts.replace_dates(spark, rebuilt, f"{work}/fct_weather", kept.ledger, run)
        facts.replace_dates(spark, daily.weather_daily(rebuilt, directions), f"{work}/fct_weather_daily", kept.ledger, run)
    return rebuilt


def backfill(spark: SparkSession, raw_path: str, pages: DataFrame, directions: DataFrame,
             start: dt.date, end: dt.date, work: str, loaded_at: dt.datetime | None = None,
             base: DataFrame | None = None) -> dict:
    """Repair job: load missing station-days from pages and correct the raw table and the facts on their dates.

    ``raw_path`` is the table ``raw_weather`` in the folder ``work``.  Reports the planned station-days (missing inside a
    station's span and in range) whose page is missing or unusable.
    """
    kept = KeptReadings(spark, work, base)
    if raw_path != kept.path:
        raise ValueError(f"the raw table must be {kept.path}")
    raw = kept.table()
    rows = cut_lineage(backfill_rows(raw, pages, start, end))
    stamp = F.lit(loaded_at or dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc)).cast("timestamp")
    new = rows.select(*READING_COLUMNS, F.lit("backfill/pages").alias("source_file"), stamp.alias("loaded_at"))
    plan = reports.missing_station_days(raw, pages).where(
        F.col("input_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    unusable = plan.join(rows.select(*KEYS).distinct(), KEYS, "left_anti")
    unusable.write.mode("overwrite").parquet(f"{work}/backfill_unusable")
    rebuild_dates(kept, new, directions)
    return {"rows": rows, "unusable": f"{work}/backfill_unusable"}


def backfill_days(spark: SparkSession, raw: DataFrame, pages: DataFrame, directions: DataFrame,
                  start: dt.date, end: dt.date, work: str | None = None) -> DataFrame:
    """Run the repair job on a raw table that stands on ``raw``; return the loaded readings."""
    work = work or scratch_dir(spark, "backfill")
    return backfill(spark, f"{work}/raw_weather", pages, directions, start, end, work, base=raw)["rows"]


def extract_observations(spark: SparkSession, pages: DataFrame, work: str | None = None) -> DataFrame:
    """Readings of fetched station-day pages; pages without readings are listed in ``<work>/page_failures`` with their status."""
    parsed = cut_lineage(parsed_station_days(pages))
    failures = f"{work or scratch_dir(spark, 'extract-observations')}/page_failures"
    failed_station_days(parsed).write.mode("overwrite").parquet(failures)
    return observation_rows(parsed, first_fetches(pages).select("page_id"))


def extract_cities(spark: SparkSession, pages: DataFrame, provinces: DataFrame, work: str | None = None) -> DataFrame:
    """Stations on the list pages of the latest scraped provinces; pages without any are listed in ``<work>/list_failures``."""
    parsed = cut_lineage(parsed_station_lists(pages, latest_scrape(provinces)))
    failed_station_lists(parsed).write.mode("overwrite").parquet(f"{work or scratch_dir(spark, 'extract-cities')}/list_failures")
    return station_rows(parsed)


def scrape_ingest(spark: SparkSession, pages: DataFrame, work: str | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Write the readings of fetched pages as one landing file per date and load them from there; the rows appended.

    Station-days that were landed before are left out, so a later scrape, or the same one again, adds only what is new.  The
    file of a date always holds all its landed readings.  Pages without readings are listed in ``<work>/page_failures``.
    """
    kept = KeptReadings(spark, work or scratch_dir(spark, "scrape-ingest"), raw)
    parsed = cut_lineage(parsed_station_days(pages))
    failed_station_days(parsed).write.mode("overwrite").parquet(f"{kept.work}/page_failures")
    rows = observation_rows(parsed, first_fetches(pages).select("page_id"))
    landed = kept.added().where(F.col("source_file").startswith("weather/"))
    new = cut_lineage(rows.join(landed.select(*KEYS).distinct(), KEYS, "left_anti").select(*READING_COLUMNS))
    dates = [r[0] for r in new.select("input_date").distinct().collect()]
    if not dates:
        return spark.createDataFrame([], RAW_SCHEMA).drop("loaded_at")
    known = landed.where(on_dates(dates))
    landing = f"{kept.work}/landing"
    storage.export_daily_csv(new.unionByName(known.select(*READING_COLUMNS)), landing, "weather")
    files = [storage.dated_csv_path(landing, "weather", d) for d in dates]
    schema = T.StructType([f for f in RAW_SCHEMA.fields if f.name in READING_COLUMNS])
    # Only the line feed ends a line, so that other breaks inside a text survive.
    loaded = storage.read_csv(spark, files, schema, lineSep="\n").select(
        "*", F.concat(F.lit("weather/"), F.col("_metadata.file_name")).alias("source_file"))
    added = kept.load(loaded.withColumn("loaded_at", F.current_timestamp()), f"landed {len(dates)} dates")
    return added.join(new.select(*KEYS).distinct(), KEYS, "left_semi").select(*READING_COLUMNS, "source_file")


def page_readings(pages: DataFrame, wanted: DataFrame) -> DataFrame:
    """Readings of the ``wanted`` station-days, each from its latest usable page, in the form of the raw table."""
    parsed = cut_lineage(parsed_station_days(pages))
    latest = (parsed.where(F.col("rank") == PAGE_STATES.index("usable")).groupBy(*KEYS)
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("page")).join(wanted, KEYS, "left_semi")
              .select("page.page_id", F.col("page.fetched_at").alias("loaded_at")))
    return cut_lineage(observation_rows(parsed, latest).select(*READING_COLUMNS, F.lit(FROM_PAGES).alias("source_file"), "loaded_at"))


def repair_faulty_days(spark: SparkSession, raw: DataFrame, faulty: DataFrame, refetched: DataFrame,
                       directions: DataFrame, work: str | None = None) -> DataFrame:
    """Replace station-days reported as faulty by the readings of their latest usable page.

    Returns the readings of all reported station-days afterwards.  In the tables that daily runs keep under ``work``, the
    dates concerned are corrected; reported station-days without a usable page are listed in ``<work>/unrepaired``.
    """
    kept = KeptReadings(spark, work or scratch_dir(spark, "repair"), raw)
    reported = cut_lineage(faulty.select(*KEYS).distinct())
    new = page_readings(refetched, reported)
    repaired = new.select(*KEYS).distinct()
    reported.join(repaired, KEYS, "left_anti").write.mode("overwrite").parquet(f"{kept.work}/unrepaired")
    rebuilt = rebuild_dates(kept, new, directions, [r[0] for r in reported.select("input_date").distinct().collect()])
    return (rebuilt.join(reported, KEYS, "left_semi").join(repaired.withColumn("repaired", F.lit(True)), KEYS, "left")
            .select(*READING_COLUMNS, F.coalesce("repaired", F.lit(False)).alias("repaired")))


def repair_run(spark: SparkSession, raw: DataFrame, pages: DataFrame, faulty: DataFrame, directions: DataFrame,
               published: DataFrame, work: str | None = None) -> DataFrame:
    """Reload missing and faulty station-days from pages, then correct the facts and the published product.

    Missing are those with a usable page and no readings but from earlier repairs, so running again changes nothing.
    Returns each repaired station-day with its published temperature before and after.  Reported station-days without a
    usable page are listed in ``<work>/unrepaired``.
    """
    kept = KeptReadings(spark, work or scratch_dir(spark, "repair-run"), raw)
    reported = faulty.select(*KEYS).distinct()
    loaded = reports.station_days(kept.table().where(~F.col("source_file").eqNullSafe(FROM_PAGES))).select(*KEYS)
    fetched = page_station_days(pages).select(*KEYS).distinct().dropna()
    new = page_readings(pages, fetched.join(loaded, KEYS, "left_anti").unionByName(reported).distinct())
    repaired = cut_lineage(new.select(*KEYS).distinct())
    reported.join(repaired, KEYS, "left_anti").write.mode("overwrite").parquet(f"{kept.work}/unrepaired")
    rebuilt = rebuild_dates(kept, new, directions)
    root = f"{kept.work}/data_product"
    stored = storage.read_current(spark, root)
    before = published.select("province_code", "city_code", "input_date", "air_temperature_c", "kind") if stored is None else stored
    measured = daily.weather_daily(rebuilt, directions).join(repaired, KEYS, "left_semi")
    nothing = measured.where("false")
    after = storage.reload_table(forecast.merge_data_product(before, measured, nothing), root, allow_empty=True)
    old = before.select(*KEYS, F.col("air_temperature_c").alias("old_temperature_c"))
    new_values = after.select(*KEYS, F.col("air_temperature_c").alias("new_temperature_c"), "kind")
    return (repaired.join(old, KEYS, "left").join(new_values, KEYS, "left")
            .select("province_code", "city_code", "input_date", "old_temperature_c", "new_temperature_c", "kind"))
