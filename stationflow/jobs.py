"""Runnable reports and jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input tables
(one Parquet file or folder per table, named as in
``stationflow.sources.tables.SCHEMAS``) and returns the result as a DataFrame.
Parameters default to the values a daily run over the current tables uses.
Jobs that write (facts, history, products, streams) keep their tables in the
folder ``root``, which later runs extend, or else in a new folder under the
session's ``spark.checkpoint.dir``.  They return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import dates as D
from stationflow.operators import approx, daily, dimensions, forecast, history, incremental, quality, reports
from stationflow.operators import ids
from stationflow.plans import daily as daily_plan
from stationflow.plans import facts, ingest, prediction, refresh
from stationflow.session import cut_lineage
from stationflow.sources import pages
from stationflow.sources.tables import SCHEMAS, Tables

CITY_TRACKED = ["city_name", "province_code", "url"]
PROVINCE_TRACKED = ["province_name", "url"]


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---- staging and daily roll-ups -------------------------------------------------------------

def stage_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings with their declared schema, every row and column as stored."""
    return _t(spark, data_dir).raw_weather


def try_cast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its eight measures as numbers; unparsable text becomes NULL."""
    return daily.try_cast_metrics(_t(spark, data_dir).raw_weather)


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily station fact: eight exact means and the prevailing directions in English."""
    t = _t(spark, data_dir)
    return daily.weather_daily(t.raw_weather, t.wind_directions)


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean of each measure per station-day, NULL keys as their own groups."""
    return daily.daily_averages(_t(spark, data_dir).raw_weather)


def round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded and rounded daily mean temperature per station-day."""
    return daily.round_metrics(_t(spark, data_dir).raw_weather)


def wind_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevailing mean-wind and gust directions per station-day, in English."""
    t = _t(spark, data_dir)
    return daily.wind_daily(t.raw_weather, t.wind_directions)


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per kind, station-day and direction label."""
    return daily.direction_counts(_t(spark, data_dir).raw_weather)


def rank_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-wind direction counts numbered within each date and station code."""
    return daily.rank_directions(_t(spark, data_dir).raw_weather) \
        .select("input_date", "province_code", "city_code", "label", "count_row", "sort_row")


def dominant_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1 mean-wind label per date and station code."""
    return daily.dominant_direction(_t(spark, data_dir).raw_weather)


def translate_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct mean-wind label with its English name and row count."""
    t = _t(spark, data_dir)
    return daily.translate_direction(t.raw_weather, t.wind_directions)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each English direction per station over the period, for mean wind and gusts."""
    t = _t(spark, data_dir)
    return daily.wind_rose(t.raw_weather, t.wind_directions)


# ---- dimensions -----------------------------------------------------------------------------

def filter_sentinel_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped station rows without placeholder or missing codes."""
    return dimensions.filter_sentinel_cities(_t(spark, data_dir).raw_city)


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped station rows with whole-row repeats removed."""
    return dimensions.distinct_cities(_t(spark, data_dir).raw_city)


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current province dimension with English names."""
    t = _t(spark, data_dir)
    return dimensions.dim_province(t.raw_province, t.province_names)


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current station dimension, cleaned, with English names."""
    t = _t(spark, data_dir)
    return dimensions.dim_city(t.raw_city, t.city_names)


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current codes without English names and seed codes no dimension uses."""
    t = _t(spark, data_dir)
    return dimensions.unmatched_names(t.raw_province, t.raw_city, t.province_names, t.city_names)


# ---- history --------------------------------------------------------------------------------

def _clean_cities(t: Tables) -> DataFrame:
    return dimensions.filter_sentinel_cities(t.raw_city)


def scd_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of provinces over all scrapes."""
    t = _t(spark, data_dir)
    versions = history.replay_history(t.raw_province, "province_code", PROVINCE_TRACKED)
    en = dimensions.english_names(t.province_names, "province_code", "province_name", "province_en")
    h = history.as_history_table(versions, "province_code", PROVINCE_TRACKED, en, ["province_en"])
    return h.select("id", "province_code", "province_name", "province_en", "url", *history.HISTORY_COLUMNS)


def scd_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of stations over all scrapes."""
    t = _t(spark, data_dir)
    versions = history.replay_history(_clean_cities(t), "city_code", CITY_TRACKED, all_runs=t.raw_city)
    en = dimensions.english_names(t.city_names, "city_code", "city_name", "city_en")
    h = history.as_history_table(versions, "city_code", CITY_TRACKED, en, ["city_en"])
    return h.select("id", "city_code", "city_name", "city_en", "province_code", "url", *history.HISTORY_COLUMNS)


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station versions in use: the open rows of the station history."""
    t = _t(spark, data_dir)
    versions = history.replay_history(_clean_cities(t), "city_code", CITY_TRACKED, all_runs=t.raw_city)
    en = dimensions.english_names(t.city_names, "city_code", "city_name", "city_en")
    return (versions.where(F.col("to_run").isNull()).join(en, "city_code", "left")
            .select("city_code", "city_name", "city_en", "province_code", "url",
                    D.utc_midnight("from_run").alias("valid_from")))


def scd_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each closing of a province because it left the province list."""
    return history.closed_keys(_t(spark, data_dir).raw_province, "province_code", PROVINCE_TRACKED)


def station_changes_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape and province: stations opened, changed, closed or unchanged."""
    t = _t(spark, data_dir)
    return history.station_changes_per_run(_clean_cities(t), all_runs=t.raw_city)


def daily_with_station_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day temperatures with the station version valid on that day."""
    t = _t(spark, data_dir)
    return reports.daily_with_station_version(t.raw_weather, _clean_cities(t), all_runs=t.raw_city)


# ---- incremental loads ----------------------------------------------------------------------

def filter_after_high_water(spark: SparkSession, data_dir: str, mark: dt.date | None = dt.date(2025, 6, 1)) -> DataFrame:
    """Readings dated after the target's latest date ``mark``."""
    return incremental.filter_after_high_water(_t(spark, data_dir).raw_weather, mark) \
        .select("input_date", "province_code", "city_code", "obs_time", "air_temperature_c", "source_file",
                "loaded_at")


def load_guard(spark: SparkSession, data_dir: str, interval_end: dt.date = dt.date(2025, 6, 13)) -> DataFrame:
    """Whether the readings of the run ending ``interval_end`` should load."""
    return incremental.load_guard(_t(spark, data_dir).raw_weather, interval_end)


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business date and its three text forms for each run's interval end (load dates in UTC)."""
    ends = _t(spark, data_dir).raw_weather.select(D.utc_date("loaded_at").alias("interval_end")).distinct()
    bd = D.business_date("interval_end")
    return ends.select("interval_end", bd.alias("business_date"), D.file_date(bd).alias("file_date"),
                       D.request_date(bd).alias("request_date"), D.iso_date(bd).alias("iso_date"))


def assign_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Every reading with an id after ``start``, in key order."""
    raw = _t(spark, data_dir).raw_weather
    order = ["input_date", "province_code", "city_code", "obs_time"] + \
        [c for c in raw.columns if c not in ("input_date", "province_code", "city_code", "obs_time")]
    return ids.assign_ids(raw, order, start=start).select("id", "input_date", "province_code", "city_code",
                                                      "obs_time", "source_file", "loaded_at")


def fct_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-minute fact after daily append runs, written partitioned by date and read back."""
    raw = _t(spark, data_dir).raw_weather
    fact = ids.unique_ids(incremental.fct_weather_replay(raw)).select("id", *SCHEMAS["raw_weather"].fieldNames())
    return facts.write_fact(spark, fact, "fct_weather")


def fct_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily station fact after daily append runs, written partitioned by date and read back."""
    t = _t(spark, data_dir)
    rows = incremental.fct_daily_replay(t.raw_weather, t.wind_directions)
    fact = ids.assign_ids(rows, ["append_run", "input_date", "province_code", "city_code"]).drop("append_run")
    return facts.write_fact(spark, fact, "fct_weather_daily")


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, readings that arrived after the daily append had passed their date."""
    return incremental.late_readings(_t(spark, data_dir).raw_weather)


# ---- quality --------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test: NULL province and station codes in the readings (reported, the job warns)."""
    return quality.enforce(quality.check_not_null(_t(spark, data_dir).raw_weather), warn_only=True)


def source_freshness(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime = dt.datetime(2025, 6, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Freshness of the raw readings at ``as_of``."""
    return incremental.source_freshness(_t(spark, data_dir).raw_weather, as_of)


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure texts by column and class of mark."""
    return quality.unparsable_values(_t(spark, data_dir).raw_weather)


def numbers_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures with more digits than exact means hold, per column."""
    return quality.numbers_out_of_range(_t(spark, data_dir).raw_weather)


def station_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported slots against the 144 expected, per station-day."""
    return quality.station_day_completeness(_t(spark, data_dir).raw_weather)


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings loaded more than once."""
    return quality.repeated_readings(_t(spark, data_dir).raw_weather)


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose station and province pair no scrape lists."""
    t = _t(spark, data_dir)
    return quality.orphan_readings(t.raw_weather, t.raw_city)


def missing_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without readings inside each station's reported span, with the page status: the backfill plan."""
    t = _t(spark, data_dir)
    return reports.missing_station_days(t.raw_weather, t.raw_pages)


def daily_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, station-days the incremental daily fact misses or holds differently from a full roll-up."""
    t = _t(spark, data_dir)
    return reports.daily_fact_drift(t.raw_weather, t.wind_directions)


def province_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean conditions per province with names."""
    t = _t(spark, data_dir)
    return reports.province_daily_means(t.raw_weather, t.raw_province, t.province_names)


# ---- approximate ----------------------------------------------------------------------------

def approx_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per province and day."""
    return approx.approx_station_count(_t(spark, data_dir).raw_weather)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per province and day."""
    return approx.approx_temperature_quantiles(_t(spark, data_dir).raw_weather)


def approx_wind_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled share of each mean-wind direction per province."""
    t = _t(spark, data_dir)
    return approx.approx_wind_share(t.raw_weather, t.wind_directions)


# ---- pages ----------------------------------------------------------------------------------

def extract_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces from the fetched index page."""
    return pages.extract_provinces(_t(spark, data_dir).raw_pages)


def extract_cities(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stations from the fetched station list pages of the listed provinces; pages without rows are reported beside them."""
    t = _t(spark, data_dir)
    return ingest.extract_cities(spark, t.raw_pages, t.raw_province, root)


def extract_observations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """10-minute readings from fetched station-day pages; pages without rows are reported beside them."""
    return ingest.extract_observations(spark, _t(spark, data_dir).raw_pages, root)


def extract_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pages that yield no rows, with the reason."""
    return pages.extract_failures(_t(spark, data_dir).raw_pages)


def plan_requests(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 6, 12),
                  end: dt.date = dt.date(2025, 6, 14)) -> DataFrame:
    """Station-day page URLs to fetch for the current stations."""
    return pages.plan_requests(_t(spark, data_dir).raw_city, start, end)


# ---- landing files --------------------------------------------------------------------------

def load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered landing line parsed; malformed lines go to a quarantine table."""
    return ingest.load_deliveries(spark, _t(spark, data_dir).landing_lines)


def export_dated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest station scrape written as a dated CSV file and read back."""
    return refresh.export_latest_scrape(spark, _t(spark, data_dir).raw_city, "city")


def reload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw station table replaced by each scrape in turn, read back after the last."""
    return refresh.reload_each_scrape(spark, _t(spark, data_dir).raw_city)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dimension exposed as a view and as an overwritten table; the table read back."""
    t = _t(spark, data_dir)
    return refresh.materialize_both(spark, dimensions.dim_province(t.raw_province, t.province_names), "dim_province")


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per date and source file after appending every landing delivery to the raw readings."""
    t = _t(spark, data_dir)
    return ingest.append_deliveries(spark, t.raw_weather, t.landing_lines)


# ---- forecasts and product ------------------------------------------------------------------

AS_OF = dt.date(2025, 6, 11)


def prepare_training_data(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The daily station fact's last ten days up to ``as_of``, written as the prepared table and read back."""
    t = _t(spark, data_dir)
    prepared = forecast.prepare_training_data(daily.weather_daily(t.raw_weather, t.wind_directions), as_of)
    return prediction.write_prepared(spark, prepared)


def forecast_temperature(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Three-day temperature forecast after ``as_of``, written as the prediction table and read back."""
    means = cut_lineage(forecast.window(forecast.daily_means(_t(spark, data_dir).raw_weather), as_of))
    return prediction.write_predictions(spark, forecast.forecast(means, as_of))


def merge_data_product(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """New actuals and the run's stored forecasts merged into the published product (new version)."""
    t = _t(spark, data_dir)
    merged = forecast.merge_data_product(t.published_product, forecast.new_actuals(t.raw_weather, as_of),
                                         forecast.run_forecasts(t.temperature_forecasts, as_of))
    return prediction.publish_product(spark, merged)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent forecast per station and day."""
    return forecast.latest_forecasts(_t(spark, data_dir).temperature_forecasts)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of past forecasts per model version and lead time."""
    t = _t(spark, data_dir)
    return forecast.forecast_accuracy(t.temperature_forecasts, t.raw_weather)


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted days per station in the product."""
    return forecast.product_coverage(_t(spark, data_dir).published_product)


def forecast_history(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 6, 5),
                     end: dt.date = AS_OF) -> DataFrame:
    """Three-day forecasts of every daily run from ``start`` to ``end``, all runs kept."""
    return prediction.forecast_history(spark, _t(spark, data_dir).raw_weather, start, end)


def forecast_backtest(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 5, 10),
                      end: dt.date = dt.date(2025, 6, 8)) -> DataFrame:
    """The ten-day forest forecast replayed for every date in range; pairs and MAE per lead day."""
    return prediction.backtest_report(spark, _t(spark, data_dir).raw_weather, start, end)


def prediction_run(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, root: str | None = None) -> DataFrame:
    """Forecast job for ``as_of``: daily fact, prepared data, forecast and the merged product."""
    t = _t(spark, data_dir)
    return prediction.prediction_run(spark, t.raw_weather, t.wind_directions, t.published_product, as_of, root) \
        .select(*prediction.PRODUCT_COLUMNS)


# ---- jobs -----------------------------------------------------------------------------------

def province_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Province list job over every scrape; the resulting province history."""
    t = _t(spark, data_dir)
    return refresh.province_refresh(spark, t.raw_province, t.province_names, root)


def city_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Station list job over every scrape; the resulting station history."""
    t = _t(spark, data_dir)
    return refresh.city_refresh(spark, t.raw_city, t.city_names, root)


def weather_day_ingest(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 12),
                       root: str | None = None) -> DataFrame:
    """Daily readings job for business date ``day``; the rows it loaded (none when the guard skips)."""
    t = _t(spark, data_dir)
    return ingest.ingest_day(spark, t.raw_weather, t.landing_lines, day, root)


def backfill_days(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 5, 1),
                  end: dt.date = dt.date(2025, 6, 11), root: str | None = None) -> DataFrame:
    """Repair job: readings loaded from pages for station-days missing in ``[start, end]``."""
    t = _t(spark, data_dir)
    return ingest.backfill_days(spark, t.raw_weather, t.raw_pages, t.wind_directions, start, end, root)


def daily_run(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 12),
              root: str | None = None) -> DataFrame:
    """End-to-end run for business date ``day``; the product it publishes."""
    return daily_plan.daily_run(spark, _t(spark, data_dir), day, root).select(*prediction.PRODUCT_COLUMNS)


def catch_up_run(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 6, 12),
                 end: dt.date = dt.date(2025, 6, 14), root: str | None = None) -> DataFrame:
    """Catch-up job over the business dates from ``start`` to ``end``; the daily rows it appends."""
    return daily_plan.catch_up_run(spark, _t(spark, data_dir), D.days_between(start, end), root)


def scrape_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings of fetched pages landed as one CSV file per date and loaded from these files."""
    t = _t(spark, data_dir)
    return ingest.scrape_ingest(spark, t.raw_pages, root, t.raw_weather)


def repair_faulty_days(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair job: readings of the station-days reported as faulty, replaced where a new page is usable."""
    t = _t(spark, data_dir)
    return ingest.repair_faulty_days(spark, t.raw_weather, t.faulty_days, t.refetched_pages, t.wind_directions, root)


def repair_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair job: missing and faulty station-days reloaded from pages, with their published temperature before and after."""
    t = _t(spark, data_dir)
    return ingest.repair_run(spark, t.raw_weather, t.raw_pages.unionByName(t.refetched_pages), t.faulty_days,
                             t.wind_directions, t.published_product, root)


def weather_fact_run(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 6, 12),
                     end: dt.date = dt.date(2025, 6, 14), root: str | None = None) -> DataFrame:
    """Daily readings job over the business dates from ``start`` to ``end``; the rows appended to the 10-minute fact."""
    t = _t(spark, data_dir)
    return daily_plan.weather_fact_run(spark, t.raw_weather, t.landing_lines, D.days_between(start, end), root)


def backfill_report(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 5, 1),
                    end: dt.date = dt.date(2025, 6, 11)) -> DataFrame:
    """Missing or faulty station-days without a usable page, to be fetched again."""
    t = _t(spark, data_dir)
    return reports.backfill_report(t.raw_weather, t.raw_pages.unionByName(t.refetched_pages), t.faulty_days, start, end)


def city_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes whose rows disagree within a scrape, which the station history leaves out of that run."""
    t = _t(spark, data_dir)
    return refresh.write_rejects(spark, reports.city_rejects(t.raw_city.unionByName(t.pending_city_scrapes)))


def product_changes(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """What the merge of day ``as_of`` adds to the product, revises, or turns from forecast into measurement."""
    t = _t(spark, data_dir)
    merged = forecast.merge_data_product(t.published_product, forecast.new_actuals(t.raw_weather, as_of),
                                         forecast.run_forecasts(t.temperature_forecasts, as_of))
    return forecast.product_changes(t.published_product, merged)


def tune_forecast(spark: SparkSession, data_dir: str, split: dt.date = dt.date(2025, 5, 31)) -> DataFrame:
    """Forecast error of forests of 20 and 50 trees, 5 and 10 deep, on the days after ``split``."""
    return prediction.tune_forecast(spark, _t(spark, data_dir).raw_weather, split, [20, 50], [5, 10])


def station_list_run(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 16), root: str | None = None) -> DataFrame:
    """Station list job: the waiting scrapes taken into the history, and the pages to fetch for ``day`` from the stations in use."""
    t = _t(spark, data_dir)
    return refresh.station_list_run(spark, t.raw_city.unionByName(t.pending_city_scrapes), t.city_names, day, root)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest temperature, strongest gust, rain and sunshine of every station-day."""
    return reports.daily_extremes(_t(spark, data_dir).raw_weather)


def forecast_ranges(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Forecasts of run ``as_of``, or the latest, with the range in which the measured temperature should lie."""
    t = _t(spark, data_dir)
    return forecast.forecast_ranges(t.temperature_forecasts, t.raw_weather, as_of)
