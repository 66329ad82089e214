"""Every query with reference SQL gives the same rows as DuckDB on the small and the odd tables."""

import pytest

import stationflow.jobs as jobs
from stationflow.operators import daily_sql, dimensions_sql, forecast_sql, incremental_sql, quality_sql
from stationflow.sources import pages_sql
from tests.conftest import rows_of, sql_rows

CASES = {
    "weather_daily": (jobs.weather_daily, daily_sql.WEATHER_DAILY_SQL),
    "daily_averages": (jobs.daily_averages, daily_sql.DAILY_AVERAGES_SQL),
    "wind_daily": (jobs.wind_daily, daily_sql.WIND_DAILY_SQL),
    "stage_source": (jobs.stage_source, daily_sql.STAGE_SOURCE_SQL),
    "try_cast_metrics": (jobs.try_cast_metrics, daily_sql.TRY_CAST_METRICS_SQL),
    "round_metrics": (jobs.round_metrics, daily_sql.ROUND_METRICS_SQL),
    "direction_counts": (jobs.direction_counts, daily_sql.DIRECTION_COUNTS_SQL),
    "rank_directions": (jobs.rank_directions, daily_sql.RANK_DIRECTIONS_SQL),
    "dominant_direction": (jobs.dominant_direction, daily_sql.DOMINANT_DIRECTION_SQL),
    "translate_direction": (jobs.translate_direction, daily_sql.TRANSLATE_DIRECTION_SQL),
    "wind_rose": (jobs.wind_rose, daily_sql.WIND_ROSE_SQL),
    "filter_sentinel_cities": (jobs.filter_sentinel_cities, dimensions_sql.FILTER_SENTINEL_CITIES_SQL),
    "distinct_cities": (jobs.distinct_cities, dimensions_sql.DISTINCT_CITIES_SQL),
    "dim_province": (jobs.dim_province, dimensions_sql.DIM_PROVINCE_SQL),
    "dim_city": (jobs.dim_city, dimensions_sql.DIM_CITY_SQL),
    "unmatched_names": (jobs.unmatched_names, dimensions_sql.UNMATCHED_NAMES_SQL),
    "scd_city": (jobs.scd_city, dimensions_sql.SCD_CITY_SQL),
    "scd_province": (jobs.scd_province, dimensions_sql.SCD_PROVINCE_SQL),
    "current_stations": (jobs.current_stations, dimensions_sql.CURRENT_STATIONS_SQL),
    "scd_close_deleted": (jobs.scd_close_deleted, dimensions_sql.SCD_CLOSE_DELETED_SQL),
    "station_changes_per_run": (jobs.station_changes_per_run, dimensions_sql.STATION_CHANGES_PER_RUN_SQL),
    "daily_with_station_version": (jobs.daily_with_station_version,
                                   dimensions_sql.DAILY_WITH_STATION_VERSION_SQL),
    "filter_after_high_water": (jobs.filter_after_high_water, incremental_sql.FILTER_AFTER_HIGH_WATER_SQL),
    "load_guard": (jobs.load_guard, incremental_sql.LOAD_GUARD_SQL),
    "business_date": (jobs.business_date, incremental_sql.BUSINESS_DATE_SQL),
    "assign_ids": (jobs.assign_ids, incremental_sql.ASSIGN_IDS_SQL),
    "late_readings": (jobs.late_readings, incremental_sql.LATE_READINGS_SQL),
    "check_not_null": (jobs.check_not_null, incremental_sql.CHECK_NOT_NULL_SQL),
    "source_freshness": (jobs.source_freshness, incremental_sql.SOURCE_FRESHNESS_SQL),
    "unparsable_values": (jobs.unparsable_values, quality_sql.UNPARSABLE_VALUES_SQL),
    "station_day_completeness": (jobs.station_day_completeness, quality_sql.STATION_DAY_COMPLETENESS_SQL),
    "repeated_readings": (jobs.repeated_readings, quality_sql.REPEATED_READINGS_SQL),
    "orphan_readings": (jobs.orphan_readings, quality_sql.ORPHAN_READINGS_SQL),
    "missing_station_days": (jobs.missing_station_days, quality_sql.MISSING_STATION_DAYS_SQL),
    "province_daily_means": (jobs.province_daily_means, quality_sql.PROVINCE_DAILY_MEANS_SQL),
    "extract_provinces": (jobs.extract_provinces, pages_sql.EXTRACT_PROVINCES_SQL),
    "extract_cities": (jobs.extract_cities, pages_sql.EXTRACT_CITIES_SQL),
    "extract_observations": (jobs.extract_observations, pages_sql.EXTRACT_OBSERVATIONS_SQL),
    "extract_failures": (jobs.extract_failures, pages_sql.EXTRACT_FAILURES_SQL),
    "plan_requests": (jobs.plan_requests, pages_sql.PLAN_REQUESTS_SQL),
    "backfill_days": (jobs.backfill_days, pages_sql.BACKFILL_DAYS_SQL),
    "reload_table": (jobs.reload_table, dimensions_sql.RELOAD_TABLE_SQL),
    "export_dated_csv": (jobs.export_dated_csv, dimensions_sql.EXPORT_DATED_CSV_SQL),
    "materialize_table": (jobs.materialize_table, dimensions_sql.MATERIALIZE_TABLE_SQL),
    "station_list_run": (jobs.station_list_run, dimensions_sql.STATION_LIST_RUN_SQL),
    "daily_extremes": (jobs.daily_extremes, quality_sql.DAILY_EXTREMES_SQL),
    "forecast_ranges": (jobs.forecast_ranges, forecast_sql.FORECAST_RANGES_SQL),
    "latest_forecasts": (jobs.latest_forecasts, forecast_sql.LATEST_FORECASTS_SQL),
    "forecast_accuracy": (jobs.forecast_accuracy, forecast_sql.FORECAST_ACCURACY_SQL),
    "product_coverage": (jobs.product_coverage, forecast_sql.PRODUCT_COVERAGE_SQL),
    "merge_data_product": (jobs.merge_data_product, forecast_sql.MERGE_DATA_PRODUCT_SQL),
    "prepare_training_data": (jobs.prepare_training_data, forecast_sql.PREPARE_TRAINING_DATA_SQL),
}


def test_ten_minute_fact_matches_reference_sql_with_unique_ids(spark, tables_dir):
    fact = jobs.fct_weather_incremental(spark, tables_dir)
    assert rows_of(fact.drop("id")) == sql_rows(tables_dir, incremental_sql.FCT_WEATHER_INCREMENTAL_SQL)
    assert fact.select("id").distinct().count() == fact.where("id is not null").count() == fact.count()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables_dir, name):
    fn, sql = CASES[name]
    assert rows_of(fn(spark, tables_dir)) == sql_rows(tables_dir, sql)
