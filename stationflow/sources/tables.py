"""Declared schemas of the input tables and typed readers.

Every table is read with its declared schema, never inferred: codes stay text
with their leading zeros and measures stay text as the site printed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, I, L, DB = (T.StringType(), T.DateType(), T.TimestampType(),
                      T.IntegerType(), T.LongType(), T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 14 columns of a reading as landing files carry them, in file order.
READING_FIELDS = [
    ("input_date", D), ("province_code", S), ("city_code", S), ("obs_time", S),
    ("pressure_local_hpa", S), ("pressure_sea_hpa", S), ("precipitation_mm", S),
    ("air_temperature_c", S), ("humidity_pct", S), ("wind_speed_avg_ms", S),
    ("wind_direction_avg", S), ("wind_speed_max_ms", S), ("wind_direction_max", S),
    ("daylight_min", S),
]
READING_COLUMNS = [n for n, _ in READING_FIELDS]

SCHEMAS: dict[str, T.StructType] = {
    "raw_weather": _schema(*READING_FIELDS, ("source_file", S), ("loaded_at", TS)),
    "raw_province": _schema(("scraped_on", D), ("province_code", S), ("province_name", S), ("url", S)),
    "raw_city": _schema(("scraped_on", D), ("city_code", S), ("city_name", S),
                        ("province_code", S), ("url", S)),
    "pending_city_scrapes": _schema(("scraped_on", D), ("city_code", S), ("city_name", S),
                                    ("province_code", S), ("url", S)),
    "faulty_days": _schema(("report_id", L), ("province_code", S), ("city_code", S), ("input_date", D),
                           ("reason", S), ("reported_at", TS)),
    "refetched_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I), ("html", S)),
    "province_names": _schema(("province_name", S), ("province_code", S)),
    "city_names": _schema(("city_code", S), ("city_name", S)),
    "wind_directions": _schema(("id", I), ("direction_en", S), ("direction_ja", S), ("degrees", S)),
    "raw_pages": _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I), ("html", S)),
    "landing_lines": _schema(("file_name", S), ("arrived_at", TS), ("line_no", L), ("line", S)),
    "temperature_forecasts": _schema(("run_date", D), ("province_code", S), ("city_code", S),
                                     ("input_date", D), ("air_temperature_c", DB),
                                     ("model_version", S), ("created_at", TS)),
    "published_product": _schema(("province_code", S), ("city_code", S), ("input_date", D),
                                 ("air_temperature_c", DB), ("kind", S), ("updated_at", TS)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Typed access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
