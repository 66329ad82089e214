"""Data tests and profiles of the raw readings.

Every check is one or two aggregations with map-side partial results; none
collects rows to the Spark driver.  Multi-level profiles group by the finest key
first so that later levels see pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.measures import KEYS, MEASURES, PLAIN_DECIMAL, out_of_range, wide_value
from stationflow.sources.tables import READING_COLUMNS

# The 11 value columns of a reading (everything after the key and time).
VALUE_COLUMNS = READING_COLUMNS[4:]

# Slots of a complete station-day: one reading every 10 minutes.
SLOTS_PER_DAY = 144


class DataTestFailure(Exception):
    """Raised when a data test fails and the caller did not ask for warnings only."""


def check_not_null(df: DataFrame, columns: tuple[str, ...] = ("province_code", "city_code")) -> DataFrame:
    """One row per column: NULL count and 'pass' or 'fail'."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.unpivot([], list(columns), "column_name", "failures")
    return long.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def enforce(results: DataFrame, warn_only: bool = False) -> DataFrame:
    """Raise :class:`DataTestFailure` when a result row has status 'fail' (unless ``warn_only``)."""
    if warn_only:
        return results
    failed = results.where(F.col("status") == "fail").collect()
    if failed:
        raise DataTestFailure(f"data test failed: {failed}")
    return results


def schema_differences(expected: T.StructType, actual: T.StructType) -> list[tuple]:
    """``(column_name, change, expected_type, actual_type)`` for each difference, names compared case-insensitively."""
    exp = {f.name.lower(): f for f in expected.fields}
    act = {f.name.lower(): f for f in actual.fields}
    out = []
    for name, f in exp.items():
        if name not in act:
            out.append((f.name, "removed", f.dataType.simpleString(), None))
        elif act[name].dataType != f.dataType:
            out.append((f.name, "retyped", f.dataType.simpleString(), act[name].dataType.simpleString()))
    for name, f in act.items():
        if name not in exp:
            out.append((f.name, "added", None, f.dataType.simpleString()))
    return out


SCHEMA_DIFF_SCHEMA = "column_name string, change string, expected_type string, actual_type string"


class SchemaChanged(Exception):
    """Raised to abort an append whose batch does not have the fact's columns and types."""


def check_schema(spark: SparkSession, expected: T.StructType, actual: T.StructType) -> DataFrame:
    """The differences between two schemas as a DataFrame (empty when they agree)."""
    return spark.createDataFrame(schema_differences(expected, actual), SCHEMA_DIFF_SCHEMA)


def check_append(table: str, batch: DataFrame) -> DataFrame:
    """What keeps ``batch`` from being appended to the Parquet table at path ``table``, by the schema in the table's files."""
    return check_schema(batch.sparkSession, batch.sparkSession.read.parquet(table).schema, batch.schema)


def require_same_schema(expected: T.StructType, batch: DataFrame) -> None:
    """Abort when ``batch`` adds, removes or retypes a column of ``expected``."""
    diffs = schema_differences(expected, batch.schema)
    if diffs:
        raise SchemaChanged(f"schema change refused: {diffs}")


def numbers_out_of_range(raw: DataFrame) -> DataFrame:
    """Per column, plain decimals with more digits than exact means hold: ``rows``, and how many means leave out.

    The others count with the digits past the 12th decimal place cut off.
    """
    texts = raw.unpivot([], MEASURES, "column_name", "value").where(out_of_range("value"))
    return texts.groupBy("column_name").agg(F.count(F.lit(1)).alias("rows"), F.count_if(wide_value("value").isNull()).alias("left_out"))


def unparsable_values(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per measure column and class: 'null', 'number', 'quasi', 'incomplete' or the text itself."""
    columns = columns or MEASURES
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns]
    v = F.col("v")
    base = PLAIN_DECIMAL.removesuffix(r"\z")
    cls = (F.when(v.isNull(), "null")
           .when(v.rlike(PLAIN_DECIMAL), "number")
           .when(v.rlike(base + r" \)$"), "quasi")
           .when(v.rlike(base + r" \]$"), "incomplete")
           .otherwise(v))
    return (raw.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.v")
            .groupBy("column_name", cls.alias("class")).agg(F.count(F.lit(1)).alias("rows")))


READING_KEY = ["input_date", "province_code", "city_code", "obs_time"]


def row_digest(columns: list[str]) -> list[Column]:
    """128 bits, ``d1`` and ``d2``, that are equal for rows with equal ``columns`` (NULL equal to NULL)."""
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(k), *columns, *nulls).alias(f"d{k}") for k in (1, 2)]


def station_day_completeness(raw: DataFrame) -> DataFrame:
    """Rows, distinct slots, missing slots and repeated rows per station-day (NULL keys dropped).

    Whole rows are compared by their digests, so that only these and the keys are shuffled, once, by station-day.
    """
    keyed = raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull()
                      & F.col("city_code").isNotNull())
    whole = [c for c in raw.columns if c != "loaded_at"]
    return (keyed.select(*KEYS, "obs_time", *row_digest(whole)).repartition(*KEYS)
            .groupBy(*KEYS, "obs_time", "d1", "d2").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*KEYS, "obs_time").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
            .groupBy(*KEYS).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("slots"), F.sum("different").alias("different"))
            .select(*KEYS, "rows", "slots", (F.lit(SLOTS_PER_DAY) - F.col("slots")).alias("missing_slots"),
                    (F.col("rows") - F.col("different")).alias("repeated_rows")))


def repeated_readings(raw: DataFrame) -> DataFrame:
    """Reading keys loaded more than once: copies, loads, first and last load, and whether copies differ.

    Values are compared by their digests, so that only these, the keys and the load time are shuffled, once.
    """
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in ("d1", "d2") for f in (F.min, F.max)]
    merged = [f(f"{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for c in ("d1", "d2") for f in (F.min, F.max)]
    return (raw.select(*READING_KEY, "loaded_at", *row_digest(VALUE_COLUMNS)).repartition(*READING_KEY)
            .groupBy(*READING_KEY, "loaded_at").agg(F.count(F.lit(1)).alias("n"), *ends)
            .groupBy(*READING_KEY).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("loads"),
                                       F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), *merged)
            .where("copies > 1")
            .select(*READING_KEY, "copies", "loads", "first_loaded_at", "last_loaded_at",
                    F.expr("min_d1 != max_d1 or min_d2 != max_d2").alias("differing")))


def orphan_readings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Readings whose (province, station) pair no station scrape lists; NULL parts never match."""
    per_pair = raw.groupBy("province_code", "city_code").agg(
        F.count(F.lit(1)).alias("rows"), F.min("input_date").alias("first_date"),
        F.max("input_date").alias("last_date"))
    known = cities.select(F.col("province_code").alias("__p"), F.col("city_code").alias("__c")).distinct()
    cond = (per_pair["province_code"] == known["__p"]) & (per_pair["city_code"] == known["__c"])
    return per_pair.join(known, cond, "left_anti")
