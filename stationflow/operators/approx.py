"""Approximate aggregates: sketches and samples where an exact answer costs more than it is worth.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna summary (``percentile_approx``); both merge partial sketches
map-side, so a province holding a large share of the readings is summarised in
parallel and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.measures import number
from stationflow.operators.daily import compass

# Binary logarithm of the distinct-count sketch's size: a relative error of about 0.7 percent, and exact for small counts.
DISTINCT_LOG_SIZE = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Rows sampled per province for direction shares: enough for an absolute error well under 0.02.
SAMPLE_ROWS_PER_PROVINCE = 40_000
SAMPLE_SEED = 17


def approx_station_count(raw: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Approximate distinct reporting stations and exact readings per province and day."""
    keyed = raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull())
    return keyed.groupBy("input_date", "province_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("city_code", log_size)).alias("stations"),
        F.count(F.lit(1)).alias("readings"))


def approx_temperature_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of 10-minute temperature per province and day."""
    v = number("air_temperature_c")
    keyed = (raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull())
             .select("input_date", "province_code", v.alias("t")).where(F.col("t").isNotNull()))
    q = F.percentile_approx("t", [0.1, 0.5, 0.9], accuracy)
    return (keyed.groupBy("input_date", "province_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("input_date", "province_code", "n", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def approx_wind_share(raw: DataFrame, directions: DataFrame,
                      rows_per_province: int = SAMPLE_ROWS_PER_PROVINCE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Share of readings per English mean-wind direction per province, from a stratified sample.

    One cheap count per province sets each province's sampling fraction so that
    about ``rows_per_province`` rows are kept (all rows of small provinces).
    """
    named = raw.where(F.col("province_code").isNotNull()).join(
        compass(directions), F.col("wind_direction_avg") == F.col("direction_ja"), "inner")
    sizes = named.groupBy("province_code").count().collect()
    fractions = {r["province_code"]: min(1.0, rows_per_province / r["count"]) for r in sizes}
    sample = named.sampleBy("province_code", fractions, seed) if fractions else named
    counts = sample.groupBy("province_code", "direction_en").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("province_code"))
    return counts.select("province_code", "direction_en", (F.col("n") / total).alias("share"))
