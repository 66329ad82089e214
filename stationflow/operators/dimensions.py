"""Province and station dimensions built from the scraped lists.

The scrapes are small next to the readings but the station list grows with the
network.  Joins to the English-name seeds carry no broadcast hint: the planner
broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides, and
adaptive execution re-checks the choice with the sizes seen at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Codes that the station scrape emits for placeholders and retired entries.
SENTINEL_CITY_CODES = ["N/A", "00", "47639"]


def latest_scrape(scrapes: DataFrame, column: str = "scraped_on") -> DataFrame:
    """The rows of the most recent scrape (an uncorrelated scalar subquery, run once)."""
    return scrapes.where(F.col(column) == scrapes.select(F.max(column)).scalar())


def filter_sentinel_cities(cities: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Drop station rows whose code is NULL or exactly one of the placeholder codes."""
    codes = SENTINEL_CITY_CODES if codes is None else codes
    return cities.where(F.col("city_code").isNotNull() & ~F.col("city_code").isin(codes))


def distinct_cities(cities: DataFrame) -> DataFrame:
    """Whole-row repeats removed; a code under two provinces or names stays twice."""
    return cities.distinct()


def dim_province(provinces: DataFrame, names: DataFrame) -> DataFrame:
    """Latest scrape of provinces with ``province_en``; repeats kept, NULL when no name."""
    current = latest_scrape(provinces)
    lookup = names.select(F.col("province_code").alias("__code"), F.col("province_name").alias("province_en"))
    return (current.join(lookup, current["province_code"] == lookup["__code"], "left")
            .select("province_code", "province_name", "province_en", "url"))


def dim_city(cities: DataFrame, names: DataFrame) -> DataFrame:
    """Latest scrape of stations, junk codes and identical rows removed, with ``city_en``."""
    current = distinct_cities(
        filter_sentinel_cities(latest_scrape(cities)).select("city_code", "city_name", "province_code", "url"))
    lookup = names.select(F.col("city_code").alias("__code"), F.col("city_name").alias("city_en"))
    return (current.join(lookup, current["city_code"] == lookup["__code"], "left")
            .select("city_code", "city_name", "city_en", "province_code", "url"))


def english_names(names: DataFrame, key: str, name: str, out: str) -> DataFrame:
    """One English name per code: the smallest by code point when a seed repeats a code."""
    return names.groupBy(key).agg(F.min(name).alias(out))


def unmatched_names(provinces: DataFrame, cities: DataFrame,
                    province_names: DataFrame, city_names: DataFrame) -> DataFrame:
    """Current codes with no English name ('no_name') and seed codes no dimension uses ('unused')."""
    cur_p = latest_scrape(provinces).select(F.col("province_code").alias("code")).distinct()
    cur_c = filter_sentinel_cities(latest_scrape(cities)).select(F.col("city_code").alias("code")).distinct()
    seed_p = province_names.select(F.col("province_code").alias("code")).distinct()
    seed_c = city_names.select(F.col("city_code").alias("code")).distinct()

    def gaps(entity: str, current: DataFrame, seed: DataFrame) -> DataFrame:
        no_name = current.join(seed, "code", "left_anti").select(
            F.lit(entity).alias("entity"), "code", F.lit("no_name").alias("problem"))
        unused = seed.join(current, "code", "left_anti").select(
            F.lit(entity).alias("entity"), "code", F.lit("unused").alias("problem"))
        return no_name.unionByName(unused)

    return gaps("province", cur_p, seed_p).unionByName(gaps("city", cur_c, seed_c))
