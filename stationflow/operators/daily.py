"""Daily roll-up of 10-minute readings: means per station-day and prevailing winds.

Plan shape (see ``weather_daily``): the readings are scanned once per branch
with only the columns that branch needs.  The means branch aggregates by
station-day with map-side partial sums, so only one small row per station-day
and map task crosses the shuffle.  The wind branch stacks the two direction
columns, counts ``(date, station, province, label)`` with partial aggregation,
and picks each winner with a ``min`` over a struct ordering: an aggregate over
the small pre-aggregated counts instead of a ranking window.  Lookups against the 16-point compass seed are
broadcast by the planner's size check (the seed is a file of a few rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.measures import (
    DIRECTIONS,
    KEYS,
    MEASURES,
    exact_mean_aggs,
    exact_mean_columns,
    exact_total,
    number,
    parsed,
    round_half_away,
)

# Direction kinds and the column each reads.
KIND_COLUMNS = {"avg": "wind_direction_avg", "max": "wind_direction_max"}


def try_cast_metrics(raw: DataFrame) -> DataFrame:
    """Each reading with its eight measures as doubles; unparsable text becomes NULL."""
    return raw.select(*KEYS, "obs_time", *[number(m).alias(m) for m in MEASURES])


def daily_averages(raw: DataFrame, measures: list[str] | None = None,
                   keys: list[str] | None = None) -> DataFrame:
    """Exact mean of each measure per station-day, rounded half away from zero to 2 decimals.

    Repeated rows count each time; a measure with no plain-decimal value in its
    group is NULL.  NULL key values form groups of their own.
    """
    measures = measures or MEASURES
    keys = keys or KEYS
    return (parsed(raw, keys, measures).groupBy(*keys)
            .agg(*exact_mean_aggs(measures))
            .select(*keys, *exact_mean_columns(measures)))


def round_metrics(raw: DataFrame, measure: str = "air_temperature_c") -> DataFrame:
    """Unrounded exact mean and its half-away-from-zero rounding per station-day."""
    agg = parsed(raw, KEYS, [measure]).groupBy(*KEYS).agg(*exact_mean_aggs([measure]))
    total, n = exact_total(measure), F.col(f"__n_{measure}")
    raw_mean = F.when(n > 0, total.cast("double") / n)
    return agg.select(*KEYS, raw_mean.alias("raw_mean"), round_half_away(total, n).alias("rounded"))


def _stacked_labels(raw: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """One row per reading and direction kind: ``kind`` and the raw ``label``."""
    pairs = [F.struct(F.lit(k).alias("kind"), F.col(c).alias("label")) for k, c in kinds.items()]
    return (raw.select("input_date", "province_code", "city_code", F.explode(F.array(*pairs)).alias("p"))
            .select("input_date", "province_code", "city_code", "p.kind", "p.label"))


def direction_counts(raw: DataFrame, kinds: dict[str, str] | None = None) -> DataFrame:
    """Rows per kind, station-day and direction label; NULLs form groups of their own."""
    stacked = _stacked_labels(raw, kinds or KIND_COLUMNS)
    return (stacked.groupBy("kind", "input_date", "province_code", "city_code", "label")
            .agg(F.count(F.lit(1)).alias("count_row")))


def _ranking_order():
    return [F.col("count_row").desc(), F.col("label").asc_nulls_last(),
            F.col("province_code").asc_nulls_last()]


def rank_directions(raw: DataFrame, column: str = "wind_direction_avg",
                    partition: tuple[str, ...] = ("input_date", "city_code")) -> DataFrame:
    """Number the direction counts of ``column`` within each date and station code.

    Most frequent first; ties go to the smaller label by code point (NULL last),
    then the smaller province code (NULL last).  The province is deliberately not
    part of the partition, so one code reported under two provinces competes.
    """
    counts = (raw.groupBy("input_date", "province_code", "city_code", F.col(column).alias("label"))
              .agg(F.count(F.lit(1)).alias("count_row")))
    w = Window.partitionBy(*partition).orderBy(*_ranking_order())
    return counts.withColumn("sort_row", F.row_number().over(w))


def _winner(count: str = "count_row", label: str = "label", province: str = "province_code"):
    """Struct whose minimum is the winning count: most rows, then label, then province."""
    return F.struct(
        (-F.col(count)).alias("neg_count"),
        F.col(label).isNull().alias("label_null"),
        F.col(label).alias("label"),
        F.col(province).isNull().alias("province_null"),
        F.col(province).alias("province_code"),
        F.col(count).alias("count_row"),
    )


def dominant_direction(raw: DataFrame, column: str = "wind_direction_avg") -> DataFrame:
    """Top-1 label of ``column`` per date and station code, with its province and count.

    Same order as :func:`rank_directions`; NULL and calm can win.  Computed as an
    aggregate over the counts, so no partition is sorted as a whole.
    """
    counts = (raw.groupBy("input_date", "city_code", "province_code", F.col(column).alias("label"))
              .agg(F.count(F.lit(1)).alias("count_row")))
    return (counts.groupBy("input_date", "city_code").agg(F.min(_winner()).alias("w"))
            .select("input_date", "city_code", "w.province_code", "w.label", "w.count_row"))


def direction_winners(raw: DataFrame) -> DataFrame:
    """Winning ``(province_code, label)`` of both direction columns per date and station code.

    Rows with a NULL station code can never produce output and are dropped
    before counting; rows with a NULL province still compete.
    """
    stacked = _stacked_labels(raw.where(F.col("city_code").isNotNull()), KIND_COLUMNS)
    counts = (stacked.groupBy("input_date", "city_code", "province_code", "kind", "label")
              .agg(F.count(F.lit(1)).alias("count_row")))
    return counts.groupBy("input_date", "city_code").agg(
        F.min(F.when(F.col("kind") == "avg", _winner())).alias("w_avg"),
        F.min(F.when(F.col("kind") == "max", _winner())).alias("w_max"),
    )


def compass(directions: DataFrame) -> DataFrame:
    """The direction seed as a ``(direction_ja, direction_en)`` lookup, one row per label.

    The seed is a file of a few rows; the planner's size check broadcasts it.
    """
    return directions.select("direction_ja", "direction_en").dropDuplicates(["direction_ja"])


def translate(df: DataFrame, label: str, directions: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the English name of Japanese label ``label`` by exact match, else NULL."""
    lookup = compass(directions).withColumnRenamed("direction_ja", f"__ja_{out}") \
        .withColumnRenamed("direction_en", out)
    return df.join(lookup, df[label] == lookup[f"__ja_{out}"], "left").drop(f"__ja_{out}")


def translate_direction(raw: DataFrame, directions: DataFrame,
                        column: str = "wind_direction_avg") -> DataFrame:
    """Each distinct label of ``column`` with its English name and row count."""
    labels = raw.groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    return translate(labels, "label", directions, "direction_en").select("label", "direction_en", "rows")


def wind_daily(raw: DataFrame, directions: DataFrame) -> DataFrame:
    """Prevailing mean-wind and gust direction per station-day, in English.

    A station-day has a row only when both winners of its date and station code
    lie in its province.
    """
    w = direction_winners(raw)
    both = (w.where(F.col("w_avg.province_code").isNotNull()
                    & (F.col("w_avg.province_code") == F.col("w_max.province_code"))
                    & F.col("input_date").isNotNull())
            .select("input_date", F.col("w_avg.province_code").alias("province_code"), "city_code",
                    F.col("w_avg.label").alias("label_avg"), F.col("w_max.label").alias("label_max")))
    both = translate(both, "label_avg", directions, "wind_direction_avg")
    both = translate(both, "label_max", directions, "wind_direction_max")
    return both.select(*KEYS, "wind_direction_avg", "wind_direction_max")


def weather_daily(raw: DataFrame, directions: DataFrame) -> DataFrame:
    """Daily station fact: eight exact means and the two prevailing directions in English.

    Station-days with a NULL key give no row.
    """
    keyed = raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull()
                      & F.col("city_code").isNotNull())
    means = daily_averages(keyed)
    winds = wind_daily(raw, directions)
    return means.join(winds, KEYS, "inner").select(*KEYS, *MEASURES, *DIRECTIONS)


def wind_rose(raw: DataFrame, directions: DataFrame, calm_label: str = "静穏",
              calm_name: str = "Calm") -> DataFrame:
    """Frequency of each English direction per station over all readings, per kind.

    Only labels that match the compass exactly count, plus calm under ``calm_name``;
    ``share`` is relative to the station's counted rows of that kind.
    """
    lookup = compass(directions).unionByName(
        directions.sparkSession.createDataFrame([(calm_label, calm_name)], "direction_ja string, direction_en string"))
    stacked = _stacked_labels(
        raw.where(F.col("province_code").isNotNull() & F.col("city_code").isNotNull()), KIND_COLUMNS)
    named = stacked.join(lookup, stacked["label"] == lookup["direction_ja"], "inner")
    counts = (named.groupBy("kind", "province_code", "city_code", "direction_en")
              .agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("kind", "province_code", "city_code"))
    return counts.withColumn("share", F.col("rows") / total)
