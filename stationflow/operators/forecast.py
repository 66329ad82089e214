"""Three-day temperature forecast, the published product and forecast reports.

The forecast trains one MLlib random forest over all stations.  A training row
is ``(station, day d, horizon h)`` with day ``d``'s eight daily means and ``h``
as features and the mean temperature of day ``d + h`` as label, both days in
the ten-day window.  Labels are found by joining on the date (not ``lead``,
which would be wrong across missing days).  Features that are NULL in every
training row are dropped; the rest are mean-imputed.  Each station is scored
from its latest day in the window.  Predictions are kept within the range of
the training labels and within five degrees of the station's own labels (its
window temperatures when it has no label), which a forest's averages respect
anyway up to rounding.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.measures import MEASURES
from stationflow.operators import daily

STATION = ["province_code", "city_code"]
HORIZON = 3
WINDOW_DAYS = 10
# Forest size: enough trees for a stable mean at a few seconds per fit.
NUM_TREES = 20
MAX_DEPTH = 6
SEED = 42
# Partitions of the training rows.  A fixed number: the fitted forest depends on it.
TRAINING_PARTITIONS = 32
# Forecasts stay within this many degrees of the station's own temperatures in the window.
STATION_BAND = 5.0


def daily_means(raw: DataFrame) -> DataFrame:
    """Station-day exact means of the eight measures (no NULL key)."""
    keyed = raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull()
                      & F.col("city_code").isNotNull())
    return daily.daily_averages(keyed)


def window(days: DataFrame, as_of: dt.date, n: int = WINDOW_DAYS) -> DataFrame:
    """Rows dated in ``[as_of - (n-1), as_of]``."""
    end = F.lit(as_of).cast("date")
    return days.where(F.col("input_date").between(F.date_sub(end, n - 1), end))


def prepare_training_data(daily_fact: DataFrame, as_of: dt.date) -> DataFrame:
    """The last ten days of the daily station fact up to ``as_of``."""
    return window(daily_fact, as_of)


def training_rows(win: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``(station, d, h)`` rows: day ``d``'s means and ``h`` as features, temperature at ``d+h`` as label."""
    labels = (win.where(F.col("air_temperature_c").isNotNull())
              .select(*STATION, F.col("input_date").alias("label_date"), F.col("air_temperature_c").alias("label")))
    feats = win.select(*STATION, "input_date", *[F.col(m).alias(f"f_{m}") for m in MEASURES],
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return (feats.withColumn("label_date", F.date_add("input_date", F.col("h")))
            .join(labels, [*STATION, "label_date"], "inner").drop("label_date"))


def fit(train: DataFrame, usable: list[str], num_trees: int, max_depth: int, seed: int) -> PipelineModel:
    """A random forest over the ``usable`` features (missing values as their mean) and the horizon ``h``."""
    imputed = [f"i_{c}" for c in usable]
    stages = [Imputer(inputCols=usable, outputCols=imputed, strategy="mean")] if usable else []
    stages.append(VectorAssembler(inputCols=imputed + ["h"], outputCol="features", handleInvalid="keep"))
    stages.append(RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees,
                                        maxDepth=max_depth, seed=seed))
    ordered = (train.withColumn("h", F.col("h").cast("double"))
               .repartition(TRAINING_PARTITIONS, *STATION).sortWithinPartitions(*STATION, "input_date", "h"))
    return Pipeline(stages=stages).fit(ordered)


def scoring_rows(win: DataFrame, as_of: dt.date, horizon: int = HORIZON) -> DataFrame:
    """Each station's latest day in the window, once per target date ``as_of + 1..horizon``."""
    latest = (win.groupBy(*STATION)
              .agg(F.max_by(F.struct("input_date", *MEASURES), "input_date").alias("l"))
              .select(*STATION, F.col("l.input_date").alias("from_date"),
                      *[F.col(f"l.{m}").alias(f"f_{m}") for m in MEASURES]))
    end = F.lit(as_of).cast("date")
    targets = latest.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.date_add(end, F.col("step"))
    h = F.least(F.datediff(target, F.col("from_date")), F.lit(horizon))
    return targets.select(*STATION, target.alias("input_date"), h.alias("h"),
                          *[f"f_{m}" for m in MEASURES])


def forecast(win: DataFrame, as_of: dt.date, horizon: int = HORIZON, num_trees: int = NUM_TREES,
             max_depth: int = MAX_DEPTH, seed: int = SEED, own_range_last: bool = False) -> DataFrame:
    """``(province_code, city_code, input_date, air_temperature_c)`` for ``as_of + 1..horizon``.

    ``win`` is the ten-day window of station-day means.  Values are kept near the station's own temperatures and in the
    range of all training labels.  Where a station lies outside that range, the labels' range decides, or with
    ``own_range_last`` the station's own.
    """
    train = training_rows(win, horizon)
    score = scoring_rows(win, as_of, horizon)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi"),
                      *[F.count(f"f_{m}").alias(m) for m in MEASURES]).first()
    if stats is None or stats["n"] == 0:
        # Nothing to learn from: carry each station's latest temperature forward.
        return score.select(*STATION, "input_date", F.col("f_air_temperature_c").alias("air_temperature_c"))
    usable = [f"f_{m}" for m in MEASURES if stats[m] > 0]
    band = win.groupBy(*STATION).agg(F.min("air_temperature_c").alias("s_lo"), F.max("air_temperature_c").alias("s_hi"))
    if stats["lo"] == stats["hi"]:
        pred = score.withColumn("prediction", F.lit(float(stats["lo"])))
    else:
        model = fit(train, usable, num_trees, max_depth, seed)
        pred = model.transform(score.withColumn("h", F.col("h").cast("double")))
    lo, hi = float(stats["lo"]), float(stats["hi"])
    p = pred.join(band, STATION, "left")
    ranges = [(F.col("s_lo") - STATION_BAND, F.col("s_hi") + STATION_BAND), (F.lit(lo), F.lit(hi))]
    clipped = F.col("prediction")
    for low, high in reversed(ranges) if own_range_last else ranges:
        clipped = F.least(F.greatest(clipped, low), high)
    return p.select(*STATION, "input_date", clipped.cast("double").alias("air_temperature_c"))


def forecast_temperature(raw: DataFrame, as_of: dt.date, **kw) -> DataFrame:
    """Forecast each station's daily mean temperature for the three days after ``as_of``."""
    return forecast(window(daily_means(raw), as_of), as_of, **kw)


def actual_temperatures(raw: DataFrame) -> DataFrame:
    """Measured daily mean temperature per station-day (keys not NULL, value not NULL)."""
    keyed = raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull()
                      & F.col("city_code").isNotNull())
    return (daily.daily_averages(keyed, ["air_temperature_c"])
            .where(F.col("air_temperature_c").isNotNull()))


def latest_per_key(forecasts: DataFrame, key: list[str]) -> DataFrame:
    """Per ``key``, the non-NULL forecast with the latest ``created_at`` (then the larger value)."""
    f = forecasts.where(F.col("air_temperature_c").isNotNull())
    best = F.max(F.struct("created_at", "air_temperature_c", "model_version")).alias("b")
    return f.groupBy(*key).agg(best).select(*key, "b.*")


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The most recent forecast per station and day: latest run, then latest creation, then larger value."""
    f = forecasts.where(F.col("air_temperature_c").isNotNull())
    best = F.max(F.struct("run_date", "created_at", "air_temperature_c", "model_version")).alias("b")
    return (f.groupBy(*STATION, "input_date").agg(best)
            .select(*STATION, "input_date", "b.run_date", "b.model_version", "b.air_temperature_c"))


def forecast_accuracy(forecasts: DataFrame, raw: DataFrame) -> DataFrame:
    """Pairs, mean absolute error and bias of past forecasts per model version and lead time."""
    f = latest_per_key(forecasts, ["run_date", *STATION, "input_date"])
    actual = actual_temperatures(raw).withColumnRenamed("air_temperature_c", "actual")
    pairs = f.join(actual, [*STATION, "input_date"], "inner")
    err = F.col("air_temperature_c") - F.col("actual")
    return (pairs.groupBy("model_version", F.datediff("input_date", "run_date").cast("int").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")))


# Priority of each source when merging into the product: lower wins.
PRIORITY = {"new_actual": 1, "stored_actual": 2, "new_forecast": 3, "stored_forecast": 4}


def merge_data_product(stored: DataFrame | None, new_actuals: DataFrame, new_forecasts: DataFrame) -> DataFrame:
    """Upsert actuals and forecasts into the product: new actual, stored actual, new forecast, stored forecast.

    Keys present in any input appear once; untouched stored rows stay as they are.
    """
    key = [*STATION, "input_date"]
    parts = [
        new_actuals.where(F.col("air_temperature_c").isNotNull())
        .select(*key, "air_temperature_c", F.lit("actual").alias("kind"), F.lit(PRIORITY["new_actual"]).alias("p")),
        new_forecasts.select(*key, "air_temperature_c", F.lit("predicted").alias("kind"),
                             F.lit(PRIORITY["new_forecast"]).alias("p")),
    ]
    if stored is not None:
        prio = F.when(F.col("kind") == "actual", PRIORITY["stored_actual"]).otherwise(PRIORITY["stored_forecast"])
        parts.append(stored.select(*key, "air_temperature_c", "kind", prio.alias("p")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.groupBy(*key).agg(F.min(F.struct("p", "air_temperature_c", "kind")).alias("w"))
            .select(*key, "w.air_temperature_c", "w.kind"))


def product_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Station-days that ``new`` adds to the product, turns from forecast into measurement, or revises."""
    key = [*STATION, "input_date"]
    value = F.struct("kind", "air_temperature_c")
    nothing = F.lit(None).cast("struct<kind:string,air_temperature_c:double>")
    both = (old.select(*key, value.alias("old"), nothing.alias("new"))
            .unionByName(new.select(*key, nothing.alias("old"), value.alias("new")))
            .groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    change = (F.when(F.col("old").isNull(), "added")
              .when((F.col("old.kind") == "predicted") & (F.col("new.kind") == "actual"), "measured").otherwise("revised"))
    return (both.where(F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new")))
            .select(*key, change.alias("change"), F.col("new.kind").alias("kind"),
                    F.col("old.air_temperature_c").alias("old_temperature_c"),
                    F.col("new.air_temperature_c").alias("new_temperature_c")))


def product_coverage(product: DataFrame) -> DataFrame:
    """Per station in the product: actual and predicted day counts and the latest day of each."""
    is_a, is_p = F.col("kind") == "actual", F.col("kind") == "predicted"
    return product.groupBy(*STATION).agg(
        F.count_if(is_a).alias("actual_days"), F.count_if(is_p).alias("predicted_days"),
        F.max(F.when(is_a, F.col("input_date"))).alias("last_actual"),
        F.max(F.when(is_p, F.col("input_date"))).alias("last_predicted"))


def new_actuals(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Measured daily mean temperatures of the ten days up to ``as_of``."""
    return window(actual_temperatures(raw), as_of)


def run_forecasts(forecasts: DataFrame, as_of: dt.date) -> DataFrame:
    """Stored forecasts of run ``as_of``: non-NULL values, latest creation per key."""
    f = forecasts.where(F.col("run_date") == F.lit(as_of).cast("date"))
    return latest_per_key(f, [*STATION, "input_date"])


def forecast_runs(means: DataFrame, dates: list[dt.date], workers: int = 4, **kw) -> DataFrame:
    """Forecasts of every ``as_of`` in ``dates``, tagged with ``as_of``.

    Each date trains its own forest on its own window.  The fits are
    independent Spark jobs, so they are submitted from a few driver threads and
    share the executors instead of waiting for each other.
    """
    def one(d: dt.date) -> DataFrame:
        return forecast(window(means, d), d, **kw).withColumn("as_of", F.lit(d).cast("date"))

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        parts = list(pool.map(one, dates))
    return reduce(DataFrame.unionByName, parts)


def backtest(means: DataFrame, dates: list[dt.date], **kw) -> DataFrame:
    """Forecasts of every ``as_of`` in ``dates`` with the measured temperature of each target day.

    ``means`` are the station-day means (computed once and reused by every run).
    """
    actual = (means.where(F.col("air_temperature_c").isNotNull())
              .select(*STATION, "input_date", F.col("air_temperature_c").alias("actual")))
    return forecast_runs(means, dates, **kw).join(actual, [*STATION, "input_date"], "inner")


def backtest_errors(pairs: DataFrame) -> DataFrame:
    """Pairs and mean absolute error per lead time."""
    return (pairs.groupBy(F.datediff("input_date", "as_of").cast("int").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.abs(F.col("air_temperature_c") - F.col("actual"))).alias("mae")))


def nearest_rank(rows: DataFrame, groups: list[str], value: str, percents: list[int]) -> DataFrame:
    """Exact percentiles of ``value`` per group: the smallest one that at least that share of them doesn't exceed.

    Hundredths are counted first, so a task orders at most the distinct values within one hundredth, not a whole group.
    """
    binned = rows.select(*groups, value, F.floor(F.col(value) * 100).alias("bin"))
    order = Window.partitionBy(*groups).orderBy("bin")
    counts = (binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(order) - F.col("n")).withColumn("total", F.sum("n").over(Window.partitionBy(*groups))))
    wanted = (counts.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
              .withColumn("rank", F.expr("(total * percent + 99) div 100 - before")).where("rank between 1 and n"))
    within = Window.partitionBy(*groups, "percent").orderBy(value)
    found = (binned.join(wanted.select(*groups, "bin", "percent", "rank", "total"), [*groups, "bin"])
             .groupBy(*groups, "percent", "rank", "total", value).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("up_to", F.sum("n").over(within)).where("up_to >= rank"))
    return found.groupBy(*groups, "total").agg(*[F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents])


def forecast_ranges(forecasts: DataFrame, raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each forecast of run ``as_of`` (by default the latest) with the range that 80 percent of past errors leave it.

    Past errors are those of all stations with the same model version and lead time, known by ``as_of``.
    """
    as_of = as_of or forecasts.agg(F.max("run_date")).first()[0]
    run = F.lit(as_of).cast("date")
    f = latest_per_key(forecasts, ["run_date", *STATION, "input_date"]).withColumn("lead_days", F.datediff("input_date", "run_date").cast("int"))
    measured = actual_temperatures(raw).withColumnRenamed("air_temperature_c", "measured")
    past = f.where((F.col("run_date") < run) & (F.col("input_date") <= run)).join(measured, [*STATION, "input_date"])
    errors = past.withColumn("error", F.col("measured") - F.col("air_temperature_c"))
    # One row per model version and lead time.
    ranges = nearest_rank(errors, ["model_version", "lead_days"], "error", [10, 90])
    at = lambda p: F.round(F.col("air_temperature_c") + F.col(p), 2)
    return (f.where(F.col("run_date") == run).join(ranges, ["model_version", "lead_days"], "left")
            .select(*STATION, "input_date", "model_version", "lead_days", "air_temperature_c", at("p10").alias("low_c"),
                    at("p90").alias("high_c"), F.coalesce("total", F.lit(0)).cast("long").alias("errors")))
