"""Forecast job: extend the daily fact, prepare ten days, forecast three and publish the product.

Prepared data, predictions and the product are versioned tables: each run
writes a new version, so the product a run reads is never the one it writes.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.measures import MEASURES
from stationflow.operators import daily, forecast
from stationflow.plans.facts import append_daily_run
from stationflow.session import cut_lineage, scratch_dir
from stationflow.sources import storage
from stationflow.sources.ledger import Ledger

PRODUCT_COLUMNS = ["province_code", "city_code", "input_date", "air_temperature_c", "kind"]


def daily_fact_schema(raw: DataFrame, directions: DataFrame) -> T.StructType:
    """Schema of the stored daily fact: ``id`` and the daily roll-up's columns."""
    return T.StructType([T.StructField("id", T.LongType())] + daily.weather_daily(raw, directions).schema.fields)


def write_prepared(spark: SparkSession, prepared: DataFrame, root: str | None = None) -> DataFrame:
    """Overwrite the prepared ten-day table (as a new version) and read it back."""
    root = root or f"{scratch_dir(spark, 'prepared')}/prepared_data"
    return storage.reload_table(prepared, root, allow_empty=True)


def write_predictions(spark: SparkSession, predictions: DataFrame, root: str | None = None) -> DataFrame:
    """Overwrite the prediction table (as a new version) and read it back."""
    root = root or f"{scratch_dir(spark, 'predictions')}/prediction_data"
    return storage.reload_table(predictions, root, allow_empty=True)


def publish_product(spark: SparkSession, product: DataFrame, root: str | None = None) -> DataFrame:
    """Write the product as a new version and read it back."""
    root = root or f"{scratch_dir(spark, 'product')}/data_product"
    return storage.reload_table(product.select(*PRODUCT_COLUMNS), root, allow_empty=True)


def prediction_run(spark: SparkSession, raw: DataFrame, directions: DataFrame, stored_product: DataFrame | None,
                   as_of: dt.date, work: str | None = None, ledger: Ledger | None = None) -> DataFrame:
    """Forecast job for ``as_of``; returns the new product version.

    The daily fact is extended with every day up to ``as_of`` that is newer
    than its latest day.  The forecast reads the fact's last ten days, and all
    its temperatures, of any date, become actuals of the product.
    """
    work = work or scratch_dir(spark, "prediction-run")
    fact_path = f"{work}/fct_weather_daily"
    append_daily_run(spark, raw, directions, fact_path, up_to=as_of, ledger=ledger, run=as_of)
    schema = daily_fact_schema(raw, directions)
    fact = storage.read_partitioned(spark, fact_path, schema)
    if fact is None:
        fact = spark.createDataFrame([], schema)
    fact = fact.where("input_date is not null and province_code is not null and city_code is not null")
    write_prepared(spark, forecast.prepare_training_data(fact, as_of), f"{work}/prepared_data")
    means = cut_lineage(forecast.window(fact, as_of))
    predictions = write_predictions(spark, forecast.forecast(means, as_of, own_range_last=True), f"{work}/prediction_data")
    product_root = f"{work}/data_product"
    current = storage.read_current(spark, product_root)
    stored = current if current is not None else stored_product
    merged = forecast.merge_data_product(stored, fact, predictions)
    return publish_product(spark, merged, product_root)


def forecast_history(spark: SparkSession, raw: DataFrame, start: dt.date, end: dt.date,
                     root: str | None = None) -> DataFrame:
    """Run the forecast for every date in ``[start, end]`` as a daily job would and keep every run.

    The runs' forecasts, tagged with ``run_date`` and the model version, are
    appended to a table partitioned by run date.
    """
    root = root or f"{scratch_dir(spark, 'forecast-history')}/forecast_runs"
    means = cut_lineage(forecast.daily_means(raw).where(
        F.col("input_date").between(F.lit(start - dt.timedelta(days=forecast.WINDOW_DAYS)).cast("date"),
                                    F.lit(end).cast("date"))))
    dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    runs = forecast.forecast_runs(means, dates).withColumnRenamed("as_of", "run_date")
    (runs.withColumn("model_version", F.lit(MODEL_VERSION))
     .write.mode("append").partitionBy("run_date").parquet(root))
    return spark.read.parquet(root).select("run_date", "province_code", "city_code", "input_date",
                                           "air_temperature_c", "model_version")


def backtest_report(spark: SparkSession, raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Replay the forecast for every date in ``[start, end]``; pairs and MAE per lead day."""
    means = cut_lineage(forecast.daily_means(raw).where(
        F.col("input_date").between(F.lit(start - dt.timedelta(days=forecast.WINDOW_DAYS)).cast("date"),
                                    F.lit(end + dt.timedelta(days=forecast.HORIZON)).cast("date"))))
    dates = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    return forecast.backtest_errors(forecast.backtest(means, dates))


def tune_forecast(spark: SparkSession, raw: DataFrame, split: dt.date, trees: list[int], depths: list[int]) -> DataFrame:
    """Error of each forest size on days after ``split``, learnt from the days up to it; the best one is chosen.

    Ties go to fewer trees, then to the smaller depth.  Without examples on either side there is no error.
    """
    late = F.date_add("input_date", F.col("h")) > F.lit(split).cast("date")
    after_split = F.col("input_date") > F.lit(split).cast("date")
    examples = cut_lineage(forecast.training_rows(forecast.daily_means(raw)).where(~late | after_split))
    train, test = examples.where(~late), examples.where(after_split)
    known = train.agg(F.count(F.lit(1)).alias("n"), *[F.count(f"f_{m}").alias(m) for m in MEASURES]).first()
    usable, n_test = [f"f_{m}" for m in MEASURES if known[m]], test.count()
    rows = []
    for n, depth in product(trees, depths):
        error = None
        if known["n"] and n_test:
            model = forecast.fit(train, usable, n, depth, forecast.SEED)
            error = model.transform(test.withColumn("h", F.col("h").cast("double"))) \
                .agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
        rows.append((n, depth, known["n"], n_test, error))
    best = min(rows, key=lambda r: (r[4] is None, r[4] or 0.0, r[0], r[1]))
    return spark.createDataFrame([(*r, r is best) for r in rows],
                                 "trees int, max_depth int, train_rows long, test_rows long, mae double, chosen boolean")


# Version tag written with every forecast run.
MODEL_VERSION = f"rf-{forecast.NUM_TREES}x{forecast.MAX_DEPTH}"
