"""Streaming jobs over arriving readings.

Readings arrive as files of the raw table, in load order.  Each job is a
``foreachBatch`` query (see ``stationflow.streaming.core``):

* :class:`DailyRollupStream` keeps the daily station fact up to date.  Each
  batch logs its partial aggregates (exact decimal sums and counts per
  station-day, row counts per station-day, province and direction label), then
  recomputes the fact for just the dates the batch touched, from those logs,
  and replaces those date partitions.  Late rows therefore update their day.
  Each partition also holds one row without a station, so that a date whose
  last station-day disappears is replaced too.
* :class:`DedupStream` passes each reading on once: a batch keeps, per reading
  key, its earliest copy, drops keys already passed on for that date, and
  appends the rest.
* :class:`LateQuarantineStream` routes rows whose date had closed when they
  arrived (a row with a later date was loaded strictly earlier) to a quarantine.
* :class:`ProvinceCountsStream` keeps hourly counts of readings and reporting
  stations per province.
* :class:`FreshnessStream` reports, per load, the newest date seen so far and
  its freshness status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.functions.dates import freshness_status, seconds_since_midnight, utc_date
from stationflow.functions.measures import KEYS, MEASURES, exact_mean_aggs, exact_mean_columns, merged_mean_aggs, parsed
from stationflow.operators import daily
from stationflow.sources import storage
from stationflow.sources.tables import SCHEMAS
from stationflow.streaming import core

READING_KEY = ["input_date", "province_code", "city_code", "obs_time"]


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


class DailyRollupStream(core.StreamJob):
    """Daily station means and prevailing directions, kept current as readings arrive."""

    def __init__(self, spark: SparkSession, directions: DataFrame, work: str):
        self.spark = spark
        self.directions = directions
        self.sums = f"{work}/rollup_sums"
        self.labels = f"{work}/rollup_labels"
        self.out = f"{work}/weather_daily"
        self.checkpoint = f"{work}/_checkpoint_rollup"
        self.sum_schema = T.StructType(
            [T.StructField("input_date", T.DateType()), T.StructField("province_code", T.StringType()),
             T.StructField("city_code", T.StringType())]
            + [T.StructField(f"__s_{m}", T.DecimalType(18, 3)) for m in MEASURES]
            + [T.StructField(f"__r_{m}", T.DecimalType(38, 12)) for m in MEASURES]
            + [T.StructField(f"__n_{m}", T.LongType()) for m in MEASURES])
        self.label_schema = T.StructType(
            [T.StructField("input_date", T.DateType()), T.StructField("city_code", T.StringType()),
             T.StructField("province_code", T.StringType()), T.StructField("kind", T.StringType()),
             T.StructField("label", T.StringType()), T.StructField("c", T.LongType())])

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull()
                            & F.col("city_code").isNotNull())
        sums = parsed(keyed, KEYS, MEASURES).groupBy(*KEYS).agg(*exact_mean_aggs(MEASURES))
        sums = sums.select(*[F.col(f.name).cast(f.dataType) for f in self.sum_schema])
        pairs = [F.struct(F.lit(k).alias("kind"), F.col(c).alias("label")) for k, c in daily.KIND_COLUMNS.items()]
        labels = (batch.where(F.col("city_code").isNotNull() & F.col("input_date").isNotNull())
                  .select("input_date", "city_code", "province_code", F.explode(F.array(*pairs)).alias("p"))
                  .groupBy("input_date", "city_code", "province_code", "p.kind", "p.label")
                  .agg(F.count(F.lit(1)).alias("c")))
        core.write_batch(sums, self.sums, batch_id, ("input_date",))
        core.write_batch(labels.select(*self.label_schema.fieldNames()), self.labels, batch_id, ("input_date",))
        self._refresh(core.dates_in(batch), batch_id)

    def _refresh(self, dates: list[dt.date], batch_id: int) -> None:
        touched = (F.col("batch_id") <= batch_id) & F.col("input_date").isin(dates)
        s = core.read_log(self.spark, self.sums, self.sum_schema).where(touched)
        lab = core.read_log(self.spark, self.labels, self.label_schema).where(touched)
        means = s.groupBy(*KEYS).agg(*merged_mean_aggs(MEASURES)).select(*KEYS, *exact_mean_columns(MEASURES))
        counts = lab.groupBy("input_date", "city_code", "province_code", "kind", "label") \
            .agg(F.sum("c").alias("count_row"))
        w = counts.groupBy("input_date", "city_code").agg(
            F.min(F.when(F.col("kind") == "avg", daily._winner())).alias("w_avg"),
            F.min(F.when(F.col("kind") == "max", daily._winner())).alias("w_max"))
        both = (w.where(F.col("w_avg.province_code").isNotNull()
                        & (F.col("w_avg.province_code") == F.col("w_max.province_code")))
                .select("input_date", F.col("w_avg.province_code").alias("province_code"), "city_code",
                        F.col("w_avg.label").alias("label_avg"), F.col("w_max.label").alias("label_max")))
        both = daily.translate(both, "label_avg", self.directions, "wind_direction_avg")
        both = daily.translate(both, "label_max", self.directions, "wind_direction_max")
        fact = means.join(both, KEYS, "inner").select(*KEYS, *MEASURES, "wind_direction_avg", "wind_direction_max")
        every_date = self.spark.createDataFrame([(d,) for d in dates], "input_date date")
        storage.replace_partitions(fact.unionByName(every_date, allowMissingColumns=True), self.out)

    def result(self) -> DataFrame:
        schema = daily.weather_daily(self.spark.createDataFrame([], _raw_schema()), self.directions).schema
        return storage.read_partitioned(self.spark, self.out, schema).where(F.col("city_code").isNotNull())


def _raw_schema() -> T.StructType:
    return SCHEMAS["raw_weather"]


def of_station_days_in(batch: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose date and station occur in ``batch``.

    Late readings touch many dates but few stations of each, so little of the history is left.
    """
    days = ["input_date", "city_code"]
    found = batch.select(*days).distinct()
    return rows.join(found, _null_safe_on(rows, found, days), "left_semi")


class DedupStream(core.StreamJob):
    """Each reading passed on once: the earliest copy per reading key, later copies dropped."""

    def __init__(self, spark: SparkSession, work: str, schema: T.StructType | None = None):
        self.spark = spark
        self.schema = schema or _raw_schema()
        self.out = f"{work}/readings_once"
        self.checkpoint = f"{work}/_checkpoint_dedup"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        cols = self.schema.fieldNames()
        touched = F.col("input_date").isin(core.dates_in(batch)) | F.col("input_date").isNull()
        seen = of_station_days_in(
            batch, core.read_log(self.spark, self.out, self.schema, before=batch_id).where(touched).select(*READING_KEY))
        rows = batch.select(*cols, F.lit(True).alias("arrived")).unionByName(
            seen.withColumn("arrived", F.lit(False)), allowMissingColumns=True)
        # A key passed on before comes first, then the earliest load; copies loaded together are ordered by their values
        # so the pick is repeatable.  The rows are shuffled and sorted once, by station first, which tells most of them apart.
        key = sorted(READING_KEY, key=lambda c: c != "city_code")
        order = Window.partitionBy(*key).orderBy("arrived", "loaded_at", *[c for c in cols if c not in (*key, "loaded_at")])
        new = (rows.repartition(*key).withColumn("copy", F.row_number().over(order))
               .where((F.col("copy") == 1) & F.col("arrived")))
        core.write_batch(new.select(*cols), self.out, batch_id, ("input_date",))

    def result(self) -> DataFrame:
        return core.read_log(self.spark, self.out, self.schema).drop("batch_id")


LOAD_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampType()),
                            T.StructField("max_date", T.DateType())])


def closed_through(spark: SparkSession, log_path: str, batch_loads: DataFrame, batch_id: int,
                   strict: bool) -> DataFrame:
    """Per load of this batch, the latest date among loads before it (``strict``) or up to it.

    Loads of earlier batches that precede every load of this batch fold into
    one scalar; only this batch's loads, and earlier loads at or after its
    first load time (a load split over two batches), are ordered in a window.
    The work per batch therefore stays small however long the stream runs.
    """
    log = core.read_small_log(spark, log_path, LOAD_SCHEMA, batch_id)
    first = batch_loads.select(F.min("loaded_at")).scalar()
    before = log.where(F.col("loaded_at") < first).select(F.max("max_date")).scalar()
    recent = (log.where(F.col("loaded_at") >= first).unionByName(batch_loads)
              .groupBy("loaded_at").agg(F.max("max_date").alias("m")))
    frame = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1 if strict else 0)
    through = F.greatest(F.max("m").over(frame), before)
    return (recent.withColumn("through", through)
            .join(batch_loads.select("loaded_at"), "loaded_at", "left_semi")
            .select("loaded_at", "through"))


class LateQuarantineStream(core.StreamJob):
    """Rows that arrive after their date closed go to a quarantine table."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.loads = f"{work}/late_loads"
        self.out = f"{work}/quarantine"
        self.facts = f"{work}/on_time"
        self.checkpoint = f"{work}/_checkpoint_late"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        per_load = core.write_small_log(
            batch.groupBy("loaded_at").agg(F.max("input_date").alias("max_date")), self.loads, batch_id)
        closed = closed_through(self.spark, self.loads, per_load, batch_id, strict=True)
        marked = batch.join(F.broadcast(closed), "loaded_at", "inner")
        late = F.coalesce(F.col("input_date") < F.col("through"), F.lit(False))
        cols = ["input_date", "province_code", "city_code", "obs_time", "loaded_at"]
        core.write_batch(
            marked.where(late).select(*cols, F.datediff(utc_date("loaded_at"), F.col("input_date"))
                                      .cast("int").alias("delay_days")),
            self.out, batch_id)
        core.write_batch(marked.where(~late).select(*_raw_schema().fieldNames()), self.facts, batch_id)

    def result(self) -> DataFrame:
        schema = T.StructType([T.StructField("input_date", T.DateType()),
                               T.StructField("province_code", T.StringType()),
                               T.StructField("city_code", T.StringType()),
                               T.StructField("obs_time", T.StringType()),
                               T.StructField("loaded_at", T.TimestampType()),
                               T.StructField("delay_days", T.IntegerType())])
        return core.read_log(self.spark, self.out, schema).drop("batch_id")


class ProvinceCountsStream(core.StreamJob):
    """Readings and distinct reporting stations per province and hour of loading."""

    LOG_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                               T.StructField("province_code", T.StringType()),
                               T.StructField("city_code", T.StringType()),
                               T.StructField("n", T.LongType()),
                               T.StructField("hour_date", T.DateType())])

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.log = f"{work}/hourly_station_counts"
        self.out = f"{work}/province_counts"
        self.checkpoint = f"{work}/_checkpoint_counts"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"), "province_code",
                              "city_code")
                .agg(F.count(F.lit(1)).alias("n")))
        core.write_batch(part.withColumn("hour_date", utc_date("window_start")), self.log, batch_id,
                         ("hour_date",))
        days = core.dates_in(batch, utc_date("loaded_at"))
        log = (core.read_log(self.spark, self.log, self.LOG_SCHEMA)
               .where((F.col("batch_id") <= batch_id) & F.col("hour_date").isin(days)))
        counts = (log.groupBy("hour_date", "window_start", "province_code")
                  .agg(F.sum("n").alias("readings"), F.countDistinct("city_code").alias("stations")))
        storage.replace_partitions(counts, self.out, "hour_date")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.out).select("window_start", "province_code", "readings", "stations")


class FreshnessStream(core.StreamJob):
    """After each load, the newest observation date so far and its freshness status."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.loads = f"{work}/freshness_loads"
        self.out = f"{work}/freshness"
        self.checkpoint = f"{work}/_checkpoint_freshness"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        per_load = core.write_small_log(
            batch.groupBy("loaded_at").agg(F.max("input_date").alias("max_date")), self.loads, batch_id)
        mine = closed_through(self.spark, self.loads, per_load, batch_id, strict=False) \
            .withColumnRenamed("through", "latest_date")
        age = seconds_since_midnight("loaded_at", "latest_date")
        rows = mine.select("loaded_at", "latest_date", age.alias("age_seconds")) \
            .withColumn("status", freshness_status(F.col("age_seconds")))
        core.write_batch(rows, self.out, batch_id)

    def result(self) -> DataFrame:
        schema = T.StructType([T.StructField("loaded_at", T.TimestampType()),
                               T.StructField("latest_date", T.DateType()),
                               T.StructField("age_seconds", T.LongType()),
                               T.StructField("status", T.StringType())])
        log = core.read_log(self.spark, self.out, schema)
        return (log.groupBy("loaded_at").agg(F.max_by(F.struct("latest_date", "age_seconds", "status"),
                                                       "batch_id").alias("r"))
                .select("loaded_at", "r.*"))


__all__ = ["DailyRollupStream", "DedupStream", "FreshnessStream", "LateQuarantineStream",
           "ProvinceCountsStream"]
