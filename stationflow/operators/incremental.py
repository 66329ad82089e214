"""Incremental loads: the date mark, the load guard and replays of daily append runs.

The facts grow by daily append runs: each run takes only rows dated after the
fact's latest date (one mark for all stations), so a row that arrives after its
date has been passed never enters.  Replaying the runs one by one would cost a
job per day; the functions here compute the same result in one pass:

* The 10-minute fact: the mark before run ``r`` is the largest date of the rows
  visible before ``r``.  Per-run maxima (one row per run date) are turned into
  running maxima with a window over that small table and broadcast back.
* The daily fact: a date ``d`` is appended at the first run ``f(d)`` whose
  visible rows of ``d`` give a daily row, unless a later date was appended at
  an earlier run.  ``f`` is found from cumulative direction counts, which are
  already aggregated and small next to the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.dates import (
    business_date,
    file_date,
    freshness_status,
    seconds_since_midnight,
    utc_date,
    utc_midnight,
)
from stationflow.functions.measures import DIRECTIONS, KEYS, MEASURES, exact_mean_aggs, exact_mean_columns, merged_mean_aggs, parsed
from stationflow.operators import daily

# Daily append runs start on this date, at this hour (UTC).
FIRST_RUN = dt.date(2025, 5, 2)
RUN_HOUR = 4


def filter_after_high_water(df: DataFrame, mark, column: str = "input_date") -> DataFrame:
    """Rows strictly after ``mark`` (a date, a Column, or None to keep all rows)."""
    if mark is None:
        return df
    m = mark if isinstance(mark, Column) else F.lit(mark).cast("date")
    return df.where(F.col(column) > m)


def high_water_mark(target: DataFrame, column: str = "input_date") -> Column:
    """The target's latest date as a scalar subquery (NULL when empty)."""
    return target.select(F.max(column)).scalar()


def after_mark(source: DataFrame, target: DataFrame | None, column: str = "input_date") -> DataFrame:
    """Rows of ``source`` newer than ``target``'s latest date; all rows if the target is absent or empty."""
    if target is None:
        return source
    m = high_water_mark(target, column)
    return source.where(m.isNull() | (F.col(column) > m))


def load_guard(raw: DataFrame, interval_end) -> DataFrame:
    """One row: the run's business date, the latest loaded date and whether to load."""
    end = F.lit(interval_end).cast("date")
    bd = business_date(end)
    return raw.agg(F.max("input_date").alias("max_date")).select(
        bd.alias("business_date"), "max_date",
        (F.col("max_date").isNull() | (bd > F.col("max_date"))).alias("should_load"),
        F.concat(F.lit("weather-"), file_date(bd), F.lit(".csv")).alias("file_name"))


def source_freshness(raw: DataFrame, as_of, column: str = "input_date") -> DataFrame:
    """Age of the latest date at instant ``as_of``: 'pass', 'warn' after 1 day, 'error' after 3 or if empty."""
    at = F.lit(as_of).cast("timestamp")
    agg = raw.agg(F.max(column).alias("latest_date"))
    age = seconds_since_midnight(at, "latest_date")
    return (agg.select("latest_date", age.alias("age_seconds"))
            .withColumn("status", freshness_status(F.col("age_seconds"), F.col("latest_date").isNull())))


def run_date_of(loaded_at: Column | str, first_run: dt.date = FIRST_RUN, hour: int = RUN_HOUR) -> Column:
    """Date of the first daily run (at ``hour`` UTC) that sees a row loaded at ``loaded_at``."""
    col = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    shifted = F.timestamp_micros(F.unix_micros(col) - F.lit(hour * 3_600_000_000))
    d = utc_date(shifted)
    exact = utc_midnight(d) == shifted
    run = F.when(exact, d).otherwise(F.date_add(d, 1))
    return F.greatest(run, F.lit(first_run))


def with_run_marks(raw: DataFrame, first_run: dt.date = FIRST_RUN, hour: int = RUN_HOUR) -> DataFrame:
    """Readings with ``run_date`` (first run that sees them) and ``mark`` (fact's latest date before it)."""
    r = raw.withColumn("run_date", run_date_of("loaded_at", first_run, hour))
    per_run = r.groupBy("run_date").agg(F.max("input_date").alias("run_max"))
    before = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    # One row per daily run: bounded by the calendar, not by the data, so it is broadcast.
    marks = F.broadcast(per_run.withColumn("mark", F.max("run_max").over(before)).drop("run_max"))
    return r.join(marks, "run_date", "inner")


def entered(marked: DataFrame) -> Column:
    """True for rows a daily append takes: dated after the mark, or no mark yet."""
    return F.col("mark").isNull() | (F.col("input_date") > F.col("mark"))


def fct_weather_replay(raw: DataFrame, first_run: dt.date = FIRST_RUN, hour: int = RUN_HOUR) -> DataFrame:
    """The 10-minute fact's rows after every daily run, with their run date (ids added by the caller)."""
    m = with_run_marks(raw, first_run, hour)
    return m.where(entered(m)).drop("mark")


def late_readings(raw: DataFrame, first_run: dt.date = FIRST_RUN, hour: int = RUN_HOUR) -> DataFrame:
    """Per date, rows that arrived after the daily append had passed their date."""
    m = with_run_marks(raw, first_run, hour)
    late = m.where(~entered(m))
    return late.groupBy("input_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.countDistinct("city_code").alias("late_stations"),
        F.max(F.datediff(utc_date("loaded_at"), F.col("input_date"))).cast("int").alias("max_delay_days"))


def _label_counts_by_run(raw: DataFrame, first_run: dt.date, hour: int) -> DataFrame:
    """Direction label counts per station-day, province, kind and arrival run (pre-aggregated)."""
    r = raw.where(F.col("city_code").isNotNull()).withColumn("run_date", run_date_of("loaded_at", first_run, hour))
    pairs = [F.struct(F.lit(k).alias("kind"), F.col(c).alias("label")) for k, c in daily.KIND_COLUMNS.items()]
    stacked = (r.select("input_date", "city_code", "province_code", "run_date", F.explode(F.array(*pairs)).alias("p"))
               .select("input_date", "city_code", "province_code", "run_date", "p.kind", "p.label"))
    return (stacked.groupBy("input_date", "city_code", "province_code", "kind", "label", "run_date")
            .agg(F.count(F.lit(1)).alias("c")))


def _winners_by_run(counts: DataFrame) -> DataFrame:
    """Both direction winners per date, station code and arrival run, over the rows visible at that run."""
    arrivals = counts.select("input_date", "city_code", F.col("run_date").alias("at_run")).distinct()
    cum = (counts.join(arrivals, ["input_date", "city_code"], "inner")
           .where(F.col("run_date") <= F.col("at_run"))
           .groupBy("input_date", "city_code", "at_run", "province_code", "kind", "label")
           .agg(F.sum("c").alias("count_row")))
    return cum.groupBy("input_date", "city_code", "at_run").agg(
        F.min(F.when(F.col("kind") == "avg", daily._winner())).alias("w_avg"),
        F.min(F.when(F.col("kind") == "max", daily._winner())).alias("w_max"))


def _gives_row():
    return F.col("w_avg.province_code").isNotNull() & (F.col("w_avg.province_code") == F.col("w_max.province_code"))


def _append_runs(win: DataFrame) -> DataFrame:
    """``(input_date, append_run)`` from the winners per arrival run (one row per date)."""
    first = win.where(_gives_row()).groupBy("input_date").agg(F.min("at_run").alias("f"))
    later = Window.orderBy(F.col("input_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (first.withColumn("__later_min", F.min("f").over(later))
            .where(F.col("__later_min").isNull() | (F.col("f") <= F.col("__later_min")))
            .select("input_date", F.col("f").alias("append_run")))


def daily_fact_runs(raw: DataFrame, first_run: dt.date = FIRST_RUN, hour: int = RUN_HOUR) -> DataFrame:
    """``(input_date, append_run)``: the run at which each date enters the daily fact.

    The daily roll-up of date ``d`` over the rows visible at run ``r`` has a row
    when some station's two direction winners share a province.  That depends
    only on direction counts, so the counts per arrival run are accumulated
    per station-day (small, pre-aggregated data) instead of re-reading readings.
    """
    return _append_runs(_winners_by_run(_label_counts_by_run(raw, first_run, hour)))


def fct_daily_replay(raw: DataFrame, directions: DataFrame, first_run: dt.date = FIRST_RUN,
                     hour: int = RUN_HOUR) -> DataFrame:
    """The daily station fact after every daily run (ids added by the caller).

    Two pre-aggregates of the readings, both per arrival run, carry all the
    work: exact measure sums per station-day and direction counts.  The run
    that appends each date, the winners at that run and the means of the rows
    visible then are all derived from them, so the readings are read once per
    branch.
    """
    win = _winners_by_run(_label_counts_by_run(raw, first_run, hour))
    # One row per date: bounded by the calendar, so it is broadcast.
    runs = F.broadcast(_append_runs(win))
    keyed = (raw.where(F.col("input_date").isNotNull() & F.col("province_code").isNotNull()
                       & F.col("city_code").isNotNull())
             .withColumn("run_date", run_date_of("loaded_at", first_run, hour)))
    sums = (parsed(keyed, [*KEYS, "run_date"], MEASURES).groupBy(*KEYS, "run_date")
            .agg(*exact_mean_aggs(MEASURES)))
    visible = sums.join(runs, "input_date", "inner").where(F.col("run_date") <= F.col("append_run"))
    means = (visible.groupBy(*KEYS, "append_run")
             .agg(*merged_mean_aggs(MEASURES))
             .select(*KEYS, "append_run", *exact_mean_columns(MEASURES)))
    chosen = (win.join(runs, (win["input_date"] == runs["input_date"]) & (win["at_run"] == runs["append_run"]),
                       "left_semi")
              .where(_gives_row())
              .select("input_date", F.col("w_avg.province_code").alias("province_code"), "city_code",
                      F.col("w_avg.label").alias("label_avg"), F.col("w_max.label").alias("label_max")))
    chosen = daily.translate(chosen, "label_avg", directions, "wind_direction_avg")
    chosen = daily.translate(chosen, "label_max", directions, "wind_direction_max")
    return (means.join(chosen, KEYS, "inner")
            .select(*KEYS, *MEASURES, *DIRECTIONS, "append_run"))
