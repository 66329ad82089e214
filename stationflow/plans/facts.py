"""Fact tables: date-partitioned Parquet tables that grow by appends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import daily, incremental
from stationflow.operators.ids import assign_ids, unique_ids
from stationflow.session import scratch_dir
from stationflow.sources import storage
from stationflow.sources.ledger import Ledger


def write_fact(spark: SparkSession, fact: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``fact`` partitioned by ``input_date`` (checked against any stored schema) and read it back.

    A date partition of an incremental fact is written by exactly one daily run,
    so writing a replayed fact in one partitioned append stores the same
    partitions the daily appends would have.
    """
    path = path or f"{scratch_dir(spark, name)}/{name}"
    storage.append_partitioned(fact, path)
    return storage.read_partitioned(spark, path, fact.schema)


def fact_state(spark: SparkSession, path: str, ledger: Ledger | None = None) -> tuple[dt.date | None, int]:
    """Latest date and largest id of the fact at ``path``: as its last run noted them, or read from the fact."""
    noted = ledger.last(_name(path)) if ledger else None
    if noted:
        return noted["latest_date"] and dt.date.fromisoformat(noted["latest_date"]), noted["largest_id"]
    if not storage.has_rows(spark, path):
        return None, 0
    return tuple(spark.read.parquet(path).agg(F.max("input_date"), F.coalesce(F.max("id"), F.lit(0))).first())


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _append(spark: SparkSession, rows: DataFrame, path: str, state: tuple[dt.date | None, int], ledger: Ledger | None,
            run: object) -> int:
    """Store rows dated after the fact's latest date, and note the fact's new state; the number of rows."""
    n, (latest, largest) = 0, state
    if not rows.isEmpty():
        storage.store_dates(rows, path)
        new = incremental.filter_after_high_water(storage.read_partitioned(spark, path, rows.schema), latest)
        n, latest, largest = new.agg(F.count(F.lit(1)), F.max("input_date"), F.max("id")).first()
    if ledger:
        ledger.finish(_name(path), run, latest_date=latest, largest_id=largest, rows=n)
    return n


def append_daily_run(spark: SparkSession, raw: DataFrame, directions: DataFrame, path: str,
                     up_to=None, ledger: Ledger | None = None, run: object = None) -> int:
    """One daily run of the daily fact: roll up raw rows newer than the fact's latest date and append them.

    ``up_to`` optionally bounds the dates taken.  With a ``ledger``, the state of the fact is read from it and noted there
    under ``run``.  Returns the number of daily rows appended; a rerun with unchanged input appends nothing.
    """
    state = fact_state(spark, path, ledger)
    source = incremental.filter_after_high_water(raw, state[0])
    if up_to is not None:
        source = source.where(F.col("input_date") <= F.lit(up_to).cast("date"))
    rows = assign_ids(daily.weather_daily(source, directions), ["input_date", "province_code", "city_code"], start=state[1])
    return _append(spark, rows, path, state, ledger, run)


def append_weather_run(spark: SparkSession, raw: DataFrame, path: str, run_at=None, ledger: Ledger | None = None,
                       run: object = None) -> int:
    """One daily run of the 10-minute fact.

    Takes the readings dated after the fact's latest date (all of them when the fact is empty), gives them unique ids above
    the fact's largest and appends them partitioned by date.  With ``run_at``, only readings loaded by that instant count.
    Rows are appended as they are: repeats included, nothing cast.  ``ledger`` and ``run`` as in
    :func:`append_daily_run`.  Returns the number of rows appended; a rerun of the same run appends nothing.
    """
    state = fact_state(spark, path, ledger)
    if run_at is not None:
        raw = raw.where(F.col("loaded_at") <= F.lit(run_at).cast("timestamp"))
    return _append(spark, unique_ids(incremental.filter_after_high_water(raw, state[0]), state[1]), path, state, ledger, run)


def replace_dates(spark: SparkSession, rows: DataFrame, path: str, ledger: Ledger | None = None, run: object = None) -> None:
    """Replace the date partitions that ``rows`` hold in the fact at ``path``; new ids follow its largest.

    Dates after the fact's latest are left to its next append, which takes them whole.
    """
    latest, start = fact_state(spark, path, ledger)
    if latest is not None:
        rows = rows.where(F.col("input_date") <= F.lit(latest).cast("date"))
    storage.store_dates(unique_ids(rows, start), path)
    if ledger and latest is not None:
        largest = spark.read.parquet(path).where(F.col("id") > start).agg(F.coalesce(F.max("id"), F.lit(start))).first()[0]
        ledger.finish(_name(path), run, latest_date=latest, largest_id=largest, rows=0)
