"""The raw readings that jobs keep in a folder and extend run after run.

They may stand on a ``base`` table of earlier readings, which is only read.  ``<work>/raw_weather`` holds what jobs
loaded, and whole dates that a repair rebuilt; the base table's rows of these dates no longer count.  Rows to be written
are first put aside and noted in the ledger, so that a job stopped half-way loses nothing: the next one that opens the
tables finishes the write.  The ledger also holds the latest loaded date, so no run reads old readings to find it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.quality import require_same_schema
from stationflow.sources import storage
from stationflow.sources.ledger import Ledger
from stationflow.sources.tables import SCHEMAS

RAW_SCHEMA = SCHEMAS["raw_weather"]


def on_dates(dates: list[dt.date | None]) -> Column:
    """True for rows of these dates; a literal list, so that other partitions and row groups are not read."""
    known = F.col("input_date").isin([d for d in dates if d is not None])
    return F.coalesce(known, F.lit(True)) if None in dates else known


class KeptReadings:
    def __init__(self, spark: SparkSession, work: str, base: DataFrame | None = None) -> None:
        self.spark, self.work, self.path = spark, work, f"{work}/raw_weather"
        self.base = None if base is None else base.select(*RAW_SCHEMA.fieldNames())
        self.ledger = Ledger(spark, f"{work}/ledger")
        begun = self.ledger.last("raw_begun")
        if begun and not self.ledger.has("raw_written", begun["run"]):
            self._write(begun["run"], begun["path"])

    def added(self) -> DataFrame:
        """What jobs loaded or rebuilt."""
        found = storage.read_partitioned(self.spark, self.path, RAW_SCHEMA)
        return self.spark.createDataFrame([], RAW_SCHEMA) if found is None else found

    def table(self) -> DataFrame:
        """All readings."""
        if self.base is None:
            return self.added()
        begun = self.ledger.last("raw_begun")
        hidden = [dt.date.fromisoformat(d) for d in begun["rebuilt"]] if begun else []
        base = self.base.where(F.col("input_date").isNull() | ~on_dates(hidden)) if hidden else self.base
        return base.unionByName(self.added()) if storage.exists(self.spark, self.path) else base

    def latest_date(self) -> dt.date | None:
        """The latest date with readings; the tables are read for it only once."""
        last = self.ledger.last("load")
        if last is None:
            latest = self.table().agg(F.max("input_date")).first()[0]
            self.ledger.finish("load", "initial", latest_date=latest)
            return latest
        return dt.date.fromisoformat(last["latest_date"]) if last["latest_date"] else None

    def load(self, rows: DataFrame, run: object) -> DataFrame:
        """Add the readings of some files.  Run again, it replaces what the same files gave before.  Returns the rows added."""
        require_same_schema(RAW_SCHEMA, rows)
        latest = self.latest_date()
        aside = self._aside(rows)
        # A day's files hold one date, or a few.
        new = self._read(aside)
        dates = [r.asDict() for r in new.groupBy("input_date").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("province_code").isNull()).alias("null_province_codes"),
            F.count_if(F.col("city_code").isNull()).alias("null_city_codes")).collect()]
        if not dates:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        same_files = F.col("source_file").isin([r[0] for r in new.select("source_file").distinct().collect()])
        here = on_dates([d["input_date"] for d in dates])
        others = self.added().where(here & ~F.coalesce(same_files, F.lit(False)))
        self._replace(aside if others.isEmpty() else self._aside(new.unionByName(others)), [])
        latest = max((d for d in [latest, *(r["input_date"] for r in dates)] if d), default=None)
        self.ledger.finish("load", run, latest_date=latest, dates=dates)
        return self.added().where(here & same_files)

    def rebuild(self, rows: DataFrame, dates: list[dt.date]) -> DataFrame:
        """Let ``rows`` be all readings of ``dates``; returns them as stored."""
        if dates:
            require_same_schema(RAW_SCHEMA, rows)
            self._replace(self._aside(rows), dates)
        return self.added().where(on_dates(dates))

    def _aside(self, rows: DataFrame) -> str:
        path = f"{self.work}/aside/{uuid.uuid4().hex}"
        rows.select(*RAW_SCHEMA.fieldNames()).write.parquet(path)
        return path

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(path)

    def _replace(self, aside: str, rebuilt: list[dt.date]) -> None:
        before, name = self.ledger.last("raw_begun"), uuid.uuid4().hex
        every = sorted({*(before["rebuilt"] if before else []), *map(str, rebuilt)})
        self.ledger.finish("raw_begun", name, path=aside, rebuilt=every)
        self._write(name, aside)

    def _write(self, name: str, aside: str) -> None:
        storage.store_dates(self._read(aside), self.path)
        self.ledger.finish("raw_written", name)
