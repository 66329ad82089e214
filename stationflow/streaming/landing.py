"""Streaming ingest of landing CSV files: each file loaded exactly once, surviving restarts.

Landing deliveries arrive as files of landing lines ``(file_name, arrived_at,
line_no, line)``.  Each micro-batch keeps, per file name, its earliest
delivery in the batch, drops other deliveries of file names that an earlier batch
already loaded (a small per-batch log of loaded deliveries), parses the lines, appends accepted
readings to the date-partitioned raw table and quarantines rejected lines
with their file name and line number.  All writes are keyed by batch id, so a
batch replayed after a restart overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.sources.landing import parse_lines
from stationflow.sources.tables import READING_COLUMNS, SCHEMAS
from stationflow.streaming import core

FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                             T.StructField("arrived_at", T.TimestampType())])


class LandingIngestStream(core.StreamJob):
    """Load landing files as they arrive; a file name already loaded is skipped."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.files = f"{work}/loaded_files"
        self.raw = f"{work}/raw_weather"
        self.quarantine = f"{work}/quarantine"
        self.checkpoint = f"{work}/_checkpoint_landing"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
        loaded = core.read_small_log(self.spark, self.files, FILES_SCHEMA, batch_id)
        fresh = firsts.join(loaded, "file_name", "left_anti")
        core.write_small_log(fresh, self.files, batch_id)
        # The lines of a large delivery may come in several batches.
        lines = batch.join(F.broadcast(fresh.unionByName(loaded)), ["file_name", "arrived_at"], "left_semi")
        accepted, rejected = parse_lines(lines)
        core.write_batch(rejected, self.quarantine, batch_id)
        rows = accepted.select(*READING_COLUMNS, "file_name",
                               F.col("file_name").alias("source_file"), F.col("arrived_at").alias("loaded_at"))
        core.write_batch(rows, self.raw, batch_id, ("input_date",))

    def result(self) -> DataFrame:
        schema = T.StructType([f for f in SCHEMAS["raw_weather"].fields if f.name in READING_COLUMNS]
                              + [T.StructField("file_name", T.StringType()),
                                 T.StructField("source_file", T.StringType()),
                                 T.StructField("loaded_at", T.TimestampType())])
        return core.read_log(self.spark, self.raw, schema).select(*READING_COLUMNS, "file_name")


def landing_stream(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Stream of landing-line files under ``path``, in arrival order."""
    return core.file_stream(spark, path, SCHEMAS["landing_lines"], max_files)
