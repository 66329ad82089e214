"""Building blocks for the streaming jobs.

Every streaming job here is a ``foreachBatch`` query with a checkpoint.  Each
micro-batch writes its output under its own ``batch_id`` partition with
dynamic partition overwrite, so a batch that is replayed after a restart
replaces exactly what its first attempt wrote: nothing is lost or repeated.
What a job must remember between batches lives in small per-batch logs
(pre-aggregated rows, never raw readings), read back with ``batch_id < N``
so that a replay sees the same history as the first attempt.

Results do not depend on how the arriving rows are grouped into batches:
jobs recompute only the dates (or hours) a batch touches, from the logs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationflow.sources import storage


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int = 8,
                fmt: str = "parquet") -> DataFrame:
    """A stream of the files arriving under ``path`` (a folder or glob), oldest first."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", max_files).option("latestFirst", "false").load(path))


def write_batch(df: DataFrame, path: str, batch_id: int, partition: tuple[str, ...] = ()) -> None:
    """Write a batch's rows under ``batch_id``; a replay of the batch overwrites them."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition, "batch_id").parquet(path))


def read_log(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of a batch log (``schema`` without ``batch_id``); only batches before ``before`` if given."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not storage.exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path)
    return df.where(F.col("batch_id") < before) if before is not None else df


#: Batches after which a small log is gathered into one snapshot.
SNAPSHOT_EVERY = 20


def write_small_log(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch's rows to a log that is small as a whole, such as one row per loaded file.

    Return the rows as stored, so that whoever needs them again does not read the batch again.
    """
    folder = f"{path}/from={batch_id // SNAPSHOT_EVERY * SNAPSHOT_EVERY}"
    write_batch(df, folder, batch_id)
    return read_log(df.sparkSession, folder, df.schema).where(F.col("batch_id") == batch_id).drop("batch_id")


def read_small_log(spark: SparkSession, path: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows of the batches before ``before``: one snapshot of most of them, and the few logs since.

    The first read after every ``SNAPSHOT_EVERY`` batches writes the snapshot; later ones look at nothing older.
    """
    first = before // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    recent = read_log(spark, f"{path}/from={first}", schema, before).drop("batch_id")
    return recent.unionByName(_snapshot(spark, path, schema, first)) if first else recent


def _snapshot(spark: SparkSession, path: str, schema: T.StructType, end: int) -> DataFrame:
    """Rows of all batches before ``end``, gathered in one file."""
    folder = f"{path}/snapshot={end}"
    if not storage.exists(spark, f"{folder}/_SUCCESS"):
        read_small_log(spark, path, schema, end - SNAPSHOT_EVERY).unionByName(
            read_log(spark, f"{path}/from={end - SNAPSHOT_EVERY}", schema).drop("batch_id")
        ).coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def dates_in(batch: DataFrame, column: str | Column = "input_date") -> list[dt.date]:
    """The dates a batch holds, a few calendar days.  As literals in a filter they prune partitions."""
    return [r[0] for r in batch.select(column).distinct().collect() if r[0] is not None]


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          name: str | None = None, every: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with a checkpoint.

    With ``every`` (for example ``"1 minute"``) it keeps running on that
    processing-time trigger; without it, it processes what is available and stops.
    """
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    return w.start()


class StreamJob:
    """A ``foreachBatch`` job with its own checkpoint: ``run`` catches up and stops, ``start`` keeps going."""

    checkpoint: str

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def run(self, stream: DataFrame) -> None:
        run(stream, self.handle, self.checkpoint)

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        return start(stream, self.handle, self.checkpoint, name=type(self).__name__, every=every)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        timeout: float | None = None) -> None:
    """Process everything available now, then stop; rerunning resumes from the checkpoint."""
    q = start(stream, handler, checkpoint)
    q.awaitTermination(timeout)
    if q.exception() is not None:
        raise q.exception()
