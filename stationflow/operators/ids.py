"""Surrogate ids without a single-partition window: unique ones, and positions in an order.

A global ``row_number() OVER (ORDER BY ...)`` would pull every row into one
task.  Instead the rows are range-partitioned on the sort key (a per-row
tiebreak lets even a huge group of identical rows spread over many tasks),
sorted within partitions and checkpointed so that the partitioning is fixed.
One small job counts the rows of each partition; their running sums become the
per-partition offsets, joined back as a broadcast table of one row per partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.session import cut_lineage


def unique_ids(df: DataFrame, start: int = 0, id_col: str = "id") -> DataFrame:
    """Add unique ids above ``start``, in no particular order and with gaps; nothing is sorted or shuffled."""
    return df.select((F.monotonically_increasing_id() + F.lit(int(start)) + 1).alias(id_col), "*")


def assign_ids(df: DataFrame, order: list[str | Column], start: int = 0, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based position in ``order`` (NULLs first).

    Rows equal in every ordering column get consecutive ids in arbitrary order.
    Ids are unique and have no gaps.
    """
    spark = df.sparkSession
    tie = "__tie"
    keys = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order] + [F.col(tie)]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys))
    pid = F.spark_partition_id()
    counts = dict(ranged.groupBy(pid.alias("pid")).count().collect())
    parts = ranged.rdd.getNumPartitions()
    offsets = [0] + list(accumulate(counts.get(i, 0) for i in range(parts)))[:-1]
    # One row per partition: bounded by the partition count, so it is broadcast.
    table = spark.createDataFrame([(i, int(o)) for i, o in enumerate(offsets)], "__pid int, __offset long")
    placed = ranged.select(
        "*", pid.alias("__pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("__row"))
    return placed.join(F.broadcast(table), "__pid", "inner").select(
        (F.lit(int(start)) + F.col("__offset") + F.col("__row") + 1).cast("long").alias(id_col),
        *[c for c in ranged.columns if c != tie])
