"""Similar pairs within large groups, and the connected components they form."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again, so lost executors cost no recomputation."""
    path = f"{checkpoint_root(df.sparkSession)}/stationflow/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``; two nodes have one root exactly if links (``a``, ``b``) lead from one to the other.

    Each round merges every node into its neighbour of lowest pseudo-random rank, which leaves a fraction of the
    nodes whatever the shape of the graph.  Nodes without links do not appear.
    """
    left = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                  "links")
    roots, turn = None, 0
    while roots is None or not left.isEmpty():
        rank = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("node"))
        both = left.select("a", "b").union(left.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                         .select(F.col("a").alias("node"), F.least(rank("a"), "best")["node"].alias("parent")), "parents")
        up = parents.withColumnRenamed("parent", "root")
        roots = up if roots is None else (
            roots.join(parents.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("parent", "root").alias("root")))
        left = stored(left.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b").where("pa != pb")
                      .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
        turn += 1
    return roots


def in_blocks(members: DataFrame, key: str, row: str, most: int) -> DataFrame:
    """Deal the rows of every group of two or more to blocks in which each pair of the group meets exactly once.

    A group of up to ``most`` rows is one block.  A larger one is split into chunks, and each two chunks share a
    block, so that no task holds more than about ``2 * most`` rows however large the group is.  New columns: ``block``,
    the chunk ``part``, and ``cross``, true where only pairs from different chunks are to be compared.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / most).cast("int")
    return (members.join(sizes, key)
            .withColumn("part", F.pmod(F.xxhash64(row), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("cross", F.col("part") != F.col("other"))
            .withColumn("block", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
            .drop("rows", "other"))


def blocks(batches: Iterator[pa.RecordBatch], key: str = "block") -> Iterator[pa.Table]:
    """Whole groups of rows with one ``key``, from batches in which such rows follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(keys)], strict=True):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number that links (a, b) connect each of n rows to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(before, label):
            return label
