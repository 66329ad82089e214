"""Near-duplicate vectors by collision counting on one-dimensional projections.

Two similar vectors lie close together on most random lines.  For a pair, each line on which one vector falls into the
window centred on the other is a collision.  Pairs with enough collisions are checked by their cosine.  Windows are only
opened among vectors on the same side of several random planes.  That is repeated with other planes, often enough to
bring a pair of the least wanted similarity together with probability ``RECALL``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.graph import blocks, connected_components, in_blocks, labels, stored
from stationflow.llm.words import mixed

#: Lines whose collisions are counted, and half a window in standard deviations of a barely similar pair's distance.
LINES, HALF_WINDOW = 48, 2.0
#: Probability that a barely similar pair shares a cell in some round; and that its collisions then suffice.
RECALL, COUNT_RECALL = 0.995, 0.9999
#: Planes are added until a cell holds about this many vectors.
CELL = 300
#: Vectors of one cell that a task compares with as many others at once.
BLOCK_VECTORS = 2000


def plan(vectors: int, cosine: float) -> tuple[int, int]:
    """Planes for each round, and rounds."""
    planes = min(40, max(1, ceil(log2(max(2, vectors / CELL)))))
    together = (1 - acos(cosine) / pi) ** planes
    return planes, ceil(log(1 - RECALL) / log(1 - together))


def least_collisions() -> int:
    """The count that a barely similar pair reaches with probability ``COUNT_RECALL``."""
    p, missed, count = erf(HALF_WINDOW / 2**0.5), 0.0, 0
    while (missed := missed + comb(LINES, count) * p**count * (1 - p) ** (LINES - count)) <= 1 - COUNT_RECALL:
        count += 1
    return count


def directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def classes_of(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``raw`` (the vector's bytes; null if it can't be compared) and 128 bits that identify it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = np.diff(column.offsets.to_numpy())
            values = column.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0  # null becomes NaN, -0 becomes 0
            starts = column.offsets.to_numpy()[:-1]
            raw = np.full(len(sizes), None, object)
            ids = np.zeros((2, len(sizes)), np.uint64)
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                found = values[starts[rows][:, None] + np.arange(size)]
                good = np.isfinite(found).all(1) & (found != 0).any(1)
                rows, found = rows[good], found[good]
                for k in range(2):
                    bits = mixed(found.view(np.uint64) + np.arange(size, dtype=np.uint64) * np.uint64(2 * k + 0x9E3779B97F4A7C15))
                    ids[k, rows] = mixed(bits.sum(1, dtype=np.uint64) + np.uint64(size))
                raw[rows] = [x.tobytes() for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(raw, pa.binary()), *(pa.array(x.view(np.int64)) for x in ids)],
                ["vec_id", "raw", "key_a", "key_b"])

    return vectors.selectExpr("cast(vec_id as long) vec_id", "coalesce(cast(embedding as array<double>), array()) embedding"
                              ).mapInArrow(read, "vec_id long, raw binary, key_a long, key_b long")


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between vectors of at least this cosine, and the components that the links form.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Returns one row per row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable), ``kept`` (whether that is its own).

    A vector that is null, empty, zero, or has null or non-finite components is linked with nothing, and vectors of
    different length are never linked.  Rows with equal vectors are linked.  Rows that repeat a ``vec_id`` count as
    vectors of their own in ``n_links`` and share a component.  A row without ``vec_id`` is linked with nothing.
    """
    read = stored(classes_of(vectors), "vectors")
    classes = stored(read.where("raw is not null and vec_id is not null").groupBy("key_a", "key_b")
                     .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("raw").alias("raw")), "classes")
    planes, rounds = plan(classes.count(), cosine)
    least, half = least_collisions(), HALF_WINDOW * (2 - 2 * cosine) ** 0.5

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("raw").to_pylist()
            sizes = np.array([len(x) // 8 for x in raw])
            cell = np.zeros((len(raw), rounds), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                side = unit(np.frombuffer(b"".join(raw[i] for i in rows)).reshape(-1, size)) @ directions(size, rounds * planes, 1) > 0
                cell[rows] = side.reshape(-1, rounds, planes) @ (1 << np.arange(planes)) * 65536 + size
            lists = pa.ListArray.from_arrays(np.arange(0, cell.size + 1, rounds, dtype=np.int32), cell.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            turn, nodes, copies = block["turn"][0].as_py(), block["node"].to_numpy(), block["copies"].to_numpy()
            rows = block["raw"].to_pylist()
            x = unit(np.frombuffer(b"".join(rows)).reshape(len(rows), -1))
            earlier = np.array(block["cells"].to_pylist())[:, :turn]
            part = block["part"].to_numpy() if block["cross"][0].as_py() else None
            lines = np.ascontiguousarray((x @ directions(x.shape[1], LINES, 2)).T.astype(np.float32))
            found = []
            for i in range(len(rows) - 1):
                hits = np.count_nonzero(np.abs(lines[:, i + 1:] - lines[:, i, None]) <= half, axis=0)
                others = np.flatnonzero(hits >= least) + i + 1
                if part is not None:
                    others = others[part[others] != part[i]]
                others = others[~(earlier[others] == earlier[i]).any(1)]  # pairs that met in an earlier round
                others = others[x[others] @ x[i] >= cosine]
                found.append(np.stack([np.full(len(others), i), others]))
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(nodes[labels(len(rows), a, b)][linked]), pa.array(links[linked].astype(np.int64))],
                ["a", "b", "links"])

    members = (classes.select("node", "copies", "raw").mapInArrow(cells, "node long, copies long, raw binary, cells array<long>")
               .select("*", F.posexplode("cells").alias("turn", "cell")).withColumn("place", F.xxhash64("turn", "cell")))
    dealt = in_blocks(members, "place", "node", BLOCK_VECTORS)
    found = stored(dealt.select("node", "copies", "raw", "cells", "turn", "part", "cross", "block")
                   .repartition("block").sortWithinPartitions("block").mapInArrow(link, "a long, b long, links long"), "links")
    roots = stored(connected_components(found.select("a", "b")), "components")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    reached = roots.join(smallest, "root").select("node", "component_id")
    near = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return (read.drop("raw").join(classes.drop("raw"), ["key_a", "key_b"], "left")
            .withColumns({c: F.when(F.col("vec_id").isNotNull(), F.col(c)) for c in ("node", "copies")})
            .join(near, "node", "left").join(reached, "node", "left")
            .select("vec_id",
                    F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "node", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
