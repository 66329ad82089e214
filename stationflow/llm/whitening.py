"""Whitening of embeddings: strongest principal components, each scaled to variance one.

Entries are rounded down to a grid, so the sums behind the means are exact in any order.  Two passes over the vectors
give their covariance, a square table as wide as a vector however many rows there are.  Its eigenvectors come from
contour integration (FEAST): the integral of ``1 / (z - V)`` around an interval projects random vectors onto the
eigenvectors whose eigenvalues lie in it, and a Rayleigh-Ritz step separates these.  Inertia counts say how many each
interval holds, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.vectors import on_grid

#: Points on half the contour; the integrand on the other half is the conjugate.
NODES = 8
#: Eigenvalues that one contour encloses at most, unless they are too close together to be parted.
PER_INTERVAL = 16
#: Variance below this share of the largest counts as none.
NO_VARIANCE = 1e-12
#: Eigenvalues closer than this share of the largest are not parted.
NO_GAP = 1e-8


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one, by reflections."""
    left = matrix.copy()
    for k in range(len(left) - 2):
        mirror = left[k + 1:, k].copy()
        size = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= size
        norm = np.linalg.norm(mirror)
        if norm > 0:
            mirror /= norm
            rest = left[k + 1:, k + 1:]
            moved = rest @ mirror
            moved -= mirror * (mirror @ moved)
            rest -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
            left[k + 1, k] = size
    return np.diag(left).copy(), np.diag(left, -1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """Eigenvalues above each shift: the positive pivots of the shifted matrix, by Sylvester's law of inertia."""
    diagonal, side = bands
    smallest = np.finfo(float).tiny ** 0.5
    pivot, count = np.ones(len(shifts)), np.zeros(len(shifts), np.int64)
    for entry, before in zip(diagonal, np.r_[0, side**2], strict=False):
        pivot = entry - shifts - before / pivot
        pivot = np.where(np.abs(pivot) < smallest, -smallest, pivot)
        count += pivot > 0
    return count


def intervals(bands: tuple[np.ndarray, np.ndarray], wanted: int, top: float) -> list[tuple[float, float, int]]:
    """Intervals from ``top`` down, with the eigenvalues in each, that hold the ``wanted`` largest; they end in wide gaps."""
    ranks = np.arange(1, len(bands[0]) + 1)
    low, high = np.full(len(ranks), -top), np.full(len(ranks), top)
    for _ in range(40):
        middle = (low + high) / 2
        above = count_above(bands, middle) >= ranks
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    gaps = np.r_[low[:-1] - high[1:], np.inf]
    ends = np.flatnonzero(gaps > NO_GAP * top) + 1
    found, start, upper = [], 0, top
    while start < wanted:
        later = ends[ends >= min(wanted, start + PER_INTERVAL // 2)]
        close = later[later <= max(later[0], start + PER_INTERVAL)]
        end = int(close[np.argmax(gaps[close - 1])])
        lower = (low[end - 1] + high[end]) / 2 if end < len(ranks) else low[end - 1] - top * 0.01
        found.append((lower, upper, end - start))
        start, upper = end, lower
    return found


def eigenvectors_between(matrix: np.ndarray, lower: float, upper: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turn = np.exp(0.5j * np.pi * (points + 1))
    middle, radius = (upper + lower) / 2, (upper - lower) / 2
    width = min(size, count + count // 2 + 4)
    while True:
        basis = np.random.default_rng(size).standard_normal((size, width))
        best = np.inf
        for _ in range(60):
            projected = np.zeros_like(basis)
            for z, weight in zip(turn, weights, strict=True):
                solved = np.linalg.solve((middle + radius * z) * np.eye(size) - matrix, basis)
                projected += weight / 2 * radius * (z * solved).real
            basis = np.linalg.qr(projected)[0]
            values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ mixed
            inside = np.flatnonzero((values > lower) & (values < upper))[::-1]
            error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
            if len(inside) == count and error >= best / 2:  # as exact as rounding allows
                return values[inside], basis[:, inside]
            best = error if len(inside) == count else np.inf
        if width == size:
            raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {lower} and {upper}")
        width = min(size, 2 * width)


def principal(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their eigenvectors; those without variance are left out."""
    top = float(np.abs(matrix).sum(1).max(initial=0)) * 1.01
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    bands = tridiagonal(matrix)
    wanted = min(wanted, int(count_above(bands, np.array([top * NO_VARIANCE]))[0]))
    parts = [eigenvectors_between(matrix, *part) for part in intervals(bands, wanted, top)]
    return np.concatenate([p[0] for p in parts])[:wanted], np.concatenate([p[1] for p in parts], axis=1)[:, :wanted]


def covariance(vectors: DataFrame, width: int, rows: int, changed: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Covariance of the matrices that ``changed`` makes of the vectors, which must already be centred nearly or exactly."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            x = changed(batch.column("embedding"))
            total[:width] += x.T @ x
            total[width] += x.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = np.zeros((width + 1, width))
    for row in vectors.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums.flat[row["place"]] = row["total"]
    rest = sums[width] / rows
    return sums[:width] / rows - np.outer(rest, rest)


def whiten(vectors: DataFrame, components: int = 32, scale: float = 64) -> DataFrame:
    """Project every vector on the strongest principal components, scaled so that each has variance one.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Returns a row for each vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation`` (squared distance from the mean, in grid
    steps times ``n``, exact; null if it doesn't fit a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (largest entry by which the covariance of ``whitened`` misses the identity matrix).

    Vectors that are null or have null or non-finite entries are left out; shorter vectors count as ending in zeros.
    Rows that repeat an id or a vector, or have no id, are vectors like any other.  Components without variance are left
    out, so a table of equal vectors, or of none, gives no rows.  Other columns are ignored.
    """
    vectors = vectors.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, x = on_grid(batch.column("embedding"), scale)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1] + 1)), pa.array(np.r_[len(kept), x.sum(0)])],
                                             ["place", "total"])

    # One row for each entry of a vector, whatever the number of vectors.
    sums = {r["place"]: int(r["total"]) for r in vectors.mapInArrow(totals, "place long, total double")
            .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    rows, width = sums.get(0, 0), max(sums, default=0)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not rows or not width:
        return vectors.sparkSession.createDataFrame([], schema)
    total = [sums[i + 1] for i in range(width)]
    near = np.array([round(t / rows) for t in total], np.float64)
    rest = np.array([(t - rows * int(m)) / rows for t, m in zip(total, near, strict=True)])
    matrix = covariance(vectors, width, rows, lambda column: on_grid(column, scale, width)[1] - near)
    values, axes = principal((matrix + matrix.T) / 2, components)
    axes = axes / np.sqrt(values)
    count, explained = len(values), values / np.trace(matrix)
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    white = covariance(vectors, count, rows, lambda column: (on_grid(column, scale, width)[1] - near - rest) @ axes)
    identity_error = float(np.abs(white - np.eye(count)).max())
    exact = [int(m) * rows - t for m, t in zip(near, total, strict=True)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, x = on_grid(batch.column("embedding"), scale, width)
            x -= near
            steps = np.clip(x, -2.0**62, 2.0**62).astype(np.int64)
            if ((np.abs(x).max(initial=0) + 1) * rows) ** 2 * width >= 2**63:
                steps = steps.astype(object)  # integers of any size
            deviation = ((steps * rows + np.array(exact, steps.dtype)) ** 2).sum(1)
            deviation = pa.array([d if d < 2**63 else None for d in deviation.tolist()], pa.int64())
            owner = np.repeat(np.arange(len(kept)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(kept[owner])), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(kept))),
                 pa.array(np.full(len(owner), rows)), deviation.take(pa.array(owner)), pa.array(((x - rest) @ axes).ravel()),
                 pa.array(np.tile(explained, len(kept))), pa.array(np.full(len(owner), identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
