"""The vectors with the largest inner products for each query, exactly, by length and local cosine thresholds.

Vectors are grouped by length.  A product is a length times a length times a cosine, so once a query has ``k`` results,
a group can only add to them above some cosine.  Groups that would need a cosine above one are passed over.  Where the
cosine needed is low, all vectors long enough are tried.  Where it is high, a vector must also agree with the query in
its strongest coordinates, and only those within the narrowest range are.  Every vector left is verified by its product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.graph import stored
from stationflow.llm.vectors import on_grid

#: Queries that one task answers at once, and vectors it holds: 2 ** SHARE_BITS.
QUERIES, SHARE_BITS = 2000, 14
#: Vectors of similar length that are pruned together.
BUCKET = 1024
#: Cosine from which coordinates prune more than they cost, and how many of them are tried.
COORDINATES_FROM, FOCUS = 0.8, 4
#: Rows of products that are verified at once.
AT_ONCE = 1 << 16
#: Stands for the product of a query with itself; no real one is as low.
NO_RESULT = -2**62


def matrix(rows: list[bytes]) -> np.ndarray:
    """Vectors from their bytes as one matrix; shorter ones end in zeros."""
    sizes = np.array([len(r) // 4 for r in rows], np.int64)
    found = np.zeros((len(rows), int(sizes.max(initial=0))), np.int32)
    found[np.arange(found.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(rows), np.int32)
    return found


def best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each owner, ties to smaller ids, by owner."""
    order = np.lexsort((ids, -scores, owner))
    first = np.searchsorted(owner[order], owner[order])
    return order[np.arange(len(order)) - first < k]


def just_below(scores: np.ndarray) -> np.ndarray:
    """Doubles that no score is under, however large whole numbers are rounded."""
    return np.nextafter(scores.astype(np.float64), -np.inf)


def within(unit: np.ndarray, cosine: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row, both unit vectors, that may reach the query's cosine judging by one coordinate.

    Of the query's strongest coordinates it is the one that leaves fewest rows.
    """
    focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
    own = np.take_along_axis(unit, focus, 1)
    reach = np.sqrt(np.maximum(0, (1 - own**2) * (1 - cosine[:, None] ** 2)))
    low = np.where(own <= -cosine[:, None], -1, own * cosine[:, None] - reach) - 1e-9
    high = np.where(own >= cosine[:, None], 1, own * cosine[:, None] + reach) + 1e-9
    start, end = np.zeros((2, *focus.shape), np.int64)
    orders = {}
    for f in np.unique(focus):
        orders[f] = np.argsort(rows[:, f])
        at = focus == f
        start[at] = np.searchsorted(rows[orders[f], f], low[at], "left")
        end[at] = np.searchsorted(rows[orders[f], f], high[at], "right")
    pick = np.argmin(end - start, axis=1)
    found = [orders[focus[i, j]][start[i, j]:end[i, j]] for i, j in enumerate(pick)]
    return np.repeat(np.arange(len(unit)), [len(f) for f in found]), np.concatenate([np.zeros(0, np.int64), *found])


def search(asked: pa.Table, share: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a share for each query, leaving out what can't be among its ``k`` best of all."""
    queries, query_ids, query_lengths = matrix(asked["numbers"].to_pylist()), asked["vec_id"].to_numpy(), asked["length"].to_numpy()
    share = share.take(pa.array(np.argsort(-share["length"].to_numpy(), kind="stable"))) if share.num_rows else share
    rows, ids, lengths = matrix(share["numbers"].to_pylist()), share["vec_id"].to_numpy(), share["length"].to_numpy()
    both = min(queries.shape[1], rows.shape[1])
    # Doubles hold every product and partial sum exactly below 2 ** 53; they multiply faster than long integers.
    kind = np.float64 if query_lengths.max(initial=0) * lengths.max(initial=0) < 2**52 else np.int64
    queries, rows = queries[:, :both].astype(kind), rows[:, :both].astype(kind)
    unit = queries / np.maximum(query_lengths, 1e-300)[:, None]
    least = asked["least"].to_numpy(zero_copy_only=False).astype(np.float64)  # null, no bound yet, becomes NaN
    least = np.where(np.isnan(least), -np.inf, least)
    owner, found, scores = np.zeros((3, 0), np.int64)
    for start in range(0, len(rows), BUCKET):
        part, size = rows[start:start + BUCKET], lengths[start:start + BUCKET]
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(least > 0, least / query_lengths * (1 - 1e-9), 0)
            cosine = np.where(least > 0, shortest / size[0], -1)
        by_length = np.flatnonzero(cosine < COORDINATES_FROM)
        by_coordinate = np.flatnonzero((cosine >= COORDINATES_FROM) & (cosine <= 1))
        new = []
        if len(by_length):
            long_enough = int(np.searchsorted(-size, -shortest[by_length].min(), "right"))
            products = queries[by_length] @ part[:long_enough].T
            products[ids[start:start + long_enough] == query_ids[by_length][:, None]] = NO_RESULT
            if long_enough >= k:
                least[by_length] = np.maximum(least[by_length], just_below(np.partition(products, -k, axis=1)[:, -k]))
            q, r = np.nonzero((products >= least[by_length][:, None]) & (products > NO_RESULT))
            new.append((by_length[q], r, products[q, r].astype(np.int64)))
        if len(by_coordinate):
            q, r = within(unit[by_coordinate], cosine[by_coordinate], part / np.maximum(size, 1e-300)[:, None])
            q = by_coordinate[q]
            for at in range(0, len(q), AT_ONCE):
                a, b = q[at:at + AT_ONCE], r[at:at + AT_ONCE]
                product = np.einsum("ij,ij->i", queries[a], part[b])
                good = (product >= least[a]) & (ids[start + b] != query_ids[a])
                new.append((a[good], b[good], product[good].astype(np.int64)))
        owner = np.concatenate([owner, *(n[0] for n in new)])
        found = np.concatenate([found, *(n[1] + start for n in new)])
        scores = np.concatenate([scores, *(n[2] for n in new)])
        keep = best(owner, ids[found], scores, k)
        owner, found, scores = owner[keep], found[keep], scores[keep]
        full = np.flatnonzero(np.bincount(owner, minlength=len(queries)) == k)
        last = np.searchsorted(owner, full, "right") - 1
        least[full] = np.maximum(least[full], just_below(scores[last]))
    return pa.table({"query_id": query_ids[owner], "vec_id": ids[found], "score": scores})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both need ``vec_id`` and ``embedding``; entries count as ``floor(scale * entry)``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, all rows if there are fewer than ``k``.  Ties go to the smaller ``vec_id``.

    Vectors that are null, or have null or non-finite entries or no ``vec_id``, take no part, nor do those of a length
    above 2 ** 31 after scaling, whose products might not fit a long.  Shorter vectors count as ending in zeros.  Rows
    with the query's own ``vec_id`` are not among its results.  Other rows that repeat an id are results of their own; of
    queries that repeat one, the first in the order of their numbers is answered.  Other columns are ignored.
    """
    spark = vectors.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, x = on_grid(batch.column("embedding"), scale)
            length = np.sqrt((x**2).sum(1))
            fits = length < 2**31
            kept, x, length = kept[fits], x[fits].astype(np.int32), length[fits]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)), pa.array([r.tobytes() for r in x], pa.binary()),
                                              pa.array(length)], ["vec_id", "numbers", "length"])

    def numbers(df: DataFrame) -> DataFrame:
        df = df.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) embedding").where("vec_id is not null")
        return df.mapInArrow(read, "vec_id long, numbers binary, length double")

    # Row numbers within range partitions, from the longest vector on, give shares of bounded size and similar length.
    ranged = numbers(vectors).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    rows = stored(ranged.withColumn("share", F.shiftright(F.monotonically_increasing_id(), SHARE_BITS)), "vectors")
    asked = numbers(queries).groupBy("vec_id").agg(F.min(F.struct("numbers", "length")).alias("q")).select("vec_id", "q.*")
    blocks = F.lit(max(1, -(-queries.count() // QUERIES)))
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)), "queries")
    first = F.col("share") < F.lit(1 << 33 - SHARE_BITS)  # the partition of the longest vectors

    def answers(asked: DataFrame, rows: DataFrame) -> DataFrame:
        reach = asked.groupBy("block").agg(F.min(F.when(F.col("least") > 0, F.col("least") / F.col("length") * (1 - 1e-9))
                                                 .otherwise(0.0)).alias("shortest"))
        dealt = (rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))
                 .join(reach, "block").where("length >= shortest").drop("shortest"))
        met = dealt.select("block", F.col("share").alias("part")).distinct()
        return (asked.join(met, "block").groupBy("block", "part").cogroup(dealt.groupBy("block", "share"))
                .applyInArrow(lambda a, b: search(a, b, k), "query_id long, vec_id long, score long"))

    start = stored(answers(asked.withColumn("least", F.lit(None).cast("long")), rows.where(first)), "first-products")
    bounds = start.groupBy(F.col("query_id").alias("vec_id")).agg(F.sort_array(F.collect_list("score"), False).alias("s"))
    bounds = bounds.select("vec_id", F.get("s", F.lit(k - 1)).alias("least"))
    rest = answers(asked.join(bounds, "vec_id", "left"), rows.where(~first))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (start.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
