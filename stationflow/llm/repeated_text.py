"""Removal of byte strings that occur more than once in a collection, by winnowing.

Positions are put into buckets by the few bytes found there, then told apart by a fingerprint of their surroundings, and
at last by hashes of whole strings.  Two things keep this small enough for a cluster.  First, each string of ``length`` bytes is represented by one position in it, chosen by content alone, so that
equal strings choose alike; one position stands for dozens of strings.  Second, a bucket that is settled takes no part in
the next step: a position alone in its bucket has no repeated string, and where all positions of a bucket have the same
surroundings, all their strings repeat.  Only what is left is compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.graph import blocks, in_blocks, stored
from stationflow.llm.words import Texts, mixed, powers, slices

#: Bytes that first put a position into its bucket.
GRAM = 32
#: Surroundings of one bucket that a task compares with as many others at once.
BLOCK_SURROUNDINGS = 20_000

#: A position in a slice takes so many bits of a sort key, the rest is its rank by content.
_PLACE_BITS = np.uint64(30)
_codes = np.random.default_rng(31).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Prefixes(NamedTuple):
    """Running fingerprint of a byte array, from which that of any part follows."""

    total: np.ndarray
    down: np.ndarray

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))


def prefixes(data: np.ndarray) -> Prefixes:
    up, down = powers(len(data) + 1)
    return Prefixes(np.r_[np.uint64(0), np.cumsum(_codes[data] * up[:len(data)], dtype=np.uint64)], down)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


class Positions(NamedTuple):
    """Chosen positions: document, bucket, fingerprint of the surroundings, first and last string they stand for."""

    owner: np.ndarray
    bucket: np.ndarray
    around: np.ndarray
    first: np.ndarray
    last: np.ndarray


def positions(texts: Texts, length: int) -> Positions:
    """``first`` and ``last`` count bytes from the document's start; the surroundings end ``length`` after ``last``."""
    data, gram = texts.data, min(GRAM, length)
    if len(data) < length:
        return Positions(*np.zeros((5, 0), np.int64))
    marks = prefixes(data)
    starts = np.arange(len(data) - gram + 1)
    content = mixed((marks.total[gram:] - marks.total[:-gram]) * marks.down[:len(starts)])
    order = content >> _PLACE_BITS << _PLACE_BITS | starts.astype(np.uint64)
    chosen = (lowest(order, length - gram + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(texts.bounds))
    string = np.flatnonzero(owner[:len(chosen)] == owner[length - 1:])
    if not len(string):
        return Positions(*np.zeros((5, 0), np.int64))
    new = np.ones(len(string), bool)
    new[1:] = (chosen[string[1:]] != chosen[string[:-1]]) | (owner[string[1:]] != owner[string[:-1]])
    at = np.flatnonzero(new)
    first, last = string[at], string[np.r_[at[1:], len(string)] - 1]
    place = chosen[first]
    around = mixed(marks.of(first, last + length) + (place - first).astype(np.uint64))
    begin = texts.bounds[owner[first]]
    return Positions(owner[first], content[place].view(np.int64), around.view(np.int64), first - begin, last - begin)


def runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as separate intervals in order; those that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    at = np.flatnonzero(new)
    return starts[at], ends[np.r_[at[1:], len(starts)] - 1] if len(at) else ends


def remove_repeats(docs: DataFrame, length: int = 200, with_text: bool = False) -> DataFrame:
    """Cut out of every ``text`` each byte that lies in a string of ``length`` bytes found at another place as well.

    The other place may be in any document, the same one included, and may overlap.  Strings don't cross documents, and
    are judged on the input, not on what is left.  Texts are read as UTF-8 bytes; a null text is empty.  Returns for
    every row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate stretches removed),
    ``kept_sha256`` of the remaining bytes joined, and with ``with_text`` those bytes as ``kept``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))  # equal rows lose the same bytes

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                p = positions(texts, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(p.owner + texts.first)), pa.array(p.bucket), pa.array(p.around),
                     pa.array(p.first << 32 | p.last)], ["row", "bucket", "around", "strings"])

    chosen = docs.select("row", "text").mapInArrow(choose, "row long, bucket long, around long, strings long")
    shared = (chosen.groupBy("bucket").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
              .where("n > 1").select("bucket", (F.col("low") != F.col("high")).alias("open")))
    left = stored(chosen.join(shared, "bucket"), "positions")
    kinds = stored(left.where("open").groupBy("bucket", "around")
                   .agg(F.count("*").alias("n"), F.min(F.struct("row", "strings")).alias("one")), "surroundings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, wanted = batch.column(0), batch.column(1)
            out = []
            for text, parts in zip(texts, wanted, strict=True):
                data = text.as_py().encode()
                out += [(p["block"], p["bucket"], p["around"], data[p["strings"] >> 32:(p["strings"] & 0xFFFFFFFF) + length])
                        for p in parts.as_py()]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([x[k] for x in out], pa.int64()) for k in range(3)), pa.array([x[3] for x in out], pa.binary())],
                ["block", "bucket", "around", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            parts = block["bytes"].to_pylist()
            data = np.frombuffer(b"".join(parts), np.uint8)
            bounds = np.r_[0, np.cumsum([len(x) for x in parts])]
            counts = np.diff(bounds) - length + 1
            owner = np.repeat(np.arange(len(parts)), counts)
            start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = start + bounds[owner]
            _, same, often = np.unique(prefixes(data).of(at, at + length), return_inverse=True, return_counts=True)
            hit = np.flatnonzero(often[same] > 1)
            new = np.ones(len(hit), bool)
            new[1:] = (np.diff(hit) > 1) | (owner[hit[1:]] != owner[hit[:-1]])
            first = np.flatnonzero(new)
            low, high = hit[first], hit[np.r_[first[1:], len(hit)] - 1] if len(first) else hit
            yield pa.RecordBatch.from_arrays(
                [block[c].combine_chunks().take(pa.array(owner[low])) for c in ("bucket", "around")]
                + [pa.array(start[low] << 32 | start[high])], ["bucket", "around", "part"])

    dealt = in_blocks(kinds.select("bucket", "around", "one.*"), "bucket", "around", BLOCK_SURROUNDINGS)
    wanted = dealt.groupBy("row").agg(F.collect_list(F.struct("block", "bucket", "around", "strings")).alias("parts"))
    found = docs.join(wanted, "row").select("text", "parts")
    found = found.mapInArrow(cut, "block long, bucket long, around long, bytes binary")
    parts = stored(found.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "bucket long, around long, part long"),
                   "parts")
    # Strings first to last of a position repeat if its surroundings do; else those that the comparison found.
    whole = left.join(kinds.where("n = 1").select("bucket", "around"), ["bucket", "around"], "left_anti").select("row", "strings")
    some = left.where("open").join(parts, ["bucket", "around"]).select(
        "row", F.expr("shiftleft(shiftright(strings, 32) + shiftright(part, 32), 32) + shiftright(strings, 32) + (part & 4294967295)")
        .alias("strings"))
    gone = whole.union(some).groupBy("row").agg(F.collect_list("strings").alias("gone"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, strings in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode()
                found = strings.values.to_numpy() if strings.is_valid else np.zeros(0, np.int64)
                starts, ends = runs(found >> 32, (found & 0xFFFFFFFF) + length)
                kept = b"".join(data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)], strict=True))
                out.append((len(data), len(data) - len(kept), len(starts), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array([x[k] for x in out], kind) for k, kind in enumerate(
                [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:4 + with_text])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + with_text])

    return docs.join(gone, "row", "left").select("doc_id", "text", "gone").mapInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
