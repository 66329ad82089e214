"""Near-duplicate documents by MinHash bands, odd sketches and a check on the full shingle sets.

Each document becomes its set of word shingles.  Documents with equal sets are one class.  Bands of MinHash values
bring classes together that may be similar.  Within such a group, an odd sketch per class (the parity of its MinHash
samples in a bitmap) estimates each pair's similarity from the bits in which two bitmaps differ.  Pairs that pass are
checked on the full sets, best estimate first, until no untested pair could still join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.graph import blocks, connected_components, in_blocks, labels, stored
from stationflow.llm.words import distinct, mixed, shingles, slices, words

#: Bands are chosen to miss a pair of the wanted similarity with this probability at most: 28 bands of 7 for 0.85.
MISSED = 2.1e-5
#: Most MinHash values of a band, and of a document.
BAND_ROWS, MOST_HASHES = 7, 256
#: Bits of an odd sketch; a multiple of 64.
SKETCH_BITS = 1024
#: Documents of one group that a task compares with as many others at once.
BLOCK_DOCS = 1500
#: Set elements that are looked up at once when pairs are checked.
LOOKUP = 2_000_000

_factors = np.random.default_rng(7).integers(1, 2**63, MOST_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(percent: int) -> tuple[int, int]:
    """Number of bands and MinHash values in each: the most selective bands that rarely miss a pair this similar."""
    for rows in range(BAND_ROWS, 0, -1):
        bands = int(np.ceil(np.log(MISSED) / np.log1p(-min(percent / 100, 0.999) ** rows)))
        if bands * rows <= MOST_HASHES:
            return bands, rows
    raise ValueError(f"a similarity of {percent} percent is too low to find pairs by bands")


def minhashes(values: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """One row per document with at least one shingle, one column for each of ``count`` hash functions."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), count), np.uint64)
    for k, factor in enumerate(_factors[:count] if len(starts) else []):
        out[:, k] = np.minimum.reduceat(values * factor, starts)
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash samples, as rows of 64-bit words."""
    n, k = samples.shape
    bit = (mixed(samples + np.arange(1, k + 1, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount((bit + np.arange(n)[:, None] * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.uint64)


def most_differing_bits(similarity: float, k: int) -> int:
    """Bits in which two odd sketches of ``k`` samples may differ so that a pair of this similarity is missed once in 30,000."""
    low = similarity - 4 * (similarity * (1 - similarity) / k) ** 0.5
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-4 * k * (1 - low) / SKETCH_BITS))))


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit identity of the shingle set (``set_a``, ``set_b``) and its ``bands``."""
    count, band_rows = bands_for(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                values, bounds = distinct(*shingles(words(texts), size))
                n = np.diff(bounds)
                full = n > 0
                ids = np.zeros((2, len(n)), np.uint64)
                bands = np.zeros((int(full.sum()), count), np.uint64)
                if len(bands):
                    starts = bounds[:-1][full]
                    ids[0, full] = np.add.reduceat(mixed(values ^ np.uint64(11)), starts)
                    ids[1, full] = np.add.reduceat(mixed(values ^ np.uint64(1 << 40)), starts)
                    rows = minhashes(values, bounds, count * band_rows).reshape(len(bands), count, band_rows)
                    for k in range(band_rows):
                        bands = mixed(bands + rows[:, :, k] + np.arange(count, dtype=np.uint64))
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(full * count)].astype(np.int32)),
                                                 pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(n)), pa.array(n.astype(np.int64)),
                     *(pa.array(x.view(np.int64)) for x in ids), lists],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def linked(values: np.ndarray, bounds: np.ndarray, part: np.ndarray | None, percent: int) -> np.ndarray:
    """For each of some documents with shingles, the first of them that it is connected to.

    ``part``: if given, only pairs from different parts are compared.
    """
    n, size = len(bounds) - 1, np.diff(bounds)
    hashes = int(np.prod(bands_for(percent)))
    sketches, most = odd_sketches(minhashes(values, bounds, hashes)), most_differing_bits(percent / 100, hashes)
    found = []
    for i in range(0, n - 1):
        others = np.arange(i + 1, n)
        able = 100 * np.minimum(size[i], size[i + 1:]) >= percent * np.maximum(size[i], size[i + 1:])
        if part is not None:
            able &= part[i + 1:] != part[i]
        others = others[able]
        bits = np.bitwise_count(sketches[others] ^ sketches[i]).sum(1).astype(np.int64)
        close = bits <= most
        found.append(np.stack([np.full(close.sum(), i), others[close], bits[close]]))
    a, b, bits = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.argsort(bits, kind="stable")
    a, b = a[order], b[order]
    _, names = np.unique(values, return_inverse=True)
    span = int(names.max()) + 1
    held = np.repeat(np.arange(n), size) * span + names
    label, good_a, good_b, tries = np.arange(n), a[:0], b[:0], 1
    while len(a):
        # The best untested pairs of each component; more of them each time.
        owner = label[a]
        rank_order = np.argsort(owner, kind="stable")
        first = np.searchsorted(owner[rank_order], owner[rank_order])
        test = np.zeros(len(a), bool)
        test[rank_order[np.arange(len(a)) - first < tries]] = True
        ta, tb = a[test], b[test]
        common = np.zeros(len(ta), np.int64)
        cuts = np.searchsorted(np.cumsum(size[ta]), np.arange(0, size[ta].sum(), LOOKUP), "left")
        for low, high in zip(cuts, np.r_[cuts[1:], len(ta)], strict=True):
            lengths = size[ta[low:high]]
            if not len(lengths):
                continue
            steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            wanted = names[np.repeat(bounds[:-1][ta[low:high]], lengths) + steps] + np.repeat(tb[low:high], lengths) * span
            at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            common[low:high] = np.add.reduceat(held[at] == wanted, np.cumsum(lengths) - lengths)
        good = 100 * common >= percent * (size[ta] + size[tb] - common)
        good_a, good_b = np.r_[good_a, ta[good]], np.r_[good_b, tb[good]]
        label = labels(n, good_a, good_b)
        left = ~test & (label[a] != label[b])
        a, b, tries = a[left], b[left], tries * 2
    return label


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """Components of documents linked where ``100 * |A & B| >= percent * |A | B|`` on their shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are separated by ASCII white space and
    A-Z count as a-z.  A text of fewer than ``size`` words is one shingle.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable), ``kept`` (whether that is its own).

    A null, empty or blank text has no shingles and is linked with nothing.  Rows that repeat a ``doc_id`` are one
    document: what links one of them links all.  A row without ``doc_id`` gets its class's component and is not kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(docs, size, percent), "signatures")
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
                     .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")), "classes")
    buckets = classes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    groups = connected_components(buckets.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids = block["doc_id"].to_numpy()
            values, bounds = [], [0]
            for texts in slices(block["text"].combine_chunks()):
                found, at = distinct(*shingles(words(texts), size))
                values.append(found)
                bounds.extend(at[1:] + bounds[-1])
            cross = block["cross"][0].as_py()
            label = linked(np.concatenate(values), np.array(bounds), block["part"].to_numpy() if cross else None, percent)
            joined = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[label[joined]])], ["a", "b"])

    dealt = in_blocks(groups, "root", "node", BLOCK_DOCS).select("node", "block", "part", "cross")
    texts = docs.where("text is not null").join(dealt, F.col("doc_id") == F.col("node"))
    texts = texts.where(F.length(F.trim(F.translate("text", "\t\n\x0b\x0c\r", "     "))) > 0)
    links = (texts.select("doc_id", "text", "block", "part", "cross").repartition("block").sortWithinPartitions("block")
             .mapInArrow(link, "a long, b long"))
    roots = stored(connected_components(links), "components")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    reached = roots.join(smallest, "root").select("node", "component_id")
    return (signed.drop("bands").join(classes.drop("bands"), ["set_a", "set_b"], "left")
            .join(reached, "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "node", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
