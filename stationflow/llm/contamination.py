"""Benchmark passages in documents, also when paraphrased, by latent semantic retrieval.

Documents are read as overlapping passages of benchmark words, weighted by TF-IDF.  A randomised singular value
decomposition over all passages gives a latent space; there, passages close to a benchmark item are candidates.  A
candidate counts if it shares a long enough common subsequence of words with the item.  Where that is not made of whole
stretches of the item, as in a paraphrase, it must also share one with the item's answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.words import NOT_LETTERS, Words, slices, words

#: Words from one passage start to the next, and lengths of passages in such steps.
STEP, LENGTHS = 12, (2, 4)
#: Dimensions of the latent space.
RANK = 64
#: Words in more than this share of the benchmark's items don't count in retrieval, as long as an item keeps a few others.
FREQUENT, KEPT_WORDS = 0.03, 8
#: Least cosine of a candidate in the latent space.
LEAST_COSINE = 0.4
#: Least share of an item's words, and of its answer's, in order in the document.
LEAST_COMMON, LEAST_ANSWER = 0.6, 0.5
#: An item's answer: its last words.
ANSWER_WORDS = 6
#: Words in a row that an item and a document share word for word, not by chance.
STRETCH = 8

_TABLE_BITS = 20


class Items(NamedTuple):
    """Benchmark items: ids, word hashes of each, the distinct words that retrieval uses, and a table to look them up."""

    ids: list[int]
    texts: list[np.ndarray]
    vocabulary: np.ndarray
    table: np.ndarray


def read_items(benchmark: DataFrame) -> Items:
    """The benchmark is small by nature: its items are held by every task.  Items without words are left out."""
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").collect()
    ids, texts = [], []
    for found in slices(pa.array([r.text for r in rows], pa.string())):
        w = words(found, NOT_LETTERS)
        for i in range(len(w.bounds) - 1):
            if w.bounds[i] < w.bounds[i + 1]:
                ids.append(rows[found.first + i].item_id)
                texts.append(w.hashes[w.bounds[i]:w.bounds[i + 1]])
    vocabulary = np.zeros(0, np.uint64)
    if texts:
        every, items_with = np.unique(np.concatenate([np.unique(x) for x in texts]), return_counts=True)
        counts = [items_with[np.searchsorted(every, np.unique(x))] for x in texts]
        rare = [np.unique(x)[c <= max(FREQUENT * len(texts), np.sort(c)[:KEPT_WORDS][-1])] for x, c in zip(texts, counts, strict=True)]
        vocabulary = np.unique(np.concatenate(rare))
    bits = max(_TABLE_BITS, int(len(vocabulary)).bit_length() + 6)
    table = np.zeros((2, 1 << bits), np.int32)  # two places for a word; the few that find neither are looked up by search
    for k in range(2):
        table[k, (vocabulary >> np.uint64(k * 30)) & np.uint64((1 << bits) - 1)] = np.arange(len(vocabulary))
    return Items(ids, texts, vocabulary, table)


def known(items: Items, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of benchmark words among all words, and their numbers in the vocabulary."""
    mask, at, number = np.uint64(items.table.shape[1] - 1), [], []
    for k in range(2):
        guess = items.table[k, (found.hashes >> np.uint64(k * 30)) & mask]
        hit = items.vocabulary[guess] == found.hashes
        if k:
            hit[at[0]] = False
        at.append(np.flatnonzero(hit))
        number.append(guess[at[k]])
    order = np.argsort(np.concatenate(at), kind="stable")
    return np.concatenate(at)[order], np.concatenate(number)[order]


class Steps(NamedTuple):
    """Stretches of ``STEP`` words: the first known word, document and place of each; the known words' numbers and positions."""

    starts: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    number: np.ndarray
    at: np.ndarray


def steps_of(items: Items, found: Words) -> Steps:
    """Stretches that hold a benchmark word.  ``place`` counts stretches within the document."""
    at, number = known(items, found)
    owner = np.searchsorted(found.bounds, at, "right") - 1
    place = (at - found.bounds[owner]) // STEP
    new = np.ones(len(at), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])
    starts = np.flatnonzero(new)
    return Steps(starts, owner[starts], place[starts], number, at)


def summed(docs: DataFrame, shape: tuple[int, int], part: Callable[[Words], np.ndarray]) -> np.ndarray:
    """The sum over all documents of ``part(words)``, an array of this shape; rows are added up by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for texts in slices(batch.column(0)):
                total += part(words(texts, NOT_LETTERS))
        used = np.flatnonzero(total.any(1))
        cells = pa.array(total[used].ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, shape[1])), pa.array(np.tile(np.arange(shape[1]), len(used))), cells], ["row", "col", "value"])

    rows = docs.select("text").mapInArrow(add, "row long, col long, value double")
    got = rows.groupBy("row", "col").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(shape)
    out[got["row"], got["col"]] = got["value"]
    return out


def latent_space(docs: DataFrame, items: Items) -> np.ndarray:
    """For each benchmark word its TF-IDF weight times its place in the latent space of all documents' passages.

    With C the passages' word counts, W the words' weights on a diagonal, and R random, one pass over the documents gives
    C'C R.  As T = C W is the TF-IDF matrix, Y = W C'C R is T'T times the test matrix Q = W^-1 R.  Then Y (Q'Y)^-1 Y'
    approximates T'T, and its eigenvectors, each divided by its singular value, span the space.
    """
    size, rank = len(items.vocabulary), min(RANK, len(items.vocabulary))
    noise = np.random.default_rng(5).standard_normal((size, rank))
    narrow = noise.astype(np.float32)

    def products(found: Words) -> np.ndarray:
        steps = steps_of(items, found)
        out = np.zeros((size + 1, rank + 1))
        if len(steps.starts):
            latent = np.add.reduceat(narrow[steps.number], steps.starts, axis=0)
            lengths = np.diff(np.r_[steps.starts, len(steps.number)])
            for k in range(rank):
                out[:size, k] = np.bincount(steps.number, np.repeat(latent[:, k], lengths), size)
            out[:size, rank] = np.bincount(steps.number, minlength=size)
        out[size, rank] = len(found.hashes) / STEP
        return out

    both = summed(docs, (size + 1, rank + 1), products)
    weight = np.log(1 + (1 + both[size, rank]) / (1 + both[:size, rank]))
    y = both[:size, :rank] * weight[:, None]
    inner = (noise / weight[:, None]).T @ y
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    good = values > 1e-9 * max(values.max(), 1e-300)
    left, singular, _ = np.linalg.svd(y @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    good = singular > 1e-6 * max(singular.max(initial=0), 1e-300)
    return (weight[:, None] * left[:, good] / singular[good]).astype(np.float32)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, by whole-number bit operations."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b.tolist():
        if match := where.get(word):
            up = row & match
            row = (row + up | row - up) & full
    return len(a) - row.bit_count()


def verbatim(text: np.ndarray, room: np.ndarray) -> int:
    """Words of ``text`` in stretches of ``STRETCH`` or more that ``room`` holds word for word."""
    if min(len(text), len(room)) < STRETCH:
        return 0
    held = set(map(bytes, np.lib.stride_tricks.sliding_window_view(room, STRETCH)))
    covered = np.zeros(len(text), bool)
    for i, stretch in enumerate(np.lib.stride_tricks.sliding_window_view(text, STRETCH)):
        if bytes(stretch) in held:
            covered[i:i + STRETCH] = True
    return int(covered.sum())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``cosine``, and ``common``, the share of the item's words.

    A pair of document and item is listed once, with its best passage.  Letters alone make words, and A-Z count as a-z.
    Null or empty texts hold nothing, and an empty benchmark or collection gives no rows.  Rows that repeat a ``doc_id``
    are looked at one by one.
    """
    items = read_items(benchmark)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    schema = "doc_id long, item_id long, cosine double, common double"
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema)
    space = latent_space(docs, items)
    wanted = np.zeros((len(items.ids), space.shape[1]), np.float32)
    for i, text in enumerate(items.texts):
        wanted[i] = space[np.flatnonzero(np.isin(items.vocabulary, text))].sum(0)
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-12)
    sizes = np.array([len(x) for x in items.texts])
    member = np.array([np.isin(items.vocabulary, x) for x in items.texts])
    needed = np.array([np.isin(x, items.vocabulary).sum() for x in items.texts]) - (1 - LEAST_COMMON) * sizes

    def near(found: Words) -> Iterator[tuple[int, int, float, float]]:
        steps = steps_of(items, found)
        if not len(steps.starts) or not space.shape[1]:
            return
        latent = np.add.reduceat(space[steps.number], steps.starts, axis=0)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for length in LENGTHS:
            passage = latent.copy()
            for k in range(1, length):
                for j in range(1, k + 1):  # the stretch k places on is at most k rows on
                    same = (steps.owner[j:] == steps.owner[:-j]) & (steps.place[j:] == steps.place[:-j] + k)
                    passage[:-j][same] += latent[j:][same]
            passage /= np.maximum(np.linalg.norm(passage, axis=1, keepdims=True), 1e-12)
            cosines = passage @ wanted.T
            rows, which = np.nonzero(cosines >= LEAST_COSINE)
            low, start = found.bounds[steps.owner[rows]], found.bounds[steps.owner[rows]] + steps.place[rows] * STEP
            high = np.minimum(found.bounds[steps.owner[rows] + 1], start + length * STEP + sizes[which])
            low = np.maximum(low, start - sizes[which])
            first = np.searchsorted(steps.at, low)
            count = np.searchsorted(steps.at, high) - first
            able = np.flatnonzero((count >= needed[which]) & (count > 0))
            if len(able):  # with too few of the item's own words nearby, the common subsequence can't be long enough
                count, ends = count[able], np.cumsum(count[able])
                near_by = np.arange(ends[-1]) + np.repeat(first[able] - ends + count, count)
                own = member[np.repeat(which[able], count), steps.number[near_by]]
                able = able[np.add.reduceat(own.astype(np.int64), ends - count) >= needed[which[able]]]
            for row, item, first, end in zip(rows[able], which[able], low[able], high[able], strict=True):
                text, key = items.texts[item], (int(steps.owner[row]), int(item))
                if best.get(key, (0, 0))[1] == 1:
                    continue
                room = found.hashes[first:end]
                share = common(text, room) / len(text)
                if share >= LEAST_COMMON and share > best.get(key, (0, 0))[1]:
                    answer = text[-ANSWER_WORDS:]
                    if common(answer, room) >= LEAST_ANSWER * len(answer) or verbatim(text, room) >= LEAST_COMMON * len(text):
                        best[key] = float(cosines[row, item]), share
        yield from ((owner, item, *how) for (owner, item), how in sorted(best.items()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                rows = list(near(words(texts, NOT_LETTERS)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([texts.first + r[0] for r in rows], pa.int64())),
                     pa.array([items.ids[r[1]] for r in rows], pa.int64()),
                     *(pa.array([r[k] for r in rows], pa.float64()) for k in (2, 3))], ["doc_id", "item_id", "cosine", "common"])

    return docs.mapInArrow(search, schema)
